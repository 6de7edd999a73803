"""Broadcast and salted joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.operators.frames import with_columns, parameter_table, aggregate_by
from riskmill.runtime import materialize, get_shuffle_partitions

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20
BUCKETS_PER_TASK = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str | None = None,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys``, choosing the join strategy by lookup size.

    The lookup's row count and byte size are measured first. Pass ``lookup_rows`` to skip this when
    the count is known and the rows are narrow. A small lookup is broadcast to avoid shuffling
    ``df``. A large one uses a sort-merge join salted by the expression ``salt_by``; omit it only
    if the join keys cannot be skewed.
    """
    lookup_bytes = 0
    if lookup_rows is None:
        lookup = materialize(lookup)
        byte_size_sql = "coalesce(sum(octet_length(string(struct(*)))), 0)"
        lookup_rows, lookup_bytes = lookup.selectExpr("count(*)", byte_size_sql).first()
    if lookup_rows <= BROADCAST_ROWS and lookup_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(keys), how)
    if salt_by is None:
        return df.join(lookup.hint("merge"), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, salting by the expression ``salt_by`` to spread hot keys across tasks.

    Keys are hashed into a fixed number of buckets, and each bucket's salt count is proportional to
    its row count. Only the lookup rows in oversized buckets are replicated.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_sql = (
        f"pmod(xxhash64({', '.join(keys)}), {BUCKETS_PER_TASK * num_partitions})"
    )
    df, lookup = with_columns(df, bucket=bucket_sql), with_columns(
        lookup, bucket=bucket_sql
    )
    bucket_sizes = dict(aggregate_by(df, ["bucket"], size="count(*)").collect())
    rows_per_salt = sum(bucket_sizes.values()) / (2 * num_partitions)
    salt_counts = parameter_table(
        df.sparkSession,
        (
            {"bucket": bucket, "salts": math.ceil(size / rows_per_salt)}
            for bucket, size in bucket_sizes.items()
        ),
        "bucket bigint, salts bigint",
    )
    salted_df, replicated_lookup = (
        with_columns(side.join(F.broadcast(salt_counts), "bucket"), salt=salt).drop(
            "bucket", "salts"
        )
        for side, salt in (
            (df, f"pmod(xxhash64({salt_by}), salts)"),
            (lookup, "explode(sequence(0L, salts - 1))"),
        )
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )
