"""Helpers to read corpus tables and join results to documents while avoiding text shuffles."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.runtime import ensure_shared_dir, distribute_package
from riskmill.sources.tables import get_table_path

BROADCAST_BYTES = 32 << 20
HASH_ENTRY_BYTES = 64
ROW_GROUP_BYTES = 16 << 20
BATCH_BYTES = 2 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set an Arrow batch byte limit if none is configured.

    The default batch of 10,000 rows takes tens of megabytes for full documents, and is held in
    both JVM off-heap memory and the Python worker.
    """
    distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` from rows with a non-null ``doc_id``."""
    with_id = docs.filter(F.col("doc_id").isNotNull())
    return with_id.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def unique_column_name(frame: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with an existing column."""
    existing = {name.lower() for name in frame.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def stored(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared directory and read it back.

    Like a checkpoint, the table survives executor loss. Unlike one, it is compressed, supports
    column pruning and gives the planner accurate size statistics. Shuffle cleanup is enabled so
    that shuffle files are removed when the write ends instead of waiting for garbage collection.
    """
    spark = frame.sparkSession
    path = f"{ensure_shared_dir(spark)}/intermediate/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        frame.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


def prepare_lookup_join(
    lookup: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialise a narrow lookup table and add a join hint based on its estimated size.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid shuffling document text. Larger tables
    become the build side of a shuffled hash join to avoid sorting it.
    """
    lookup = stored(lookup)
    size_bytes = (
        lookup.agg(F.sum(F.lit(HASH_ENTRY_BYTES) + payload_bytes)).first()[0] or 0
    )
    return (
        F.broadcast(lookup)
        if size_bytes <= BROADCAST_BYTES
        else lookup.hint("shuffle_hash")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``."""
    join_key = unique_column_name(docs, "unwanted_id")
    excluded_ids = prepare_lookup_join(excluded.select(F.col("doc_id").alias(join_key)))
    return docs.join(excluded_ids, F.col("doc_id") == F.col(join_key), "left_anti")
