"""Exact-size random splits, folds and samples, determined only by row ids and a seed.

Each row gets a pseudorandom value derived from its integer id. ``compute_order_statistics`` finds
the cutoff values at the boundary ranks and each row is compared against them. This avoids sorting
or shuffling the table, so a large class is never concentrated in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.cohort import SEED
from riskmill.functions.scalar import number, random_bits, random_fraction
from riskmill.operators.frames import with_columns, project
from riskmill.operators.quantiles import compute_order_statistics

SPLITS = ("train", "val", "test")
NUM_FOLDS = 5
TEST_FRACTION = 0.2
VAL_FRACTION = 0.2


def stratified_split(
    df: DataFrame,
    id_col: str,
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    val_fraction: float = VAL_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` (train, val or test), rounding the split sizes within each class."""
    boundary_ranks = [
        f"round({test_fraction} * n)",
        f"round(({test_fraction} + {val_fraction}) * n)",
    ]
    split_index = _split_index_sql(
        df, random_bits(seed, "split", id_col), label_col, boundary_ranks
    )
    return with_columns(
        df, split_name=f"elt({split_index} + 1, 'test', 'val', 'train')"
    )


def holdout_split(
    df: DataFrame, id_col: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` (train or test) without stratification, rounding the test size up."""
    random_expr = random_bits(seed, "holdout", id_col)
    split_index = _split_index_sql(df, random_expr, "0", [f"ceil({test_fraction} * n)"])
    return with_columns(df, split_name=f"elt({split_index} + 1, 'test', 'train')")


def stratified_folds(
    df: DataFrame,
    id_col: str,
    label_col: str,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold_no``. Within each class, fold sizes differ by at most one."""
    boundary_ranks = [f"n * {fold} DIV {num_folds}" for fold in range(1, num_folds)]
    fold_index = _split_index_sql(
        df, random_bits(seed, "fold", id_col), label_col, boundary_ranks
    )
    return with_columns(df, fold_no=fold_index)


def sample_rows(
    df: DataFrame, id_col: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample rows uniformly without replacement and add the input row count as ``population``."""
    row_count = df.count()
    sample_df = bottom_k_sample(
        df, random_fraction(seed, "sample", id_col), sample_size, row_count
    )
    return with_columns(sample_df, population=f"{row_count}L")


def bottom_k_sample(
    df: DataFrame, random_expr: str, sample_size: int, row_count: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest values of the uniform ``random_expr``.

    A prefilter limits the sort to a small multiple of ``sample_size`` rows in total, rather than
    ``sample_size`` per task. The probability that it keeps too few rows is below 1e-30.
    """
    cutoff = (4 * sample_size + 100) / max(row_count, 1)
    return (
        df.filter(f"{random_expr} < {number(cutoff)}")
        .orderBy(F.expr(random_expr))
        .limit(sample_size)
    )


def _split_index_sql(
    df: DataFrame, random_expr: str, stratum_expr: str, boundary_ranks: Sequence[str]
) -> str:
    """Build SQL for a row's split index, given the ranks where splits end per integer stratum."""
    random_df = project(df, stratum=f"int({stratum_expr})", value=random_expr).filter(
        "stratum IS NOT NULL"
    )
    branches = []
    for (stratum,), (_, cutoffs) in compute_order_statistics(
        random_df, ["stratum"], boundary_ranks
    ).items():
        above_cutoff = (
            "1" if cutoff is None else f"int({random_expr} > {cutoff}L)"
            for cutoff in cutoffs
        )
        branches.append(f"WHEN {stratum} THEN {' + '.join(above_cutoff)}")
    return (
        f"CASE {stratum_expr} {' '.join(sorted(branches))} END"
        if branches
        else "int(NULL)"
    )
