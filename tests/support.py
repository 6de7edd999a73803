"""Reference implementations in pandas, NumPy and DuckDB for validating Spark results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.clinical import FEATURES
from riskmill.sources.tables import SCHEMAS
from riskmill.statements import load_statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_statement(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB and return the result as a pandas DataFrame."""
    return (
        connect_duckdb(data_dir).sql(load_statement(name)).to_arrow_table().to_pandas()
    )


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by ``sort_columns``."""
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert list(actual.columns) == list(expected.columns)
    sorted_dfs = (
        df.loc[df.round(6).sort_values(list(df.columns)).index].reset_index(drop=True)
        for df in (actual.reset_index(drop=True), expected.reset_index(drop=True))
    )
    pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False, rtol=1e-8, atol=1e-9)


def copy_with_overrides(source_dir: str, target_dir: Path, **overrides: str) -> str:
    """Copy a data directory, replacing the named tables with queries over the source tables."""
    connection = connect_duckdb(source_dir)
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        connection.execute(
            f"CREATE OR REPLACE TABLE typed AS SELECT * FROM {name} LIMIT 0"
        )
        connection.execute(
            f"INSERT INTO typed BY NAME {overrides.get(name, f'SELECT * FROM {name}')}"
        )
        connection.execute(f"COPY typed TO '{target_dir / name}.parquet'")
    return str(target_dir)


def prepare_reference_features(data_dir: str, table: str = "patients") -> pd.DataFrame:
    """Preprocess the training patients or complete screenings without Spark, indexed by ID."""
    feature_stats = (
        run_statement(data_dir, "fit_preparation")
        .set_index("feature")
        .loc[list(FEATURES)]
    )
    key, source = {
        "patients": ("patient_id", "learned_from"),
        "screenings": ("screening_id", f"({load_statement('distinct_screenings')})"),
    }[table]
    query = f"""WITH {load_statement("training_features")}
        SELECT {key}, {load_statement("features")} FROM (
            SELECT * REPLACE ({load_statement("filled_inputs")}) FROM {source}, learned
            WHERE {load_statement("is_complete")}
        ) ORDER BY {key}"""
    selected = feature_stats[feature_stats.kept]
    features = connect_duckdb(data_dir).sql(query).df().set_index(key)[selected.index]
    return (
        features.clip(selected.lower_fence, selected.upper_fence, axis=1)
        - selected.center
    ) / selected.spread


def load_labels(data_dir: str, patient_ids: pd.Index) -> np.ndarray:
    """Return the labels for the given patient IDs."""
    return (
        run_statement(data_dir, "cohort")
        .set_index("patient_id")
        .ten_year_chd[patient_ids]
        .to_numpy(int)
    )


def reference_roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise log loss plus half the squared weight norm and return ``[*weights, intercept]``."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.diag([1.0] * (design.shape[1] - 1) + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = logistic(design @ weights)
        gradient = design.T @ (p - labels) + ridge @ weights
        weights -= np.linalg.solve(design.T * (p * (1 - p)) @ design + ridge, gradient)
    return weights


def logistic(margins):
    """Apply the logistic (sigmoid) function."""
    return 1 / (1 + np.exp(-margins))


def find_best_threshold(labels, scores) -> float:
    """Return the lowest threshold that maximises F2, subject to a precision of at least 0.2."""
    labels, scores = np.asarray(labels), np.asarray(scores)

    def compute_constrained_f2(threshold_pct: int) -> float:
        predictions = scores >= threshold_pct / 100
        true_positives = labels[predictions].sum()
        eligible = true_positives and true_positives / predictions.sum() >= 0.2
        return (
            5 * true_positives / (4 * labels.sum() + predictions.sum())
            if eligible
            else -1
        )

    return max(range(10, 91), key=compute_constrained_f2) / 100


def brute_force_neighbours(queries: np.ndarray, points: np.ndarray, k: int, power: int):
    """Return indices and distances of each query's k nearest points; ties go to the lower index."""
    distances = (np.abs(queries[:, None] - points) ** power).sum(axis=2) ** (1 / power)
    indices = distances.argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def make_features_df(
    spark: SparkSession, id_column: str, features: np.ndarray, **columns
) -> DataFrame:
    """Build a DataFrame with a zero-based ``id_column``, ``features`` and any extra columns."""
    data = {
        id_column: np.arange(len(features)),
        "features": features.tolist(),
        **columns,
    }
    return spark.createDataFrame(pa.table(data))
