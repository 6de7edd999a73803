"""Writers for result tables and reports. All writes overwrite existing output."""

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskmill.runtime import concurrent_map, materialize


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path`` on any Spark-supported filesystem."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet and read it back to avoid recomputation."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``<output_dir>/<name>``."""
    written_dfs = concurrent_map(
        spark,
        lambda name: write_table(builders[name](), f"{output_dir}/{name}"),
        builders,
    )
    return dict(zip(builders, written_dfs))


def write_csv_report(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write a small report as a single sorted CSV file with a header, and return the report."""
    df = materialize(df)
    df.coalesce(1).sortWithinPartitions(*sort_cols).write.csv(
        path, mode="overwrite", header=True
    )
    return df
