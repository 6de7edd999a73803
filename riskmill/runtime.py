"""Spark session setup, shared storage and concurrent job submission."""

import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

logger = logging.getLogger(__name__)
_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Jobs also accept a user-supplied session."""
    builder = SparkSession.builder.appName("riskmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_parallelism(spark))
    return spark


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file so it need not be installed on them."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
    )
    with _setup_lock:
        if package_dir.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive_path, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            spark.sparkContext.addPyFile(str(archive_path))


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configuring checkpointing if needed.

    Falls back to a temporary directory only in local mode, where all tasks run on one machine.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not _is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskmill-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, or generate and log a unique path in the shared directory."""
    if output_dir:
        return str(output_dir)
    default_dir = f"{ensure_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    logger.warning("No output_dir was given; writing to %s", default_dir)
    return default_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(get_parallelism(spark), int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a file scan has at most half as many partitions as there are cores."""
    return df.rdd.getNumPartitions() <= get_parallelism(df.sparkSession) / 2


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if it is small, so that expensive per-row work uses all cores."""
    return (
        df.repartition(get_parallelism(df.sparkSession), *keys)
        if is_small_scan(df)
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def concurrent_map(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
