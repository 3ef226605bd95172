"""SparkSession helpers and the default configuration that the jobs rely on."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # A scan task sorts or aggregates its whole split, which needs 20x its Parquet size in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Skip the sort by partition column when writing to only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m"
}

LOCAL_DEFAULTS = {
    # Local files are cheap to open, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Split small skewed partitions too, since the other cores would otherwise sit idle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2m",
}

CLUSTER_STREAM_DEFAULTS = {
    # Session and deduplication state grows with traffic, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_STREAM_DEFAULTS = {
    # On a local disk the default checkpoint file manager forks several processes per file, and
    # Hadoop already writes a checksum for each file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Let a restarted stream reuse the code that its previous run compiled.
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"

MAX_CONCURRENT_ACTIONS = 8


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Start a local-mode session. On a cluster, pass your existing session to the jobs instead."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillwatch")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", LOCAL_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return set_missing_conf(apply_defaults(spark), LOCAL_STREAM_DEFAULTS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.split("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply partitioning and skew defaults. They stay set, as job results are evaluated lazily."""
    return set_missing_conf(
        spark, SQL_DEFAULTS | (LOCAL_DEFAULTS if is_local(spark) else CLUSTER_DEFAULTS)
    )


def stream_session(spark: SparkSession) -> SparkSession:
    """Return a session with the streaming defaults, without affecting the user's own streams."""
    unset_conf = _get_unset_conf(
        spark, LOCAL_STREAM_DEFAULTS if is_local(spark) else CLUSTER_STREAM_DEFAULTS
    )
    return new_session_with_conf(spark, unset_conf) if unset_conf else spark


def set_missing_conf(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Apply SQL settings to the session without overriding values that are already set."""
    for key, value in _get_unset_conf(spark, settings).items():
        spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings to actions in the `with` block, without overriding existing values."""
    unset_conf = _get_unset_conf(spark, settings)
    set_missing_conf(spark, unset_conf)
    try:
        yield
    finally:
        for key in unset_conf:
            spark.conf.unset(key)


def new_session_with_conf(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Return a new session with the current config plus overrides, leaving `spark` unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | settings).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one job's straggler tasks overlap with other jobs. The first failure is raised after
    all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_unset_conf(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
