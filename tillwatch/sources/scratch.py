"""Shared scratch storage for intermediate results."""

import atexit
import contextlib
import functools
import shutil
import tempfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import is_local
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.formats import create_file_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_RUN_DIR_KEY = "tillwatch.scratch.runFolder"


def get_scratch_dir(spark: SparkSession) -> HadoopPath:
    """Return this application's scratch directory under the cluster's `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _get_local_scratch_root()
    app_dir = HadoopPath(spark, root) / f"tillwatch-{sc.applicationId}"
    return app_dir / spark.conf.get(_RUN_DIR_KEY, "")


@contextlib.contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory for jobs in the `with` block and delete it on exit.

    Job results may read from this directory, so they must be consumed inside the block.
    """
    parent_run_dir = spark.conf.get(_RUN_DIR_KEY, "")
    with get_scratch_dir(spark).temporary_child("run-") as run_dir:
        spark.conf.set(_RUN_DIR_KEY, f"{parent_run_dir}{run_dir.name}/")
        try:
            yield
        finally:
            spark.conf.set(_RUN_DIR_KEY, parent_run_dir)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so it is computed once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    return _stored(rows, get_scratch_dir(rows.sparkSession).unique_child(f"{label}-"))


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("rows")), label
    )
    return materialized_df, observation.get["rows"]


@contextlib.contextmanager
def temporary_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but the files are deleted when the `with` block exits."""
    with get_scratch_dir(rows.sparkSession).temporary_child(f"{label}-") as temp_dir:
        yield _stored(rows, temp_dir)


def _stored(rows: DataFrame, folder: HadoopPath) -> DataFrame:
    create_file_writer(rows, "parquet").save(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@functools.cache
def _get_local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="tillwatch-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root
