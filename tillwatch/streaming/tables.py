"""Streaming sources and sinks: file-backed topics and tables written by streaming queries.

Each run processes all pending input and then stops. Checkpoints let the next run resume from
there, in the same application or another one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tillwatch.session import new_session_with_conf, stream_session
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.formats import read_files
from tillwatch.sources.lake import Lake, Table
from tillwatch.sources.landing import (
    Delivery,
    get_delivery_path,
    land,
    write_deliveries,
)
from tillwatch.streaming.clock import parse_watermark


@dataclass(frozen=True)
class RunReport:
    """Metrics for one run of a streaming query.

    `watermark` is the one set by `with_watermarked_clock`; `end_position` is the source's end offset.
    """

    input_rows: int
    dropped_by_watermark: int
    watermark: datetime | None
    end_position: str | None


class Topic:
    """An append-only log of Parquet files. Reads are non-destructive."""

    def __init__(self, lake: Lake, name: str, schema: StructType | str):
        self.lake = lake
        self.folder = lake.landing(name).make_folder()
        self.schema = schema

    def publish(self, df: DataFrame, delivery_id: int | str) -> None:
        """Publish `df` as one delivery, unless a delivery with that id already exists."""
        land(self.lake, df, get_delivery_path(self.folder, delivery_id), "parquet")

    def publish_each(self, df: DataFrame, partition_column: str) -> Iterator[Delivery]:
        """Publish and then yield one delivery per `partition_column` value, in ascending order."""
        return write_deliveries(self.lake, df, partition_column, self.folder)

    def publish_all(self, df: DataFrame, partition_column: str) -> list[Delivery]:
        """Like `publish_each`, but publish all deliveries eagerly."""
        return list(self.publish_each(df, partition_column))

    def read(self, delivery_id: int | str | None = None) -> DataFrame:
        """Read the whole topic or one delivery. A missing delivery returns an empty DataFrame."""
        folder = (
            self.folder
            if delivery_id is None
            else get_delivery_path(self.folder, delivery_id)
        )
        paths = [folder.path] if folder.exists() else []
        return read_files(self.lake.spark, paths, "parquet", self.schema)

    def stream(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the topic as a stream, using the configuration of `spark` if provided."""
        reader = _create_file_stream_reader(spark or self.lake.spark, self.schema)
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)


class StreamTable:
    """A table that stores the output of one streaming query with exactly-once semantics.

    The checkpoint is stored next to the data because the two are only valid together: with a fresh
    checkpoint, Spark's file sink would silently skip batch ids that it has already committed.
    """

    def __init__(self, lake: Lake, name: str, query: DataFrame):
        self.spark = lake.spark
        self.query = query
        self.folder = lake.root / "streams" / name
        self._data = (self.folder / "data").make_folder().path

    def catch_up(self) -> RunReport:
        """Run the query over all pending input."""
        writer = self.query.writeStream.format("parquet").option("path", self._data)
        return _run_pending(writer, self.folder / "progress")

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self.spark.read.schema(self.query.schema).parquet(self._data)

    def stream(self) -> DataFrame:
        """Read the table as a streaming source."""
        return _create_file_stream_reader(self.spark, self.query.schema).parquet(
            self._data
        )


def read_text_stream(folder: HadoopPath) -> DataFrame:
    """Stream the lines of all text files under `folder` as `value` and `source_file` columns."""
    reader = _create_file_stream_reader(folder.spark, "value string").option(
        "recursiveFileLookup", True
    )
    source_file_expr = (
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file"
    )
    return reader.text(folder.path).selectExpr("value", source_file_expr)


def run_foreach_batch(
    query: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: HadoopPath,
    output_mode: str = "append",
) -> RunReport:
    """Call `write_batch` with each pending micro-batch and its batch id.

    A restart may replay the last batch, so `write_batch` must be idempotent to avoid duplicates.
    """
    return _run_pending(
        query.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        checkpoint_dir,
    )


def append_batch_idempotent(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch, unless it is a replay of the table's last committed batch."""
    if table.last_note("batch_number") == batch_id:
        # Spark commits a batch's state only when all of its rows have been consumed.
        batch.write.format("noop").mode("append").save()
    else:
        table.append(batch, notes={"batch_number": batch_id})


def small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with fewer shuffle partitions for low-cardinality streaming aggregations.

    Partial aggregation before the shuffle means few rows reach the state store, while every state
    partition writes files in every batch. An eighth of the configured partitions is enough.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(1, int(spark.conf.get(conf_key)) // 8)
    return new_session_with_conf(spark, {conf_key: str(num_partitions)})


def _create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return (
        stream_session(spark).readStream.schema(schema).option("maxFileAge", "36500d")
    )


def _run_pending(writer: DataStreamWriter, checkpoint_dir: HadoopPath) -> RunReport:
    query = (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return _build_run_report(
        [json.loads(progress.json) for progress in query.recentProgress]
    )


def _build_run_report(progress_updates: list[dict]) -> RunReport:
    if not progress_updates:
        return RunReport(
            input_rows=0, dropped_by_watermark=0, watermark=None, end_position=None
        )
    state_operators = [
        op for progress in progress_updates for op in progress["stateOperators"]
    ]
    return RunReport(
        input_rows=sum(progress["numInputRows"] for progress in progress_updates),
        dropped_by_watermark=sum(
            op["numRowsDroppedByWatermark"] for op in state_operators
        ),
        watermark=parse_watermark(progress_updates[-1]),
        end_position=json.dumps(progress_updates[-1]["sources"][0]["endOffset"]),
    )
