"""Write files to landing directories and ingest them into tables exactly once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.joins import union_by_name
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.formats import (
    create_file_writer,
    read_files,
    find_splittable_csv_files,
)
from tillwatch.sources.lake import Lake, Table

# CSV files above this size are worth an extra pass to check whether they are splittable.
CSV_BYTES_PER_TASK = 2**28


class Delivery(NamedTuple):
    """A delivery's 1-based sequence number and partition value."""

    number: int
    value: int | str


def land(lake: Lake, rows: DataFrame, target: HadoopPath, file_format: str) -> None:
    """Write rows to a new landing directory atomically. Do nothing if it already exists."""
    if not target.exists():
        with _temp_staging_dir(lake) as staging_dir:
            create_file_writer(rows, file_format).save(staging_dir.path)
            staging_dir.publish_as(target)


def write_deliveries(
    lake: Lake,
    rows: DataFrame,
    partition_col: str,
    target: HadoopPath,
    file_format: str = "parquet",
) -> Iterator[Delivery]:
    """Publish one delivery per value of `partition_col` in ascending order, yielding after each.

    The rows are scanned and written once, regardless of the number of deliveries. Each delivery
    is then published atomically as a subdirectory of `target`; existing ones are left unchanged.
    An interrupted run resumes at the last published delivery, which may not have been read yet.
    """
    observation = Observation()
    keyed_df = rows.observe(
        observation, F.collect_set(partition_col).alias("deliveries")
    ).withColumn("_delivery", F.md5(F.col(partition_col).cast("string")))
    target.make_folder()
    with _temp_staging_dir(lake) as staging_dir:
        create_file_writer(keyed_df, file_format).partitionBy("_delivery").save(
            staging_dir.path
        )
        values = sorted(observation.get["deliveries"])
        is_published = [
            get_delivery_path(target, value).exists() for value in values
        ] + [False]
        for index, value in enumerate(values):
            if not is_published[index]:
                (staging_dir / f"_delivery={_hash_delivery(value)}").publish_as(
                    get_delivery_path(target, value)
                )
            if not is_published[index + 1]:
                yield Delivery(index + 1, value)


def get_delivery_path(target: HadoopPath, delivery_value: int | str) -> HadoopPath:
    """Return the path used by `write_deliveries`. The value is hashed, as it can be any string."""
    return target / f"delivery-{_hash_delivery(delivery_value)}"


def with_ingestion_metadata(
    file_scan: DataFrame, source: str, source_path: str
) -> DataFrame:
    """Add lineage columns: source name, file path, source directory and ingestion timestamp."""
    return file_scan.withColumns(
        {
            "_source": F.lit(source),
            "_source_file": F.col("_metadata.file_path"),
            "_source_path": F.lit(source_path),
            "_ingested_at": F.current_timestamp(),
        }
    )


@dataclass(frozen=True)
class FileSource:
    """A landing directory with its file format, schema and target table."""

    name: str
    file_format: str
    schema: StructType | str
    table: str

    def land(self, lake: Lake, rows: DataFrame) -> HadoopPath:
        """Write rows to a directory named by their content hash, making the write idempotent."""
        fingerprint = rows.agg(
            F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20,0)"))
        ).first()
        delivery_dir = get_delivery_path(
            lake.landing(self.name), "/".join(map(str, fingerprint))
        )
        land(lake, rows, delivery_dir, self.file_format)
        return delivery_dir

    def landed_files(
        self, lake: Lake, delivery_dir: HadoopPath | None = None
    ) -> list[str]:
        """List the data files in a delivery, or in the whole landing directory by default."""
        path = (delivery_dir or lake.landing(self.name)).path
        df = read_files(lake.spark, [path], self.file_format, self.schema)
        return sorted(df.inputFiles())

    def read(self, lake: Lake, files: list[str] | None = None) -> DataFrame:
        """Read the given landed files (all by default) and add ingestion metadata.

        Large CSV files are split across tasks unless they contain multiline values.
        """
        landing_dir = lake.landing(self.name)
        paths = (
            [landing_dir.path]
            if files is None
            else [_uri_to_escaped_glob(file) for file in files]
        )
        read_paths = partial(
            read_files, lake.spark, paths, self.file_format, self.schema
        )
        dfs = [read_paths()]
        if self.file_format == "csv" and landing_dir.size() > CSV_BYTES_PER_TASK:
            splittable_files = find_splittable_csv_files(
                lake.spark, paths, CSV_BYTES_PER_TASK
            )
            is_splittable = F.col("_metadata.file_path").isin(splittable_files)
            dfs = [
                dfs[0].where(~is_splittable),
                read_paths(multiLine="false").where(is_splittable),
            ]
        return union_by_name(
            [with_ingestion_metadata(df, self.name, landing_dir.path) for df in dfs]
        )

    def reload(self, lake: Lake, delivery_dir: HadoopPath | None = None) -> DataFrame:
        """Fully refresh the table from a delivery (all landed files by default) and return it."""
        files = self.landed_files(lake, delivery_dir)
        return lake.table(self.table).replace(
            self.read(lake, files), notes={"loaded": files}
        )

    def load_new_files(self, lake: Lake) -> int:
        """Append files that have not been ingested yet and return the number of files loaded.

        File names are committed atomically with their rows, so a failure at any point neither
        skips a file nor loads it twice.
        """
        table = lake.table(self.table)
        new_files = sorted(set(self.landed_files(lake)) - _get_loaded_files(table))
        if new_files or not table.exists():
            table.append(
                self.read(lake, new_files), "load", notes={"loaded": new_files}
            )
        return len(new_files)


def _get_loaded_files(table: Table) -> set[str]:
    loaded_files: set[str] = set()
    for version in table.versions():
        if version.operation == "replace":
            loaded_files.clear()
        loaded_files.update(version.notes.get("loaded", []))
    return loaded_files


def _uri_to_escaped_glob(file_uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark lists URIs but reads glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file_uri))


def _temp_staging_dir(lake: Lake) -> AbstractContextManager[HadoopPath]:
    return (lake.root / "staging").temporary_child("delivery-")


def _hash_delivery(delivery_value: int | str) -> str:
    return hashlib.md5(str(delivery_value).encode(), usedforsecurity=False).hexdigest()
