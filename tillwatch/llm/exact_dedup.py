"""Exact text deduplication, ignoring whitespace, using a sharded index of cuckoo filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.corpus import (
    WHITE_SPACE,
    join_without_broadcast,
    checkpoint,
    checkpoint_with_count,
    leaves_only_result,
    text_hash,
    texts,
)
from tillwatch.llm.cuckoo import DIGEST_WORDS, CuckooFilter
from tillwatch.operators.joins import join_dimension
from tillwatch.operators.kernels import coalesce_batches
from tillwatch.operators.quality import DataQualityError
from tillwatch.sources.literals import create_literal_df

# Target number of digests per shard, and the block size for map-side aggregation.
DIGESTS_PER_SHARD = 100_000

# An index entry: a digest, its row count and the surviving row of its duplicate group.
_ENTRY_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "group_size": pa.int64(),
        "keep_length": pa.int32(),
        "keep_id": pa.int64(),
        "keep_hash": pa.int64(),
        "keep_serial": pa.int64(),
    }
)
_SURVIVOR_SORT_KEYS = [("keep_length", "descending")] + [
    (name, "ascending") for name in ("keep_id", "keep_hash", "keep_serial")
]
_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int64(), "filter": pa.binary(), "entries": pa.binary()}
)


@leaves_only_result
def exact_duplicates(
    docs: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Texts are duplicates if they are identical after removing all ASCII whitespace, so null, empty
    and blank texts form one group. Exactly one row per group is `kept`: the one with the most code
    points, with ties broken by the smallest id (nulls last). Identical rows each count towards
    `group_size`, and at most one of them is kept.

    The filters process only digests. Each task pre-aggregates its duplicates to limit skew, so
    even a very frequent text reaches its shard as one entry per block of rows. Duplicates are
    then verified against the surviving text.
    """
    digests, row_count = checkpoint_with_count(_compute_digests(docs), "digests")
    spark = docs.sparkSession
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-row_count // digests_per_shard)
    )
    entries = (
        DigestIndex.empty(spark, num_shards)
        ._changed(digests, _Shard.insert)
        ._hits(digests)
    )
    duplicate_groups = entries.where("group_size > 1")
    duplicates = checkpoint(
        join_without_broadcast(digests, duplicate_groups, "digest", "inner"), "copies"
    )
    is_survivor = F.col("serial") == F.col("keep_serial")
    _verify_digest_matches(duplicates, duplicates.where(is_survivor))
    return join_without_broadcast(digests, entries, "digest", "inner").select(
        "doc_id",
        "keep_id",
        "group_size",
        is_survivor.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


@dataclass(frozen=True)
class DigestIndex:
    """An incremental index of corpus texts, used to check new documents for duplicates.

    `filters` has one row per shard, and `contents` has each indexed text with whitespace removed.
    Both can be saved like any DataFrame. The index is immutable: `insert` and `delete` return a
    new one, so task retries are safe.
    """

    filters: DataFrame
    contents: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, num_shards: int) -> DigestIndex:
        """Create an empty index. Use one shard per `DIGESTS_PER_SHARD` expected texts."""
        null_binary = F.lit(None).cast("binary")
        filters = (
            spark.range(num_shards)
            .toDF("shard")
            .withColumns({"filter": null_binary, "entries": null_binary})
        )
        return cls(
            filters,
            create_literal_df(spark, [], "digest binary, content string"),
            num_shards,
        )

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Upsert documents. A duplicate joins its existing group and may become the survivor."""
        digests = checkpoint(_compute_digests(docs), "digests")
        new_contents = join_without_broadcast(
            digests, self._hits(digests), "digest", "left_anti"
        ).select(self.contents.columns)
        contents = self.contents.union(
            checkpoint(new_contents.dropDuplicates(["digest"]), "contents")
        )
        _verify_digest_matches(digests, contents)
        return replace(self._changed(digests, _Shard.insert), contents=contents)

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Remove these texts and all their duplicates. Texts not in the index are ignored."""
        digests = checkpoint(_compute_digests(docs).drop("content"), "digests")
        contents = self.contents.join(
            digests.select("digest").distinct(), "digest", "left_anti"
        )
        return replace(self._changed(digests, _Shard.delete), contents=contents)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` with its text's `keep_id` and `group_size`; null and 0 if not indexed."""
        digests = checkpoint(_compute_digests(docs), "digests")
        joined = checkpoint(
            join_without_broadcast(digests, self._hits(digests), "digest"), "found"
        )
        _verify_digest_matches(joined.where("group_size > 0"), self.contents)
        return joined.select(
            "doc_id", "keep_id", F.zeroifnull("group_size").alias("group_size")
        )

    def _changed(
        self, digests: DataFrame, update_fn: Callable[[_Shard, pa.Table], None]
    ) -> DigestIndex:
        def update_shard(shard_row: pa.Table, entries: pa.Table) -> pa.Table:
            shard = _Shard.from_row(shard_row)
            for start in range(0, entries.num_rows, DIGESTS_PER_SHARD):
                update_fn(shard, entries.slice(start, DIGESTS_PER_SHARD))
            return shard.to_row(shard_row["shard"][0].as_py())

        return replace(
            self,
            filters=checkpoint(
                self._visit(digests, update_shard, _SHARD_SCHEMA), "filters"
            ),
        )

    def _hits(self, digests: DataFrame) -> DataFrame:
        """Return the index entries that match any of the given digests."""

        def probe_shard(shard_row: pa.Table, entries: pa.Table) -> pa.Table:
            return _Shard.from_row(shard_row).find(entries)

        return checkpoint(self._visit(digests, probe_shard, _ENTRY_SCHEMA), "hits")

    def _visit(
        self, digests: DataFrame, shard_fn: Callable, output_schema: pa.Schema
    ) -> DataFrame:
        """Pre-aggregate the digests, cogroup them with their shards and apply `shard_fn`."""
        entries = digests.selectExpr(
            "digest",
            "1L AS group_size",
            "length AS keep_length",
            "doc_id AS keep_id",
            "text_hash AS keep_hash",
            "serial AS keep_serial",
        ).mapInArrow(_combine_partition, from_arrow_schema(_ENTRY_SCHEMA))
        leading_bits = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint")
        entries_by_shard = entries.withColumn(
            "shard", leading_bits % self.shards
        ).groupBy("shard")
        cogrouped = self.filters.groupBy("shard").cogroup(entries_by_shard)
        return cogrouped.applyInArrow(shard_fn, from_arrow_schema(output_schema))


class _Shard:
    """A cuckoo filter and its entries, aligned by row index."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.entries = _ENTRY_SCHEMA.empty_table()

    @classmethod
    def from_row(cls, shard_row: pa.Table) -> _Shard:
        shard, (row,) = cls(), shard_row.to_pylist()
        if row["filter"] is not None:
            shard.filter = CuckooFilter.from_bytes(row["filter"])
            shard.entries = pa.ipc.open_stream(row["entries"]).read_all()
        return shard

    def to_row(self, shard_id: int) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _ENTRY_SCHEMA) as writer:
            writer.write_table(self.entries)
        columns = [[shard_id], [self.filter.to_bytes()], [sink.getvalue().to_pybytes()]]
        return pa.table(columns, _SHARD_SCHEMA)

    def insert(self, entries: pa.Table) -> None:
        rows = np.append(
            np.arange(self.entries.num_rows), self.filter.insert(_digest_keys(entries))
        )
        combined = pa.concat_tables(
            [self.entries, entries.select(_ENTRY_SCHEMA.names).cast(_ENTRY_SCHEMA)]
        )
        combined = combined.append_column("row", [rows]).sort_by(
            [("row", "ascending"), *_SURVIVOR_SORT_KEYS]
        )
        group_starts = np.flatnonzero(np.diff(combined["row"].to_numpy(), prepend=-1))
        group_sizes = np.add.reduceat(combined["group_size"].to_numpy(), group_starts)
        survivors = (
            combined.take(group_starts)
            .drop_columns("group_size")
            .append_column("group_size", [group_sizes])
        )
        self.entries = survivors.select(_ENTRY_SCHEMA.names)

    def delete(self, entries: pa.Table) -> None:
        self.entries = self.entries.filter(self.filter.delete(_digest_keys(entries)))

    def find(self, entries: pa.Table) -> pa.Table:
        rows = self.filter.find(_digest_keys(entries))
        return self.entries.take(np.unique(rows[rows >= 0]))


def _compute_digests(docs: DataFrame) -> DataFrame:
    normalised = texts(docs).withColumn(
        "content", F.regexp_replace("text", f"[{WHITE_SPACE}]+", "")
    )
    return normalised.select(
        "doc_id",
        text_hash(),
        "content",
        F.unhex(F.sha2("content", 256)).alias("digest"),
        F.length("text").alias("length"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _verify_digest_matches(hits: DataFrame, contents: DataFrame) -> None:
    """Join each hit to the stored content by digest and raise if the contents differ.

    A mismatch indicates a corrupt index or a SHA-256 collision, and must not drop a document.
    """
    stored = contents.selectExpr("digest", "content AS stored").hint("merge")
    mismatches = (
        join_dimension(hits, stored, "digest")
        .where("NOT content <=> stored")
        .select("doc_id")
    )
    _, count = checkpoint_with_count(mismatches, "false-hits")
    if count:
        raise DataQualityError(
            f"{count} documents differ from the text stored under their digest"
        )


def _combine_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, DIGESTS_PER_SHARD):
        local_shard = _Shard()
        for batch in block.to_batches():
            local_shard.insert(pa.table(batch))
        yield from local_shard.entries.to_batches()


def _digest_keys(entries: pa.Table) -> np.ndarray:
    digest_bytes = b"".join(entries["digest"].to_numpy())
    return np.frombuffer(digest_bytes, "<u8").reshape(-1, DIGEST_WORDS)
