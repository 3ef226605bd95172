"""Tests for lake tables, landing directories, file formats and scratch storage."""

import itertools
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, parse_utc
from tillwatch.operators.merge import insert_if_absent, sync_rows, upsert
from tillwatch.sources import lake as lake_module
from tillwatch.sources import landing, scratch
from tillwatch.sources.lake import Lake, MissingInputError
from tillwatch.sources.landing import FileSource, write_deliveries
from tillwatch.sources.literals import create_literal_df


def stock(spark, *rows):
    return create_literal_df(spark, rows, "id bigint, stamp int, name string").coalesce(
        1
    )


def count_rows_in_new_files(before_df, after_df) -> int:
    new_files = set(after_df.inputFiles()) - set(before_df.inputFiles())
    return sum(pq.read_metadata(urlparse(file).path).num_rows for file in new_files)


def test_time_travel_reads_earlier_versions(spark, lake):
    table = lake.table("stock")
    initial_df = table.replace(stock(spark, (1, 1, "a")))
    table.append(stock(spark, (2, 1, "b")))
    table.replace(spark.range(7, 8))

    assert collect_sorted_rows(initial_df) == [(1, 1, "a")]
    assert collect_sorted_rows(table.read(1)) == [(1, 1, "a"), (2, 1, "b")]
    assert collect_sorted_rows(table.read()) == [(7,)]
    history = collect_sorted_rows(table.history().select("version", "operation"))
    assert history == [(0, "replace"), (1, "append"), (2, "replace")]


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df)
    assert table.version_numbers() == [0]
    assert table.append(spark.range(3, 4)).count() == 4


def test_append_requires_matching_columns(spark, lake):
    table = lake.table("stock")
    table.append(stock(spark, (1, 1, "a")))
    assert (
        table.append(stock(spark, (2, 1, "b")).select("name", "id", "stamp")).count()
        == 2
    )
    with pytest.raises(ValueError, match="has columns"):
        table.append(stock(spark, (3, 1, "c")).drop("name"))


def test_require_reports_all_missing_tables(spark, lake):
    lake.table("here").replace(spark.range(1))
    with pytest.raises(MissingInputError, match="Missing tables: gone, lost"):
        lake.require("gone", "here", "lost")


def test_table_name_rejects_path_traversal(lake):
    with pytest.raises(ValueError, match="Not a table name"):
        lake.table("../elsewhere")


def test_upsert_applies_only_strictly_newer_rows_and_keeps_untouched_files(spark, lake):
    table = lake.table("stock")
    (untouched_file,) = table.append(
        stock(spark, (1, 5, "kept"), (2, 5, "kept"))
    ).inputFiles()
    table.append(stock(spark, (3, 5, "old"), (4, 5, "neighbour")))
    source_df = stock(
        spark, (1, 4, "stale"), (2, 5, "tied"), (3, 6, "newer"), (9, 1, "new")
    )

    expected = [(1, "kept"), (2, "kept"), (3, "newer"), (4, "neighbour"), (9, "new")]
    for _ in range(2):
        merged_df = upsert(table, source_df, "id", "stamp")
        assert collect_sorted_rows(merged_df.select("id", "name")) == expected
        assert untouched_file in merged_df.inputFiles()


def test_insert_if_absent_uses_null_safe_key_matching(spark, lake):
    table = lake.table("stock")
    insert_if_absent(table, stock(spark, (None, 1, "first")), ["id", "stamp"])
    source_df = stock(spark, (None, 1, "again"), (None, 2, "other"))
    stored_df = insert_if_absent(table, source_df, ["id", "stamp"])
    assert collect_sorted_rows(stored_df) == [(None, 1, "first"), (None, 2, "other")]


def test_sparse_upsert_writes_only_changed_rows(spark, lake):
    table = lake.table("stock")
    before_df = table.replace(
        spark.range(10_000, numPartitions=8).selectExpr("id", "1 AS stamp")
    )
    updates_df = spark.range(0, 10_000, 100).selectExpr("id", "2 AS stamp")
    after_df = upsert(table, updates_df, "id", "stamp")

    assert count_rows_in_new_files(before_df, after_df) == 100
    assert (
        count_rows_in_new_files(after_df, upsert(table, updates_df, "id", "stamp")) == 0
    )
    assert collect_sorted_rows(table.read().groupBy("stamp").count()) == [
        (1, 9900),
        (2, 100),
    ]
    assert collect_sorted_rows(table.read(0).groupBy("stamp").count()) == [(1, 10_000)]


def test_deleted_keys_can_be_reinserted_and_change_sets_are_compacted(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake_module, "MAX_CHANGE_SETS", 3)
    table = lake.table("stock")
    table.replace(
        stock(spark, (None, 1, "a"), (2, 1, "b"), (3, 1, "c")), partition_by=["name"]
    )
    table.change(
        ["id"], stock(spark, (3, 2, "c")), stock(spark, (None, 0, ""), (3, 0, ""))
    )
    table.append(stock(spark, (None, 3, "back")))
    table.change(["id"], stock(spark), stock(spark, (2, 0, "")))

    assert [collect_sorted_rows(table.read(version)) for version in (1, 2, 3)] == [
        [(2, 1, "b"), (3, 2, "c")],
        [(None, 3, "back"), (2, 1, "b"), (3, 2, "c")],
        [(None, 3, "back"), (3, 2, "c")],
    ]
    assert not table.version().changes


def test_sync_rows_writes_only_changes_and_preserves_out_of_scope_rows(spark, lake):
    table = lake.table("stock")
    rows = [(1, 1, None), (2, 1, "old"), (3, 1, "gone"), (9, 1, "elsewhere")]
    current_df = table.replace(stock(spark, *rows)).where("id < 9")
    desired_df = stock(spark, (1, 0, None), (2, 0, "new"), (4, 0, "added")).drop(
        "stamp"
    )
    stored_df = sync_rows(table, current_df, desired_df, ["id"], {"stamp": F.lit(2)})
    assert collect_sorted_rows(stored_df) == [
        (1, 1, None),
        (2, 2, "new"),
        (4, 2, "added"),
        (9, 1, "elsewhere"),
    ]


def test_landing_deduplicates_batches_by_content(spark, lake):
    source = FileSource("drops", "parquet", "id bigint", "loaded")
    for df in (spark.range(3), spark.range(3).repartition(2), spark.range(7, 8)):
        source.land(lake, df)
    assert collect_sorted_rows(source.reload(lake).select("id")) == [
        (0,),
        (1,),
        (2,),
        (7,),
    ]


def test_each_landed_file_is_loaded_once_regardless_of_name(spark, lake):
    source = FileSource("drops", "csv", "id string", "loaded")
    landing_dir = Path(lake.landing(source.name).make_folder().path)
    (landing_dir / "plain.csv").write_text("id\n1\n1\n")
    assert source.load_new_files(lake) == 1
    (landing_dir / "odd [2] {50%} *ñ.csv").write_text("id\n2\n")

    reopened_lake = Lake(spark, lake.root.path)
    assert [
        source.load_new_files(reopened_lake),
        source.load_new_files(reopened_lake),
    ] == [1, 0]
    loaded_df = lake.table(source.table).read()
    assert collect_sorted_rows(loaded_df.select("id", "_source")) == [
        (n, "drops") for n in "112"
    ]
    assert loaded_df.select("_source_file").distinct().count() == 2


def test_deliveries_are_published_sequentially_and_never_overwritten(spark, lake):
    landing_dir = lake.landing("drops")
    df = stock(spark, (1, 1, "b/../c"), (2, 1, "a"), (3, 1, "a"))
    delivery_counts = [
        (name, len(landing_dir.names()))
        for _, name in write_deliveries(lake, df, "name", landing_dir)
    ]
    assert delivery_counts == [("a", 1), ("b/../c", 2)]

    list(write_deliveries(lake, stock(spark, (4, 1, "a")), "name", landing_dir))
    landed_df = FileSource("drops", "parquet", df.schema, "loaded").read(lake)
    assert collect_sorted_rows(landed_df.select("id")) == [(1,), (2,), (3,)]
    assert (lake.root / "staging").names() == []


_CHARACTERS = st.sampled_from(' ,"\\\n\r\t#ñ😀') | st.characters(codec="utf-8")
_TEXT = st.none() | st.lists(_CHARACTERS, min_size=1).map("".join)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
@hypothesis_settings(max_examples=4, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(_TEXT, _TEXT), min_size=20, max_size=40))
@example(
    pairs=[("a\r\nb", "\r"), ("#", '"'), (None, None), ("\\", "\0"), ("left", "right")]
)
def test_strings_and_timestamps_round_trip_in_every_format(spark, file_format, pairs):
    rows = [(*pair, parse_utc("2026-03-01 10:00:00.000001")) for pair in pairs]
    input_df = create_literal_df(spark, rows, "left string, right string, at timestamp")
    with scratch.temporary_scratch(spark):
        stored_df = Lake.scratch(spark).table("texts").replace(input_df, file_format)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(input_df)


def test_special_character_sequences_round_trip_in_csv(spark, lake):
    sequences = (
        itertools.product(' ,"\\\n\r\0#a', repeat=length) for length in (1, 2, 3)
    )
    texts = ["".join(chars) for chars in itertools.chain(*sequences)]
    input_df = create_literal_df(
        spark, zip(texts, reversed(texts)), "first string, last string"
    )
    assert collect_sorted_rows(
        lake.table("texts").replace(input_df, "csv")
    ) == collect_sorted_rows(input_df)


def test_temporary_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    outer_df = scratch.materialize(spark.range(2), "kept")
    with scratch.temporary_scratch(spark):
        scratch_dir = scratch.get_scratch_dir(spark)
        inner_df = scratch.materialize(spark.range(3), "passing")
        assert all(scratch_dir.path in file for file in inner_df.inputFiles())
    assert scratch_dir.path.startswith(spark.conf.get(scratch.CHECKPOINT_DIR_KEY, ""))
    assert not scratch_dir.exists()
    assert outer_df.count() == 2


def test_large_csv_is_split_across_tasks_unless_multiline(lake, settings, monkeypatch):
    source = FileSource("notes", "csv", "id string, note string", "bronze_notes")
    landing_dir = Path(lake.landing(source.name).make_folder().path)
    csv_text = "id,note\n" + "".join(
        f'{number},"a ""b"", c"\n' for number in range(2000)
    )
    # Synthetic edge cases: an empty line and padded value, a multiline value, a whitespace line.
    endings = {
        "plain 50%.csv": "\n-1, x \n",
        "broken.csv": '-2,"x\ny"\n',
        "blank.csv": " \n",
    }
    for file_name, ending in endings.items():
        (landing_dir / file_name).write_text(csv_text + ending)
    unsplit_rows = collect_sorted_rows(source.read(lake).drop("_ingested_at"))

    monkeypatch.setattr(landing, "CSV_BYTES_PER_TASK", 10_000)
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    for files in (None, source.landed_files(lake)):
        df = source.read(lake, files)
        assert collect_sorted_rows(df.drop("_ingested_at")) == unsplit_rows
    file_partitions_df = df.select("_source_file", F.spark_partition_id()).distinct()
    assert [
        count
        for _, count in collect_sorted_rows(
            file_partitions_df.groupBy("_source_file").count()
        )
    ] == [1, 1, 4]
    assert source.read(lake, []).isEmpty()
