"""Detect schema drift in a clickstream batch and merge it with schema evolution."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.dedup import latest_per_key, find_duplicate_keys
from tillwatch.operators.joins import union_by_name
from tillwatch.operators.quality import DataQualityError
from tillwatch.plans.medallion.bronze import clickstream_source
from tillwatch.sources.lake import Lake
from tillwatch.sources.landing import FileSource, with_ingestion_metadata
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.raw import read_raw

FieldPath = tuple[str, ...]

# Deduplication keeps the latest event_ts; the other columns are only tie-breakers.
_DEDUP_ORDER = (
    "event_ts",
    "customer_id",
    "product_id",
    "event_type",
    "_platform",
    "_session",
)


def next_release_source(schema: StructType) -> FileSource:
    """Return the landing source for clickstream events from the new app release."""
    return FileSource("events_json_v2", "json", schema, "bronze_events_v2")


def merge_events(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the history, keeping all columns and deduplicating by event id.

    Existing rows take precedence over batch rows with the same id, so the merge is idempotent.
    Rows with a null id are dropped.
    """
    combined_df = union_by_name(
        [
            batch.withColumn("_known", F.lit(False)),
            history.withColumn("_known", F.lit(True)),
        ]
    )
    candidates = combined_df.where(F.col("event_id").isNotNull()).withColumns(
        {
            "_platform": F.col("context.platform"),
            "_session": F.col("context.session_id"),
        }
    )
    new_columns = [name for name in batch.columns if name not in history.columns]
    deduped_df = latest_per_key(
        candidates, ["event_id"], ["_known", *_DEDUP_ORDER, *new_columns]
    )
    return deduped_df.drop("_known", "_platform", "_session")


def diff_schemas(history: StructType, batch: StructType) -> list[tuple[str, FieldPath]]:
    """Return the leaf fields that were added, removed or changed type in the batch schema."""
    old = dict(_iter_leaf_types(history))
    new = dict(_iter_leaf_types(batch))
    return [
        *(("new_field", path) for path in new if path not in old),
        *(("missing_field", path) for path in old if path not in new),
        *(
            ("changed_type", path)
            for path in new
            if old.get(path, new[path]) != new[path]
        ),
    ]


def build_schema_drift_report(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Count batch rows and distinct ids per changed field, per new event type and in total."""
    changes = diff_schemas(history.schema, batch.schema)

    def build_tag(finding: str, name: Column, condition: Column) -> Column:
        return F.when(
            condition, F.struct(F.lit(finding).alias("finding"), name.alias("name"))
        )

    event_type = F.col("event_type").cast("string")
    known_types = history.select(
        F.lit("new_event_type").alias("finding"), event_type.alias("name")
    )
    tags = [
        build_tag("batch_total", F.lit("all"), F.lit(True)),
        build_tag("new_event_type", event_type, event_type.isNotNull()),
        *(
            build_tag(finding, F.lit(".".join(path)), _nested_column(path).isNotNull())
            for finding, path in changes
            if finding != "missing_field"
        ),
    ]
    tagged_df = batch.select(
        F.inline(F.array_compact(F.array(*tags))),
        "event_id",
        F.lit(True).alias("_is_row"),
    )
    # Report schema changes and the batch total even when their row count is zero.
    defaults = [
        ("batch_total", "all"),
        *((finding, ".".join(path)) for finding, path in changes),
    ]
    return (
        union_by_name(
            [
                tagged_df,
                create_literal_df(
                    batch.sparkSession, defaults, "finding string, name string"
                ),
            ]
        )
        .groupBy("finding", "name")
        .agg(
            F.count("_is_row").alias("row_count"),
            F.count_distinct("event_id").alias("distinct_ids"),
        )
        .join(known_types.distinct(), ["finding", "name"], "left_anti")
    )


def event_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the latest clickstream batch and the history."""
    history = read_raw(spark, data_dir, "web_events")
    return build_schema_drift_report(
        history, read_raw(spark, data_dir, "web_events_v2")
    )


def event_schema_evolution_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the clickstream batch and history into a new table with the evolved schema."""
    lake = lake or Lake.scratch(spark)
    history = read_raw(spark, data_dir, "web_events")
    batch = read_raw(spark, data_dir, "web_events_v2")
    source = next_release_source(batch.schema)
    source.land(lake, batch)
    annotated_df = with_ingestion_metadata(
        history, clickstream_source(history.schema).name, data_dir
    )
    merged_df = lake.table(source.table).replace(
        merge_events(annotated_df, source.read(lake))
    )

    missing_columns = sorted(set(batch.columns) - set(merged_df.columns))
    if missing_columns:
        raise DataQualityError(
            f"{source.table} lacks the delivered columns {missing_columns}"
        )
    if not find_duplicate_keys(merged_df, ["event_id"]).isEmpty():
        raise DataQualityError(f"{source.table} holds an event id twice")
    return merged_df.select(
        "event_id",
        "customer_id",
        "product_id",
        "event_type",
        "event_ts",
        "context.platform",
        "context.session_id",
        "app_version",
        F.col("_source").alias("source"),
    )


def _iter_leaf_types(
    schema: StructType, prefix: FieldPath = ()
) -> Iterator[tuple[FieldPath, str]]:
    for field in schema:
        path = (*prefix, field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_types(field.dataType, path)
        else:
            yield path, field.dataType.simpleString()


def _nested_column(path: FieldPath) -> Column:
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in path))
