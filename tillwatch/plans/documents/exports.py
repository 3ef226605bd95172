"""Read JSON Lines exports of document stores, whose records vary in schema and may be malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.json_values import (
    json_amount,
    json_type,
    json_text,
    json_value,
    with_json,
)
from tillwatch.operators.quality import REASON, first_failed_rule
from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import read_raw
from tillwatch.sources.scratch import materialize

ORDERS = "orders_classified"

# Covers both order schema versions: version 2 added loyalty_level, device and coupon.
ORDER_SCHEMA = """struct<
    order_id: string, schema_version: int, created_at: string, status: string, customer_id: string,
    customer_snapshot: struct<name: string, country: string, loyalty_level: string>,
    shipping: struct<country: string, city: string>,
    items: array<struct<
        product_id: string, name: string, category: string, quantity: bigint,
        unit_price: decimal(12,2)>>,
    currency: string, payment: struct<method: string>, risk: struct<score: double>,
    device: struct<id: string, platform: string>, coupon: string>"""

ORDER_RULES = {
    "INVALID_JSON": "is_json",
    "NOT_AN_OBJECT": "document IS NOT NULL",
    "INVALID_TOTAL": "total IS NOT NULL",
}

# The `path` and `kind` of every field in `document`, found breadth-first. Each step expands one
# nesting level, and the number of opening braces in the line is an upper bound on the depth.
_FIELDS = """aggregate(
    sequence(0, length(raw_json) - length(replace(raw_json, '{'))),
    struct(
        cast(array() AS array<struct<path: string, kind: string>>) AS found,
        array(struct(string(NULL) AS path, document AS value, 'object' AS kind)) AS level),
    (walk, step) -> struct(
        concat(walk.found, transform(walk.level, at -> struct(at.path AS path, at.kind AS kind)))
            AS found,
        flatten(transform(
            filter(walk.level, at -> at.kind = 'object'),
            at -> transform(map_entries(cast(at.value AS map<string, variant>)), field -> struct(
                concat_ws('.', at.path, field.key) AS path,
                field.value AS value,
                CASE substring_index(schema_of_variant(field.value), '<', 1)
                    WHEN 'VOID' THEN NULL WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                    WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number'
                END AS kind)))) AS level),
    walk -> filter(walk.found, field -> field.path IS NOT NULL))"""


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return every JSON field path with its type and its present, null and absent counts.

    Objects are traversed to any depth; arrays are not. A key containing a dot can collide with a
    nested field's path; a document counts once for such a path. Only per-path counts are shuffled.
    """
    # Each document also emits one marker with a null path, which gives the total document count.
    markers_expr = """inline(concat(
        array(struct(string(NULL) AS path, 'present' AS mark)),
        transform(array_distinct(fields.path), path -> struct(path, 'present' AS mark)),
        transform(array_distinct(filter(fields, field -> field.kind IS NULL).path),
                  path -> struct(path, 'null' AS mark)),
        transform(fields, field -> struct(field.path AS path, field.kind AS mark))))"""
    value_types = F.collect_set(
        F.when(~F.col("mark").isin("present", "null"), F.col("mark"))
    )
    field_stats = materialize(
        _parse_json_objects(lines)
        .selectExpr(f"{_FIELDS} AS fields")
        .selectExpr(markers_expr)
        .groupBy("path")
        .agg(
            F.when(F.size(value_types) == 1, F.get(value_types, 0))
            .otherwise("string")
            .alias("value_type"),
            F.count_if(F.col("mark") == "present").alias("present_docs"),
            F.count_if(F.col("mark") == "null").alias("null_docs"),
        ),
        "census",
    )
    absent_count = field_stats.agg(F.max("present_docs")).scalar() - F.col(
        "present_docs"
    )
    return field_stats.dropna(subset="path").withColumn("absent_docs", absent_count)


def check_email_presence(lines: DataFrame) -> DataFrame:
    """Return whether `profile.email` is present in each profile document, and its text value."""
    return _parse_json_objects(lines).select(
        "line_id",
        F.when(json_type("_id") == "BIGINT", F.expr(json_value("_id", "bigint"))).alias(
            "doc_id"
        ),
        json_type("profile.email").isNotNull().alias("has_email_field"),
        json_text("profile.email").alias("email"),
    )


def classify_orders(lines: DataFrame) -> DataFrame:
    """Add `quality_reason` to invalid lines, and `order`, `total` and `coupon_state` to valid ones."""
    coupon_type = json_type("coupon")
    coupon_state = (
        F.when(coupon_type.isNull(), "absent")
        .when(coupon_type == "VOID", "null")
        .when(json_text("coupon") == "", "empty")
        .otherwise("set")
    )
    is_valid = F.col(REASON).isNull()
    return (
        with_json(lines)
        .withColumn("total", json_amount(json_value("total")))
        .withColumn(REASON, first_failed_rule(ORDER_RULES))
        .select(
            *lines.columns,
            REASON,
            F.when(is_valid, F.try_variant_get("document", "$", ORDER_SCHEMA)).alias(
                "order"
            ),
            "total",
            F.when(is_valid, coupon_state).alias("coupon_state"),
        )
    )


def flexible_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the union schema of the profile collection and count how often each field occurs."""
    return profile_json_fields(_read_json_lines(spark, data_dir, "profile"))


def email_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish a missing email field from an explicit null, which a union schema cannot do."""
    return check_email_presence(_read_json_lines(spark, data_dir, "profile"))


def order_validation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse orders of both schema versions; malformed lines are stored with raw text and reason."""
    classified = classify_orders(_read_json_lines(spark, data_dir, "order"))
    orders = (lake or Lake.scratch(spark)).table(ORDERS).replace(classified)
    quantities = F.when(
        F.col(REASON).isNull(), F.coalesce("order.items.quantity", F.array())
    )
    units = F.aggregate(F.array_compact(quantities), F.lit(0).cast("bigint"), F.try_add)
    return orders.select(
        "line_id",
        REASON,
        "order.order_id",
        "order.schema_version",
        "order.status",
        F.col("order.shipping.country").alias("shipping_country"),
        "total",
        F.array_size(quantities).alias("item_count"),
        units.alias("units"),
        "coupon_state",
    )


def _read_json_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    lines = read_raw(spark, data_dir, "document_lines")
    return lines.where(F.col("doc_kind") == kind).select("line_id", "raw_json")


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    return with_json(lines).where(F.col("document").isNotNull())
