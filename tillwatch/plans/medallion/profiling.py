"""Profile raw string data before cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.parsing import (
    NUMBER,
    matches,
    read_amount,
    read_integer,
    read_time,
)
from tillwatch.sources.raw import read_raw


def profile_transactions(raw_df: DataFrame) -> DataFrame:
    """Return one row with counts of rows, distinct raw ids and null or unparseable amounts."""
    return raw_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        (F.count("*") - F.count(read_amount("amount"))).alias("invalid_amounts"),
    )


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer types in one pass by counting values that parse as integers, numbers and timestamps.

    Each column gets the narrowest type that fits all of its non-null values, so a single "N/A"
    keeps it a string.
    """

    def count_parseable_values(name: str) -> Column:
        quoted_name = f"`{name}`"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted_name).alias("non_null"),
            F.count(read_integer(quoted_name)).alias("integers"),
            F.count(F.when(matches(quoted_name, NUMBER), True)).alias("numbers"),
            F.count(read_time(quoted_name)).alias("times"),
        )

    non_null_count = F.col("non_null")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(F.col("integers") == non_null_count, "bigint")
        .when(F.col("numbers") == non_null_count, "double")
        .when(F.col("times") == non_null_count, "timestamp")
        .otherwise("string")
    )
    return (
        raw_df.agg(
            F.array(*map(count_parseable_values, raw_df.columns)).alias("columns")
        )
        .select(F.inline("columns"))
        .withColumn("inferred_type", inferred_type)
    )


def bronze_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the initial transaction load for duplicate ids and invalid amounts."""
    return profile_transactions(read_raw(spark, data_dir, "raw_transactions"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for the initial transaction load without sampling."""
    return infer_column_types(read_raw(spark, data_dir, "raw_transactions"))
