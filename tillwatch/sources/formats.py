"""Readers and writers for CSV, JSON Lines, text and Parquet, with round-trip-safe options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted values may contain newlines, so each CSV file is read by a single task. Limiting the rows
# per file keeps those tasks short.
CSV_ROWS_PER_FILE = 2_000_000

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Reject whitespace-only lines, because whether Spark skips them depends on `multiLine`.
_CSV_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
)

# Columns here either have a few thousand distinct values or are nearly unique. A small dictionary
# fits the former and falls back to plain encoding early for the latter, cutting write time by 1/3.
DICTIONARY_BYTES = 32 * 1024

WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS
    | _TIMESTAMP_OPTIONS
    | {"maxRecordsPerFile": str(CSV_ROWS_PER_FILE)},
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {"parquet.dictionary.page.size": str(DICTIONARY_BYTES)},
    "text": {},
}
READ_OPTIONS = {
    # `charToEscapeQuoteEscaping` defaults to NUL, which would strip NULs from quoted values.
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "charToEscapeQuoteEscaping": '"', "timeZone": "UTC"},
    "json": {"timeZone": "UTC"},
    "parquet": {},
    "text": {},
}


def create_file_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer for the format. Saving fails if the output directory already exists."""
    return df.write.format(file_format).options(**WRITE_OPTIONS[file_format])


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read files and directories recursively.

    Without a schema, JSON fields are merged across all documents and CSV columns are strings.
    Empty strings in CSV are read as null.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, **READ_OPTIONS[file_format] | options
    )
    return reader.load(list(paths), file_format, schema)


def find_splittable_csv_files(
    spark: SparkSession, paths: Sequence[str], min_bytes: int
) -> list[str]:
    """Return the CSV files larger than `min_bytes` that are splittable (one record per line)."""
    lines = read_files(spark, paths, "text").where(
        F.col("_metadata.file_size") > min_bytes
    )
    is_splittable = F.bool_and(F.col("value").rlike(_CSV_RECORD_PATTERN)).alias("whole")
    files = (
        lines.select("_metadata.file_path", "value")
        .groupBy("file_path")
        .agg(is_splittable)
    )
    return [file_path for file_path, _ in files.where("whole").collect()]


def read_partitioned(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a directory written with `partitionBy`; the partition columns come last."""
    return spark.read.options(**READ_OPTIONS[file_format]).load(
        path, file_format, schema
    )


def get_file_stats(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row with the data files' `file_count` and `size_bytes`, without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.agg(
        F.count("*").alias("file_count"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"),
    )
