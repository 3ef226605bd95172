"""Small synthetic corpora for tests."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, sample_dir
from tillwatch.sources.literals import create_literal_df

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "document text_hash key line lines position size shingles serial member digest length score "
    "kept n_tokens epoch domain leaf row draw label quality trains words seeds"
).split()

# Spread a few dozen rows across multiple partitions and Arrow batches, and disable auto-broadcast.
SMALL_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(num_words: int, seed: int | str, vocab_size: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Covers nulls, blanks, special characters, very long text, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "ÀB àb  \x85\x1c x\0y 😀 İ é"),
    (-5, random_text(60_000, "long")),
    (-6, "x" * 100_000),
    (-7, "a row that comes twice over"),
    (-7, "a row that comes twice over"),
    (-7, "another text under the same id"),
    (None, "a row that comes twice over"),
    (None, None),
    (2**63 - 1, "the greatest id"),
]


def make_corpus(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id`, `text` and columns with conflicting names."""
    df = create_literal_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_query_matches(spark: SparkSession, query, reference_sql: str) -> None:
    sf_dir = sample_dir("sf0.01")
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(reference_sql).to_arrow_table()
    actual = query(spark, sf_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
