"""Filter a corpus by an operator's results, using `doc_id` and `text_hash` as the join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import DOCUMENT_COLUMNS, join_without_broadcast, document_key


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the selected documents, deduplicated on id and text by keeping the minimum row."""
    deduplicated = (
        _with_document_key(docs).groupBy("document").agg(F.min("row").alias("row"))
    )
    return deduplicated.join(
        _distinct_document_keys(selected_keys).hint("shuffle_hash"),
        "document",
        "left_semi",
    ).select("row.*")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return all rows whose document key is not in `excluded_keys`."""
    return join_without_broadcast(
        _with_document_key(docs),
        _distinct_document_keys(excluded_keys),
        "document",
        "left_anti",
    ).select("row.*")


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), F.struct(*DOCUMENT_COLUMNS).alias("row"))


def _distinct_document_keys(df: DataFrame) -> DataFrame:
    return df.select(F.struct("doc_id", "text_hash").alias("document")).distinct()
