"""The corpus tables, and the column expressions and checkpoints that the operators share."""

import functools
import string
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_dimension
from tillwatch.session import temporary_settings
from tillwatch.sources.scratch import materialize, temporary_copy

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITE_SPACE = " \t\n\v\f\r"

_CHECKPOINT_SETTINGS = {
    # Once a step is stored nothing can need its shuffle files, which may be as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_intermediate_checkpoints: ContextVar[ExitStack | None] = ContextVar(
    "passing_steps", default=None
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Scan `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def checkpoint(rows: DataFrame, label: str) -> DataFrame:
    """Store a step in the cluster's shared checkpoint folder, where it outlives any executor."""
    with temporary_settings(rows.sparkSession, _CHECKPOINT_SETTINGS):
        if cleanup := _intermediate_checkpoints.get():
            return cleanup.enter_context(temporary_copy(rows, label))
        return materialize(rows, label)


def checkpoint_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `checkpointed`, and also count the rows while they are written."""
    written = Observation()
    stored = checkpoint(rows.observe(written, F.count("*").alias("rows")), label)
    return stored, written.get["rows"]


def checkpoint_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store what `compute` returns, and then remove the checkpoints that it made on the way."""
    with ExitStack() as cleanup:
        outer = _intermediate_checkpoints.set(cleanup)
        try:
            result = compute()
        finally:
            _intermediate_checkpoints.reset(outer)
        return checkpoint(result, label)


def leaves_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator store its small result and then remove its own bulky checkpoints."""

    @functools.wraps(operator)
    def run(*arguments, **options) -> DataFrame:
        return checkpoint_with_cleanup(
            lambda: operator(*arguments, **options), operator.__name__
        )

    return run


def join_without_broadcast(
    rows: DataFrame, notes: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join bulky rows to small notes, one per key, whose number grows with the corpus.

    The notes are never broadcast, so a trial on a small corpus runs the same plan as the real one.
    They are hashed per partition, which spares sorting the rows.
    """
    return join_dimension(rows, notes.hint("shuffle_hash"), key, how)


def text_or_empty() -> Column:
    """The `text` column, with null as the empty text."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """The `doc_id` and non-null `text` of each row, and any further columns asked for."""
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *more
    )


def text_hash() -> Column:
    """Tells apart different texts that share a `doc_id` or have none."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def document_key() -> Column:
    """A join key that is never null and that only rows with the same id and text share."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash()).alias(
        "document"
    )


def short_digest(value: Column) -> Column:
    """128 bits of SHA-256, enough to stand for a value among trillions."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(folds: int) -> Column:
    """Whether the CRC-32 of `doc_id` as text leaves 1 modulo `folds`; false without an id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)
