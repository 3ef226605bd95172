"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    join_without_broadcast,
    checkpoint,
    document_key,
    short_digest,
    text_or_empty,
)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from each row's `text`, and add or replace `n_lines` and `n_dropped`.

    Texts are split on line feeds. A line's key is the line trimmed of whitespace and
    ASCII-lowercased. A line is dropped if its key has at least `min_length` code points and occurs
    in at least `min_documents` documents. The remaining lines keep their original text and order.

    A null or empty text counts as one empty line, and a text whose lines are all dropped becomes
    empty. Rows with the same id (including null) and the same text count as one document, but each
    produces its own output row.

    Lines are shuffled as hashes and positions only. Counts use map-side aggregation, and Spark can
    split skewed partitions in the join that flags common lines.
    """
    lines = F.split(text_or_empty(), "\n")
    line_hashes = checkpoint(
        docs.select(document_key(), lines.alias("lines"))
        .select("document", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.length("line") >= min_length)
        .select(
            "document",
            "position",
            short_digest(ascii_lower(F.col("line"))).alias("key"),
        ),
        "lines",
    )
    common_keys = (
        line_hashes.groupBy("key")
        .agg(F.count_distinct("document").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("key")
    )
    dropped_by_doc = (
        join_without_broadcast(line_hashes, common_keys, "key", "left_semi")
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    dropped_positions = F.coalesce("dropped", F.array())
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    base_docs = docs.drop("n_lines", "n_dropped")
    keyed_docs = base_docs.select(
        document_key(), "text", F.expr("struct(* EXCEPT (text))").alias("rest")
    )
    output_columns = {name: F.col("rest")[name] for name in base_docs.columns} | {
        "text": cleaned_text
    }
    return (
        join_without_broadcast(
            keyed_docs, checkpoint(dropped_by_doc, "dropped-lines"), "document"
        )
        .withColumn("lines", lines)
        .select(
            *(column.alias(name) for name, column in output_columns.items()),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.size(dropped_positions).cast("bigint").alias("n_dropped"),
        )
    )
