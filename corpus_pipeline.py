"""Build a training mixture from a raw corpus in five stages.

    spark-submit corpus_pipeline.py <input tables directory> <new output directory>

Each stage consumes the full output of the previous one. The first four return only the columns of
`documents`; nulls pass through unchanged, and empty input produces empty output. Null text is
treated as an empty string. The deduplication stages keep one row per set of duplicate rows, while
the other stages treat duplicates identically. See the operator docstrings for tie-breaking rules.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.corpus import DOCUMENT_COLUMNS, checkpoint_with_cleanup, read_corpus
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.exact_dedup import exact_duplicates
from tillwatch.llm.jaccard import near_duplicates
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.queries import MIN_QUALITY, TRAINING_MIX, fit_quality_scorer
from tillwatch.llm.selection import select_documents, exclude_documents


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least `MIN_QUALITY` on a classifier fit to the `labels` table."""
    return docs.select(*DOCUMENT_COLUMNS).where(
        fit_quality_scorer(docs, sf_dir) >= MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return select_documents(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return select_documents(docs, near_duplicates(docs).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    contamination = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.documents.where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mixture, returning one row per document occurrence with its epoch and sort key."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each to Parquet.

    Each checkpoint is deleted once the next is written, so scratch space holds at most two.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_corpus(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        return checkpoint_with_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline in the session configured by `spark-submit` and write the mixture."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mixture."
    )
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mixture")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
