"""Queries that run the corpus operators with production settings on a directory's full tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.corpus import is_held_out, read_corpus
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.exact_dedup import exact_duplicates
from tillwatch.llm.jaccard import near_duplicates
from tillwatch.llm.language_model import score_documents
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_dedup import drop_common_lines
from tillwatch.llm.mixing import MixtureConfig, mix_sources
from tillwatch.llm.quality import fit_quality_model, quality_score
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.url_filter import filter_urls

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Number of folds per model; one fold is held out for evaluation.
LANGUAGE_MODEL_FOLDS = 5
QUALITY_FOLDS = 3

MIN_QUALITY = 0.5

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# The token budget equals the corpus size; curated sources and smaller languages are upweighted.
TRAINING_MIX = MixtureConfig(
    domains={
        f"src{source_id}": "reference" if source_id < 16 else "books"
        for source_id in range(10, 20)
    },
    other_domain="web",
    weights={
        "domain": {"web": 5, "reference": 3, "books": 2},
        "lang": {"en": 8, "de": 3, "fr": 3, "es": 3},
    },
    max_epochs=2,
)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with five-word shingle Jaccard similarity >= 0.8."""
    return near_duplicates(read_corpus(spark, data_dir)).drop("text_hash")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).documents.drop("text_hash")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window.

    The vocabulary is read from `tokenizer_dir` (default: the `TOKENIZER_DIR` environment variable).
    """
    vocab_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY
    counts = count_tokens(read_corpus(spark, data_dir), str(vocab_path))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    return score_documents(
        read_corpus(spark, data_dir), ~is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_corpus(spark, data_dir)).drop("text_hash")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, their locations and the permitted use."""
    return scan_licenses(read_corpus(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture manifest: the sampled documents with their epoch and read order."""
    mixture = mix_sources(read_corpus(spark, data_dir), TRAINING_MIX)
    return mixture.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = is_held_out(QUALITY_FOLDS)
    score = fit_quality_scorer(docs, data_dir)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def fit_quality_scorer(docs: DataFrame, data_dir: str) -> Column:
    """Fit the quality model on the training-fold labels in `data_dir` and return its score column."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels").where(
        ~is_held_out(QUALITY_FOLDS)
    )
    return quality_score(fit_quality_model(docs, labels))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page based on its own URL or the URLs of its aliases."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return filter_urls(read_corpus(spark, data_dir, "pages"), rules)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return line counts and the remaining text's hash."""
    cleaned = drop_common_lines(
        read_corpus(spark, data_dir), min_documents=10, min_length=1
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
