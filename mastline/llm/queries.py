"""Queries that run each corpus operator on the full tables in a data directory and return a compact report."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from mastline.llm import bpe, personal_data, secret_scan, vector_search
from mastline.llm.decontamination import find_leaks
from mastline.llm.line_dedup import dedup_lines
from mastline.llm.near_dedup import SimilarityConfig, near_duplicate_classes
from mastline.llm.quality import QualityModel
from mastline.llm.token_counts import TokenizerFile, count_tokens
from mastline.llm.toxicity import ToxicityModel

# Reference DuckDB SQL for some of these queries, used by the tests to compute expected results.
SQL_FOLDER = Path(__file__).parent / "sql"

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096
VECTOR_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``column`` from the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", col(column).alias("label"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir, "toxic"))
    return _build_score_report(model.score(docs), "toxicity", TOXICITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document and benchmark item pairs where the document has at least 80% of the item's 5-word shingles."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by rule, a digest of the rule spans, and all rule and model spans."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.generate_training_strings(docs))
    return _build_span_report(
        secret_scan.scan_secrets(docs, model), "secrets", secret_scan.RULE_KINDS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, read_training_labels(spark, data_dir, "quality"))
    return _build_score_report(model.score(docs), "quality", QUALITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by fixed-point inner product, excluding itself."""
    vectors = vector_search.to_fixed_point(
        read_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return vector_search.top_k(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear earlier in the corpus and return each document's removed lines and remaining text."""
    deduped_docs = dedup_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long")
    return deduped_docs.select(
        "doc_id", "n_lines", n_removed.alias("n_removed"), "removed_lines", "text"
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    tokenizer = TokenizerFile.load(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by 2-word shingles and flag the canonical document of each cluster."""
    clusters = near_duplicate_classes(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    is_canonical = col("doc_id") == col("component_id")
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by rule, a digest of the rule spans, and all rule and bootstrapped spans."""
    scanned_docs = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(scanned_docs, "personal_data", personal_data.RULE_KINDS)


def bpe_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


ALL_QUERIES = (
    toxicity_scores,
    benchmark_leaks,
    secret_findings,
    quality_scores,
    nearest_vectors,
    deduplicated_lines,
    token_counts,
    near_duplicates,
    personal_data_findings,
    bpe_digests,
)


def _build_score_report(
    scored_docs: DataFrame, score: str, threshold: float
) -> DataFrame:
    predicted = (col(score) >= threshold).cast("int")
    return scored_docs.select(
        "doc_id",
        held_out().alias("held_out"),
        col(score).alias("score"),
        predicted.alias("predicted"),
    )


def _build_span_report(
    scanned_docs: DataFrame, spans_col: str, rule_kinds: tuple[str, ...]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
    )
