"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Null and empty texts pass every filter, long texts are not truncated, rows with a null
``doc_id`` are never flagged as duplicates or contaminated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from mastline.llm import bpe
from mastline.llm.decontamination import drop_contaminated
from mastline.llm.frames import stage
from mastline.llm.line_dedup import dedup_lines
from mastline.llm.near_dedup import drop_near_duplicates
from mastline.llm.queries import (
    ENCODING_TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
    tokenizer_path,
    read_training_labels,
)
from mastline.llm.toxicity import ToxicityModel
from mastline.runtime import release


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Duplicates get the same prediction."""
    model = ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, drop documents whose lines were all removed, and update ``n_chars``."""
    deduped = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    n_removed = size("removed_lines")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(n_removed > 0, text_length).otherwise(col("row.n_chars"))
        )
    return (
        deduped.where((n_removed == 0) | (n_removed < col("n_lines")))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain most of a benchmark item in ``sf_dir``, or a long passage from one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``n_tokens``, ``packed_ids`` and a SHA-256 hash of the decoded text."""
    encoded = bpe.round_trip(
        docs, bpe.Vocabulary.load(tokenizer_path(ENCODING_TOKENIZER))
    )
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    to_release = []
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
        release(*to_release)
        to_release = [docs]
    return docs
