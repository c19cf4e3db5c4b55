"""Text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on high-quality text and the other on low-quality text. Texts are compressed in short
blocks, because on longer inputs back-references into the text itself outweigh the dictionary. The size difference
per input byte is calibrated into a probability on examples held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    length,
    lit,
    median,
    octet_length,
    sequence,
    substring,
    try_divide,
)

from mastline.llm.frames import unique_column_name, map_texts, stage, sanitized_text
from mastline.llm.training import (
    Calibration,
    bounded_sample,
    assign_fold,
    labelled_sample,
)
from mastline.runtime import release

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 112_640
COMPRESSION_LEVEL = 3
# One fold is held out for calibration.
NUM_FOLDS = 3
# Smooth each score with this many bytes of typical text, so that noise does not dominate short texts.
SMOOTHING_BYTES = 256


@dataclass(frozen=True)
class QualityModel:
    """Low- and high-quality dictionaries with their calibration, or only ``prior`` if there were too few labels."""

    prior: float
    dictionaries: tuple[bytes, bytes] | None = None
    typical_saving: float = 0.0
    calibration: Calibration | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        max_blocks: int = 8_000,
    ) -> QualityModel:
        """Train on at most ``max_training_rows`` rows of ``labels`` (``doc_id``, ``label``; 1 is high quality).

        Each dictionary is trained on at most ``max_blocks`` 1 KiB blocks sampled from across those texts. If either
        class has no text or the calibration set is empty, every score falls back to the positive label rate, or to
        0.5 when there are no labels.
        """
        sample = stage(labelled_sample(docs, labels, max_training_rows))
        prior = sample.agg(coalesce(avg("label"), lit(0.5))).first()[0]
        holdout_df = sample.where(assign_fold(NUM_FOLDS) == 0)
        train_df = sample.where(assign_fold(NUM_FOLDS) != 0)
        negative_blocks, positive_blocks = (
            _sample_blocks(train_df.where(col("label") == label), max_blocks)
            for label in (0, 1)
        )
        model = cls(prior)
        if negative_blocks and positive_blocks and not holdout_df.isEmpty():
            dictionaries = _train_dictionary(negative_blocks), _train_dictionary(
                positive_blocks
            )
            savings = stage(
                holdout_df.select(
                    "label",
                    _compression_savings(dictionaries).alias("saved"),
                    _text_byte_length().alias("size"),
                )
            )
            median_saving = savings.agg(
                coalesce(median(try_divide("saved", "size")), lit(0.0))
            ).first()[0]
            margins = savings.withColumn(
                "margin", _smoothed_margin(col("saved"), col("size"), median_saving)
            )
            model = cls(prior, dictionaries, median_saving, Calibration.fit(margins))
            release(savings)
        release(sample)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``quality`` column with the probability that each text is high quality.

        The score depends only on the text, so identical texts score the same, and duplicate rows, null ids and
        empty input need no special handling. Null and empty texts get the score of a typical text. Long texts are
        not truncated.
        """
        if not self.calibration:
            return docs.withColumn("quality", lit(self.prior))
        margin_col = unique_column_name(docs, "margin")
        margin = _smoothed_margin(
            _compression_savings(self.dictionaries),
            _text_byte_length(),
            self.typical_saving,
        )
        return self.calibration.apply(
            docs.withColumn(margin_col, margin), margin_col, "quality"
        )


def _sample_blocks(examples: DataFrame, max_blocks: int) -> list[bytes]:
    texts = examples.select(col("text").cast("binary").alias("bytes")).where(
        length("bytes") > 0
    )
    block_starts = texts.withColumn(
        "start", explode(sequence(lit(1), length("bytes"), lit(BLOCK_BYTES)))
    )
    blocks = block_starts.select(
        substring("bytes", col("start"), BLOCK_BYTES).alias("block")
    )
    return [
        bytes(row.block)
        for row in bounded_sample(blocks, max_blocks, "block").collect()
    ]


def _train_dictionary(blocks: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated blocks if there is too little data."""
    if len(blocks) < 16 or sum(map(len, blocks)) < 8 * BLOCK_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _text_byte_length() -> Column:
    return octet_length(coalesce("text", lit("")))


def _smoothed_margin(
    saved_bytes: Column, text_bytes: Column, typical_saving: float
) -> Column:
    return (saved_bytes + SMOOTHING_BYTES * typical_saving) / (
        text_bytes + SMOOTHING_BYTES
    )


def _compression_savings(dictionaries: tuple[bytes, bytes]) -> Column:
    """Return the bytes saved by compressing ``text`` with the high-quality rather than the low-quality dictionary."""

    def make_batch_scorer() -> Callable[[pa.Array], pa.Array]:
        compress_negative, compress_positive = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in dictionaries
        )

        def count_saved_bytes(text: bytes) -> int:
            blocks = (
                text[start : start + BLOCK_BYTES]
                for start in range(0, len(text), BLOCK_BYTES)
            )
            return sum(
                len(compress_negative(block)) - len(compress_positive(block))
                for block in blocks
            )

        return lambda texts: pa.array(
            map(count_saved_bytes, texts.cast(pa.binary()).to_pylist()), pa.int64()
        )

    return map_texts(make_batch_scorer, "long")(sanitized_text())
