"""Size-bounded training samples and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, tanh, xxhash64

from mastline.llm.frames import unique_column_name, sanitized_text
from mastline.runtime import broadcast_if_small

# Weight of the raw margin in the final score. Breaks ties between texts with the same calibrated probability.
TIE_BREAK = 0.002
_SAMPLING_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest ``key_cols`` hash, deterministically across runs and partitionings.

    Rows are pre-filtered to about twice the limit, so that each task does not send its own top ``max_rows`` rows.
    """
    row_hash = pmod(xxhash64(*key_cols), lit(_SAMPLING_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(row_hash < int(fraction * _SAMPLING_HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the distinct ``text`` and ``label`` pairs of at most ``max_rows`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label``. Labels other than 0 and 1, and null ids, are ignored.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).select("doc_id", "label")
    sampled_labels = broadcast_if_small(
        bounded_sample(valid_labels, max_rows, "doc_id", "label"), max_rows
    )
    examples = docs.select("doc_id", sanitized_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return examples.select("text", col("label").cast("int")).distinct()


def assign_fold(n_folds: int) -> Column:
    """Return a fold index in ``[0, n_folds)`` from the text's hash, so duplicate texts share a fold."""
    return pmod(xxhash64("text"), lit(n_folds)).cast("int")


@dataclass(frozen=True)
class Calibration:
    """Isotonic calibration from a classifier's margin to the probability of label 1."""

    steps: IsotonicRegressionModel

    @classmethod
    def fit(cls, holdout: DataFrame) -> Calibration:
        """Fit on the ``margin`` and ``label`` of examples that the classifier was not trained on."""
        return cls(IsotonicRegression(featuresCol="margin").fit(holdout))

    def apply(self, df: DataFrame, margin_col: str, output_col: str) -> DataFrame:
        """Add the calibrated probability as ``output_col`` and drop ``margin_col``."""
        isotonic_col = unique_column_name(df, "step")
        df = self.steps.transform(
            df,
            {
                self.steps.featuresCol: margin_col,
                self.steps.predictionCol: isotonic_col,
            },
        )
        scaled_margin = (1 + tanh(margin_col)) / 2
        return df.withColumn(
            output_col, (1 - TIE_BREAK) * col(isotonic_col) + TIE_BREAK * scaled_margin
        ).drop(isotonic_col, margin_col)
