"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features are lexicon densities, the proximity of toxic words to second-person pronouns, and the rates of
capitals, punctuation and obfuscation. Most of the lexicon is learned from the labels, so every step is fitted out
of fold to avoid label leakage: an example's features and calibration margin come from models fitted without it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from mastline.llm import arrays
from mastline.llm.frames import unique_column_name, map_texts, stage, sanitized_text
from mastline.llm.toxicity_features import (
    WEIGHT_TIERS,
    Featurizer,
    Lexicon,
    NormalizedWords,
)
from mastline.llm.training import Calibration, assign_fold, labelled_sample
from mastline.primitives import union_all
from mastline.runtime import release, run_concurrently

NUM_FOLDS = 6
GBT_PARAMS = {
    "maxIter": 20,
    "maxDepth": 3,
    "stepSize": 0.3,
    "maxBins": 64,
    "minInstancesPerNode": 3,
    "seed": 1,
}
# z-score for the Wilson lower bound on a term's toxic document rate.
WILSON_Z = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, two GBT ensembles and their calibration, or only ``prior`` if there were too few labels."""

    prior: float
    lexicon: Lexicon | None = None
    ensembles: tuple[GBTClassificationModel, ...] = ()
    calibration: Calibration | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 30_000,
        max_terms: int | None = None,
    ) -> ToxicityModel:
        """Train on at most ``max_training_rows`` rows of ``labels`` (``doc_id``, ``label``; 1 is toxic).

        The lexicon keeps every word and stem predictive of toxicity, or the top ``max_terms`` by weight if given.
        If either half of the sample lacks a class, every score falls back to the toxic label rate (0 with no labels).
        """
        sample = stage(
            labelled_sample(docs, labels, max_training_rows).withColumn(
                "fold", assign_fold(NUM_FOLDS)
            )
        )
        split_id = col("fold") % 2
        prior, n_strata = sample.agg(
            coalesce(avg("label"), lit(0.0)), count_distinct(split_id, "label")
        ).first()
        if n_strata < 4:
            release(sample)
            return cls(prior)

        lexicon = _learn_lexicon(sample, prior, max_terms)
        examples = stage(
            _out_of_fold_features(sample, lexicon)
            .repartition(1)
            .sortWithinPartitions("features")
        )
        vectors = examples.withColumn("features", array_to_vector("features"))
        splits = [vectors.where(split_id == i) for i in (0, 1)]
        ensembles = tuple(
            run_concurrently(
                docs.sparkSession,
                lambda df: GBTClassifier(**GBT_PARAMS).fit(df),
                splits,
            )
        )
        holdout_margins = (
            _with_margin(df, [model], "features")
            for df, model in zip(splits, reversed(ensembles))
        )
        calibration = Calibration.fit(
            union_all(holdout_margins).withColumnRenamed("features", "margin")
        )
        release(sample, examples)
        return cls(prior, lexicon, ensembles, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` column with the probability that each document is toxic.

        Scores depend only on the text, so duplicates score the same, and repeated rows, null ids and empty inputs
        need no special handling. Null or empty text is scored with all-zero features. Long text is not truncated.
        """
        if not self.calibration:
            return docs.withColumn("toxicity", lit(self.prior))
        temp_col = unique_column_name(docs, "features")
        lexicon = self.lexicon
        features_udf = map_texts(lambda: Featurizer(lexicon).features, "array<double>")
        featurized = docs.withColumn(
            temp_col, array_to_vector(features_udf(sanitized_text()))
        )
        return self.calibration.apply(
            _with_margin(featurized, self.ensembles, temp_col), temp_col, "toxicity"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose :meth:`score` is below the threshold, with their original columns."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.where(col("toxicity") < threshold).select("row.*")


def _with_margin(
    df: DataFrame, ensembles: Sequence[GBTClassificationModel], features_col: str
) -> DataFrame:
    """Replace the vectors in ``features_col`` with their mean margin across the ensembles."""
    margin_cols = [unique_column_name(df, f"margin_{i}") for i in range(len(ensembles))]
    for model, name in zip(ensembles, margin_cols):
        output_params = {
            model.rawPredictionCol: name,
            model.probabilityCol: "",
            model.predictionCol: "",
        }
        df = model.transform(df, {model.featuresCol: features_col, **output_params})
    margin = sum(vector_to_array(col(name))[1] for name in margin_cols) / len(
        margin_cols
    )
    return df.withColumn(features_col, margin).drop(*margin_cols)


def _learn_lexicon(sample: DataFrame, prior: float, max_terms: int | None) -> Lexicon:
    """Learn the terms predictive of toxicity, with one weight per held-out fold and a final one over all folds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            term_hashes, text_idx = _term_occurrences(NormalizedWords(batch["text"]))
            term_idx, terms = pd.factorize(term_hashes)
            bins, is_toxic = (
                term_idx * NUM_FOLDS + batch["fold"].to_numpy()[text_idx],
                batch["label"].to_numpy()[text_idx] == 1,
            )
            counts = {
                name: arrays.matrix_to_arrow(
                    np.bincount(bin_idx, minlength=len(terms) * NUM_FOLDS).reshape(
                        -1, NUM_FOLDS
                    )
                )
                for name, bin_idx in (("uses", bins), ("toxic", bins[is_toxic]))
            }
            yield pa.record_batch({"term": terms, **counts})

    def sum_other_folds(fold: int, counts_col: str) -> Column:
        return sum(
            F.sum(col(counts_col)[other]) for other in range(NUM_FOLDS) if other != fold
        )

    term_counts = sample.mapInArrow(
        count_terms, "term long, uses array<long>, toxic array<long>"
    )
    weights = array(
        *(
            _term_weight(
                sum_other_folds(fold, "toxic"), sum_other_folds(fold, "uses"), prior
            )
            for fold in range(NUM_FOLDS + 1)
        )
    )
    term_weights = (
        term_counts.groupBy("term")
        .agg(weights.alias("weights"))
        .withColumn("best", array_max("weights"))
    )
    toxic_terms = term_weights.where(col("best") >= WEIGHT_TIERS[0])
    if max_terms is not None:
        toxic_terms = toxic_terms.orderBy(desc("best"), "term").limit(max_terms)
    ranked_terms = toxic_terms.toArrow().sort_by(
        [("best", "descending"), ("term", "ascending")]
    )
    weights = (
        ranked_terms["weights"].combine_chunks().flatten().to_numpy().astype(np.float32)
    )
    return Lexicon(ranked_terms["term"].to_numpy(), weights.reshape(-1, NUM_FOLDS + 1))


def _term_occurrences(words: NormalizedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes and their text indices. Per text, a word counts once and a stem once per distinct word."""
    text_idx, (stems, word_idx) = words.hashes.owners(), words.stems()
    is_first = ~pd.Index(words.hashes.values + (text_idx << 32)).duplicated()
    stems = stems[is_first[word_idx]]
    word_idx = word_idx[is_first[word_idx]]
    return np.append(words.hashes.values[is_first], stems), np.append(
        text_idx[is_first], text_idx[word_idx]
    )


def _term_weight(n_toxic: Column, n_total: Column, prior: float) -> Column:
    """Rescale the toxic rate's Wilson lower bound from [prior, 1] to [0, 1]. Under two toxic occurrences gives 0."""
    half_width = WILSON_Z * sqrt(
        n_toxic * (n_total - n_toxic) / n_total + WILSON_Z**2 / 4
    )
    lower_bound = (n_toxic + WILSON_Z**2 / 2 - half_width) / (n_total + WILSON_Z**2)
    return when(
        n_toxic > 1, greatest((lower_bound - prior) / (1 - prior), lit(0.0))
    ).otherwise(0.0)


def _out_of_fold_features(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurizer = Featurizer(lexicon)
        for batch in arrays.rebatch_by_text_size(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                rows = batch.filter(folds == fold)
                yield rows.select(["fold", "label"]).append_column(
                    "features", featurizer.features(rows["text"], fold)
                )

    return sample.mapInArrow(featurize, "fold int, label int, features array<double>")
