"""Test the toxicity and quality classifiers on held-out documents. The insults are synthetic test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mastline.llm import queries
from mastline.llm.quality import QualityModel
from mastline.llm.toxicity import ToxicityModel
from mastline.llm.toxicity_features import Featurizer, Lexicon, NormalizedWords
from mastline.llm.training import labelled_sample
from mastline.runtime import create_small_df
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import rows

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)],
)
def test_held_out_scores_meet_auc_recall_and_calibration_targets(
    spark, large_sample_dir, query, label, threshold
):
    scores = query(spark, large_sample_dir).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= threshold)).all()
    )
    held_out = scores[scores.held_out].merge(
        queries.read_table(spark, large_sample_dir, "labels").toPandas()
    )
    positives, negatives = (
        held_out.score[held_out[label] == value].to_numpy() for value in (1, 0)
    )
    assert (positives[:, None] > negatives).mean() > 0.97
    assert (positives >= threshold).mean() > 0.9 and (
        negatives < threshold
    ).mean() > 0.9
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.02


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = {
        name: F.abs(col(name) - queries.held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_labels).write.parquet(
        str(Path(tmp_path, "labels.parquet"))
    )
    docs.select("doc_id", "text").write.parquet(
        str(Path(tmp_path, "documents.parquet"))
    )
    for query in (queries.toxicity_scores, queries.quality_scores):
        assert collect_by_doc_id(query(spark, str(tmp_path)), "score") == pytest.approx(
            collect_by_doc_id(query(spark, sample_dir), "score")
        )


@pytest.mark.parametrize(
    ("model", "column", "labels", "expected"),
    [
        (ToxicityModel, "toxicity", [], 0.0),
        (
            ToxicityModel,
            "toxicity",
            [(0, 1), (1, 0), (1, 0), (2, None), (None, 1)],
            0.5,
        ),
        (QualityModel, "quality", [], 0.5),
        (QualityModel, "quality", [(0, 1), (1, 1), (2, 7)], 1.0),
    ],
)
def test_falls_back_to_class_prior_with_too_few_labels(
    spark, model, column, labels, expected
):
    docs = documents(spark, ["one text", "another", None])
    assert (
        collect_by_doc_id(
            model.fit(docs, create_small_df(spark, labels, LABEL_SCHEMA)).score(docs),
            column,
        )
        == [expected] * 3
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 2) AS label"
    )
    sample_a, sample_b = (
        rows(labelled_sample(docs, docs.repartition(num_partitions), 50))
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50


def test_lexicon_keeps_all_toxic_terms_unless_max_terms_is_set(spark):
    toxic_text = generate_text("hostile", 80_000)
    docs = documents(
        spark,
        [f"{generate_text(n, 20)} {toxic_text if n < 12 else ''}" for n in range(48)],
    )
    labels = create_small_df(spark, [(n, int(n < 12)) for n in range(48)], LABEL_SCHEMA)
    full_lexicon = ToxicityModel.fit(docs, labels).lexicon
    assert (
        len(full_lexicon.terms) > 50_000
        and np.isin(
            NormalizedWords(pa.array([toxic_text])).hashes.values, full_lexicon.terms
        ).all()
    )
    capped_lexicon = ToxicityModel.fit(docs, labels, max_terms=100).lexicon
    assert capped_lexicon.terms.tolist() == full_lexicon.terms[:100].tolist()


def test_features_handle_obfuscation_and_respect_document_boundaries():
    featurizer = Featurizer(
        Lexicon(np.empty(0, np.int64), np.empty((0, 1), np.float32))
    )
    texts = ["", "YOU “1d10t”!!", "idiot", "you are a b i g fooool"]
    empty, leetspeak, single_word, spaced = (
        dict(zip(featurizer.columns(pa.array(texts)), row))
        for row in featurizer.features(pa.array(texts)).to_pylist()
    )
    assert not any(empty.values())
    assert (
        leetspeak["seed_share"],
        leetspeak["addressed_hits"],
        leetspeak["closeness"],
    ) == (0.5, 1, 0.5)
    assert (
        min(leetspeak[name] for name in ("capitals", "exclamations", "stand_ins")) > 0
    )
    assert (
        single_word["seed_share"],
        single_word["addressed_hits"],
        single_word["closeness"],
    ) == (1, 0, 0)
    assert (
        spaced["spaced_letters"] > 0
        and spaced["stretched_letters"] > 0
        and spaced["seed_share"] == 0
    )
