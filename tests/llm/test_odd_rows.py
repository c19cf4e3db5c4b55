"""Test every operator and stage on nulls, empty and very long texts, duplicate rows, column conflicts and empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from mastline.llm import bpe, queries, secret_scan
from mastline.llm.line_dedup import dedup_lines
from mastline.llm.near_dedup import near_duplicate_classes
from mastline.llm.personal_data import find_personal_data
from mastline.llm.quality import QualityModel
from mastline.llm.token_counts import TokenizerFile, count_tokens
from mastline.llm.toxicity import ToxicityModel
from mastline.runtime import create_small_df
from tests.llm.corpus import generate_text
from tests.support import run_selected_cases

# The insults, email address and password are synthetic test data.
LONG_TEXT = (
    "\n".join(generate_text(line, 500) for line in range(100))
    + "\nmail me@example.org password=hunter2hunter2"
)
TOXIC_TEXT = "you stupid worthless idiot and pathetic loser"
DUPLICATE_TEXT = generate_text("twice", 30)
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, DUPLICATE_TEXT),
    (5, DUPLICATE_TEXT),
    (6, DUPLICATE_TEXT),
    (7, TOXIC_TEXT),
]
ROWS += [(None, DUPLICATE_TEXT), (None, None)]

# Output and intermediate column names, some with different casing.
CONFLICTING_COLUMNS = """
    toxicity quality secrets personal_data token_ids decoded packed_ids n_tokens n_bytes n_lines removed_lines
    n_shingles Component_Id row label features margin prediction probability rawPrediction key digest item_id words
    _result _features _margin _margin_0 _step _key _digest _KEPT _lines _worded decoded_sha256""".split()
CONFLICTING_COLUMNS.append("a.dotted name")


def make_model_step(model_cls, label):
    def score(spark, docs, data_dir):
        labels = queries.read_training_labels(spark, data_dir, label)
        if model_cls not in model_cache:
            model_cache[model_cls] = model_cls.fit(
                queries.read_table(spark, data_dir, "documents"), labels
            )
        return model_cache[model_cls].score(docs)

    model_cache = {}
    return score


def make_operator_step(operator):
    return lambda spark, docs, data_dir: operator(docs)


def coded(docs):
    vocabulary = bpe.Vocabulary.load(queries.tokenizer_path(queries.ENCODING_TOKENIZER))
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def counted(docs):
    return count_tokens(
        docs, TokenizerFile.load(queries.tokenizer_path(queries.COUNTING_TOKENIZER))
    )


def scanned(docs):
    return secret_scan.scan_secrets(
        docs,
        secret_scan.RandomnessModel.fit(secret_scan.generate_training_strings(docs)),
    )


# Each operator and its expected output for null or empty text.
OPERATORS = {
    "toxicity_score": (
        make_model_step(ToxicityModel, "toxic"),
        {"toxicity": pytest.approx(0.15, abs=0.15)},
    ),
    "quality_score": (
        make_model_step(QualityModel, "quality"),
        {"quality": pytest.approx(0.5, abs=0.5)},
    ),
    "secrets": (make_operator_step(scanned), {"secrets": []}),
    "personal_data": (make_operator_step(find_personal_data), {"personal_data": []}),
    "lines": (make_operator_step(dedup_lines), {"n_lines": 0, "removed_lines": []}),
    "classes": (
        make_operator_step(near_duplicate_classes),
        {"n_shingles": 0, "component_id": pytest.approx(1.5, abs=0.5)},
    ),
    "counts": (make_operator_step(counted), {"n_bytes": 0, "n_tokens": 0}),
    "coding": (make_operator_step(coded), {"token_ids": [], "decoded": ""}),
}
# The IDs each stage should keep, in addition to the two rows with a null ID.
EXPECTED_KEPT_IDS = {
    "toxicity": [1, 2, 3, 4, 5, 5, 6],
    "line_dedup": [1, 2, 3, 4, 5, 5, 7],
    "near_dedup": [1, 2, 3, 4, 5, 7],
    "decontamination": [1, 2, 3, 4, 5, 5, 6, 7],
    "bpe": [1, 2, 3, 4, 5, 5, 6, 7],
}
STEPS = {name: step for name, (step, empty_output) in OPERATORS.items()} | dict(
    corpus_pipeline.STAGES
)


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    docs = create_small_df(spark, ROWS, "doc_id long, text string").coalesce(2)
    docs = docs.withColumns(
        {
            "n_chars": lit(None).cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")),
        }
    )

    def run_step(name):
        edge_case_result, empty_result = (
            STEPS[name](spark, input_df, sample_dir)
            for input_df in (docs, docs.where("doc_id < 0"))
        )
        assert (
            empty_result.collect() == []
            and empty_result.dtypes == edge_case_result.dtypes
        )
        return sorted(
            (row.asDict() for row in edge_case_result.collect()),
            key=lambda row: row["doc_id"] or 99,
        )

    return run_selected_cases(request, run_step)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(results, name):
    actual = results[name].result()
    empty_output = OPERATORS[name][1]
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, text in ROWS]
    assert [{column: row[column] for column in empty_output} for row in actual[:2]] == [
        empty_output,
        empty_output,
    ]
    assert actual[4] == actual[5] and len(actual[0]) == 3 + len(CONFLICTING_COLUMNS)
    assert all(
        row[column] == "mine"
        for row in actual
        for column in CONFLICTING_COLUMNS
        if column.lower() not in empty_output
    )


@pytest.mark.parametrize("name", ["secrets", "personal_data"])
def test_detects_span_at_end_of_long_text(results, name):
    [span] = results[name].result()[3][name]
    assert LONG_TEXT[span.start : span.end] in (
        "me@example.org",
        "password=hunter2hunter2",
    )


@pytest.mark.parametrize("name", EXPECTED_KEPT_IDS)
def test_stage_leaves_retained_rows_unchanged(results, name):
    actual, texts = results[name].result(), dict(ROWS)
    assert [row["doc_id"] for row in actual] == [*EXPECTED_KEPT_IDS[name], None, None]
    assert all(row["text"] == texts[row["doc_id"]] for row in actual[:-2])
    output_columns = (
        {"n_tokens", "packed_ids", "decoded", "decoded_sha256"}
        if name == "bpe"
        else set()
    )
    assert all(
        row[column] == "mine"
        for row in actual
        for column in CONFLICTING_COLUMNS
        if column not in output_columns
    )
    assert name == "bpe" or list(actual[0]) == [
        "doc_id",
        "text",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
