"""Test secret scanning against reference Python regexes. All keys and passwords are synthetic test data."""

import random
import re
import string
from hashlib import sha256

import pytest

from mastline.llm import queries
from mastline.llm.secret_scan import (
    RandomnessModel,
    generate_training_strings,
    scan_secrets,
)
from mastline.runtime import create_small_df
from tests.llm.corpus import collect_by_doc_id, documents
from tests.support import rows

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
IDENTIFIERS = """
    getElementsByClassName AbstractSingletonProxyFactoryBean MAX_CONNECTION_RETRIES internationalization
    user_profile_picture_url application/x-www-form-urlencoded /usr/local/share/documents XMLHttpRequestUpload
    convertUtf8ToBase64String backup_2024_03_11_final Donaudampfschifffahrtsgesellschaft""".split()


def rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.fit(
        generate_training_strings(queries.read_table(spark, sample_dir, "documents"))
    )


def test_rule_spans_match_python_code_point_offsets(spark, model):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        '"',
        " ",
        "=",
        ": ",
        "AKIA",
        "ABCDEF",
    ]
    fragments += ["0123456789abcdef", "😀", "\n"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)] + [
        "😀 token=12345678" * 20_000
    ]
    spans_by_doc = collect_by_doc_id(
        scan_secrets(documents(spark, texts), model), "secrets"
    )
    assert [
        [tuple(span) for span in spans if span.kind in RULES] for spans in spans_by_doc
    ] == list(map(rule_spans, texts))


def test_distinguishes_unseen_random_keys_from_identifiers(spark, model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    docs = documents(spark, [f"use {token} here" for token in keys + IDENTIFIERS])
    spans_by_doc = collect_by_doc_id(scan_secrets(docs, model), "secrets")
    detected = [
        list(map(tuple, spans)) == [("random", 4, 4 + len(key))]
        for key, spans in zip(keys, spans_by_doc)
    ]
    assert sum(detected) >= 0.97 * len(keys) and spans_by_doc[len(keys) :] == [
        []
    ] * len(IDENTIFIERS)


def test_model_learns_from_provided_labels(spark):
    labelled_rows = [("xq" * 40, 1), ("ab" * 40, 0), (None, 1), ("xq" * 99, None)]
    samples = create_small_df(spark, labelled_rows, "text string, label int")
    result = scan_secrets(
        documents(spark, ["xq" * 10, "ab" * 10]), RandomnessModel.fit(samples)
    )
    assert list(map(len, collect_by_doc_id(result, "secrets"))) == [1, 0]


def test_sample_report_matches_reference_without_python_workers(
    spark, sample_dir, capsys
):
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        spans = rule_spans(text)
        digest = sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in RULES),
                digest,
            )
        )
    report = queries.secret_findings(spark, sample_dir)
    report.explain()
    assert rows(report.drop("spans")) == expected and not re.search(
        "Python|Arrow", capsys.readouterr().out
    )
