"""Test PII rules against reference regexes, and check pattern bootstrapping. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from mastline.llm import queries
from mastline.llm.personal_data import find_personal_data
from tests.llm.corpus import collect_by_doc_id, documents
from tests.support import rows


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_card(text):
    luhn_digits = "".join(
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def rule_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_identifiers(spark, texts, **options):
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts), **options), "personal_data"
    )
    return {
        text[start:end]
        for text, spans in zip(texts, spans_by_doc)
        for kind, start, end in spans
        if kind == "identifier"
    }


def test_rules_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(0)",
        "255.",
        "256.",
        "0007.",
        "9",
    ]
    fragments += ["4111 1111 1111 1111", "😀", "x"]
    rng = random.Random(9)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts), iterations=1), "personal_data"
    )
    assert [
        [tuple(span) for span in spans if span.kind in RULES] for spans in spans_by_doc
    ] == list(map(rule_spans, texts))


def test_repetitive_text_avoids_excessive_backtracking(spark):
    repetitive_texts = [
        f"1 @ {fragment * 200_000}"
        for fragment in ("a", "7", "a.", "1 ", "1.", "a@", "+1", "1-1x ")
    ]
    assert (
        find_personal_data(
            documents(spark, [*repetitive_texts, "1 " * 200_000 + "1x"]), iterations=0
        ).count()
        == 9
    )


def test_bootstrapping_discovers_identifiers_across_iterations(spark):
    seeds = [f"Please call me on +44 20 7946 0{n:03}" for n in range(30)]
    local_numbers = [f"020 7946 1{n:03}" for n in range(8)]
    first_hop = [f"Please call me on {number}" for number in local_numbers]
    second_hop = [
        f"Desk extension: {number}" for number in [*local_numbers, "7946-2000"]
    ]
    unrelated = [f"Order number {n}00417" for n in range(30)] + [
        "Please call me on 2024-03-11"
    ]
    texts = seeds + first_hop + second_hop + unrelated + ["We moved on 900417"]
    assert detect_identifiers(spark, texts, min_confidence=0.55, iterations=1) == set(
        local_numbers
    )
    assert detect_identifiers(spark, texts, min_confidence=0.55) == {
        *local_numbers,
        "7946-2000",
    }
    assert detect_identifiers(spark, texts) == {*local_numbers, "7946-2000"}


def test_pattern_finds_unseen_identifiers_regardless_of_count(spark):
    seeds = [f"+44 20 7946 0{n:03}" for n in range(30)]
    phone_numbers = [f"020 7946 1{n:03}" for n in range(12)]
    fax_numbers = [f"0161 496 {n:04}" for n in range(3000)]
    texts = [f"Please call me on {number}" for number in seeds + phone_numbers] + [
        f"Fax: {number}" for number in seeds + fax_numbers
    ]
    assert detect_identifiers(spark, texts) == {*phone_numbers, *fax_numbers}


def test_rejects_pattern_that_also_matches_non_pii(spark):
    numbers = [*(f"+44 20 7946 0{n:03}" for n in range(10)), "900417"]
    non_pii = ["2024-03-11", "11.03.2024", "1250.50", "42", "1999"]
    assert (
        detect_identifiers(spark, [f"It was {value}" for value in numbers + non_pii])
        == set()
    )


def test_single_duplicated_seed_yields_no_identifiers(spark):
    assert (
        detect_identifiers(
            spark, ["Write to jo@example.org"] * 50 + ["Write to room101a"]
        )
        == set()
    )


def test_sample_report_includes_all_rule_spans(spark, sample_dir):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    for text, (doc_id, *counts, digest, reported_spans) in zip(
        texts, rows(queries.personal_data_findings(spark, sample_dir))
    ):
        spans = [f"{kind}:{start}:{end}" for kind, start, end in rule_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in spans) for kind in RULES
        ]
        assert digest == sha256(
            ",".join(spans).encode()
        ).hexdigest() and reported_spans.startswith(",".join(spans))
