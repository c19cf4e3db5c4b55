"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from mastline.llm import line_dedup, queries
from mastline.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    meets_jaccard_threshold,
    collect_by_doc_id,
    documents,
    mutate_text,
    generate_text,
    split_words,
)


def brute_force_line_dedup(texts, percent=80):
    seen_by_size, deduped_texts = {}, []
    for text in texts:
        kept_lines = []
        for line in (text or "").split("\n"):
            tokens = frozenset(split_words(line))
            sizes = range(
                len(tokens) * percent // 100, len(tokens) * 100 // percent + 1
            )
            if not any(
                meets_jaccard_threshold(tokens, candidate, percent)
                for size in sizes
                for candidate in seen_by_size.get(size, ())
            ):
                kept_lines.append(line)
            seen_by_size.setdefault(len(tokens), set()).add(tokens)
        deduped_texts.append(text and "\n".join(kept_lines))
    return deduped_texts


def generate_overlapping_texts():
    """Generate texts that mix small-vocabulary lines, near-duplicate lines of varying length and blank lines."""
    rng = random.Random(6)
    vocabulary = generate_text("few", 14).split()
    lines = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(500)
    ]
    lines += [
        mutate_text(generate_text(size, size), rng.randint(0, 1 + size // 5), rng)
        for size in [3, 9, 20, 60, 700] * 70
    ]
    lines += ["", " \t", "Upper CASE\r", "upper case", "É", "é"] * 3
    rng.shuffle(lines)
    return [
        None,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
    ]


@pytest.mark.parametrize("percent", [80, 55, 100])
def test_line_dedup_matches_brute_force(spark, percent):
    deduped = dedup_lines(documents(spark, generate_overlapping_texts()), percent)
    assert collect_by_doc_id(deduped, "text") == brute_force_line_dedup(
        generate_overlapping_texts(), percent
    )


def test_frequent_tokens_and_split_groups_match_brute_force(strained, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP_BLOCK", 5)
    monkeypatch.setattr(line_dedup, "PAIRS_AT_ONCE", 16)
    deduped = dedup_lines(documents(strained, generate_overlapping_texts()), crowd=12)
    assert collect_by_doc_id(deduped, "text") == brute_force_line_dedup(
        generate_overlapping_texts()
    )


@pytest.mark.parametrize(("size", "crowd"), [(500, 4_000), (500, 3), (20, 3)])
def test_dissimilar_long_or_frequent_token_lines_skip_verification(
    spark, monkeypatch, size, crowd
):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(6 * size)]
    lines = [" ".join(rng.sample(vocabulary, size)) for _ in range(100)]
    verified_ids = set()
    fetch_words = line_dedup._words_of

    def spy_fetch_words(candidates, texts):
        verified_ids.update(row.doc_id for row in candidates.collect())
        return fetch_words(candidates, texts)

    monkeypatch.setattr(line_dedup, "_words_of", spy_fetch_words)
    # Just meets the similarity threshold with the first line. For long lines, its bitmap is also twice as wide.
    near_duplicate = " ".join([lines[0], *(f"x{n}" for n in range(size // 4))])
    assert collect_by_doc_id(
        dedup_lines(documents(spark, [*lines, near_duplicate]), crowd=crowd), "text"
    ) == [*lines, ""]
    assert verified_ids == {0, 100}


def test_skewed_group_split_across_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD_BLOCK", 40)
    deduped = dedup_lines(documents(spark, generate_overlapping_texts()), crowd=12)
    assert collect_by_doc_id(deduped, "text") == brute_force_line_dedup(
        generate_overlapping_texts()
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    deduped = dedup_lines(
        documents(spark, ["a b c d\n\nd c b a e", "x\na b c d e f\na b c"])
    )
    assert sorted(map(tuple, deduped.collect())) == [
        (0, "a b c d\n", 2, [2]),
        (1, "x\na b c", 3, [1]),
    ]


def test_sample_line_dedup_matches_brute_force(spark, sample_dir):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    assert collect_by_doc_id(
        queries.deduplicated_lines(spark, sample_dir), "text"
    ) == brute_force_line_dedup(texts)
