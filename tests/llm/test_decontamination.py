"""Test benchmark leak detection against a brute-force check of every document-item pair."""

import random

import regex

from mastline.llm import queries
from mastline.llm.decontamination import drop_contaminated, find_leaks
from mastline.runtime import create_small_df
from tests.llm.corpus import documents, mutate_text, generate_text, make_shingles
from tests.support import rows

ITEM_SCHEMA = "item_id long, text string"


def brute_force_leaks(docs, items):
    def build_shingle_sets(records):
        words_by_id = {
            key: regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
            for key, text in records
            if key is not None
        }
        return [
            (key, make_shingles(words, 5))
            for key, words in sorted(words_by_id.items())
            if words
        ]

    item_sets = build_shingle_sets(items)
    overlaps = (
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in build_shingle_sets(docs)
        for item_id, item_shingles in item_sets
    )
    return [
        (doc_id, item_id, size, overlap, overlap / size)
        for doc_id, item_id, size, overlap in overlaps
        if 5 * overlap >= 4 * size
    ]


def test_verbatim_and_mutated_leaks_match_brute_force(either_way):
    rng = random.Random(2)
    items = [
        (size, generate_text(size, size))
        for size in (1, 3, 5, 6, 9, 14, 20, 21, 36, 70, 300)
    ]
    passages = [
        mutate_text(text, rng.randint(0, 1 + size // 15), rng)
        for size, text in items * 12
    ]
    passages += [" ".join(items[6][1].split()[:length]) for length in range(12, 21)]
    texts = [
        f"{generate_text(n + 0.5, rng.choice([0, 50, 3000]))} {passage}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        items[5][1].upper().replace(" ", ",\n"),
        " ".join([items[7][1]] * 3),
        None,
        "",
        "?!",
    ]
    items += [items[5], (400, items[5][1]), (401, None), (402, ""), (None, items[8][1])]
    leaks = rows(
        find_leaks(
            documents(either_way, texts),
            create_small_df(either_way, items, ITEM_SCHEMA),
        )
    )
    assert (
        leaks == brute_force_leaks(enumerate(texts), items)
        and min(leak[-1] for leak in leaks) < 0.82
    )


def test_containment_threshold_is_inclusive(spark):
    docs = documents(spark, ["x 1 2 3 4 5 6 7 8 x", "1 2 3 4 5 6 7"])
    items = create_small_df(spark, [(9, "1 2 3 4 5 6 7 8 9")], ITEM_SCHEMA)
    assert rows(find_leaks(docs.union(docs), items)) == [(0, 9, 5, 4, 0.8)]


def test_empty_benchmark_yields_no_leaks(spark):
    assert (
        rows(
            find_leaks(
                documents(spark, ["some text"]), create_small_df(spark, [], ITEM_SCHEMA)
            )
        )
        == []
    )


def test_sample_leaks_match_brute_force(spark, sample_dir):
    docs = rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = brute_force_leaks(
        docs, rows(queries.read_table(spark, sample_dir, "benchmark"))
    )
    assert rows(queries.benchmark_leaks(spark, sample_dir)) == expected != []


def test_drops_documents_sharing_any_13_gram_with_benchmark(either_way):
    words = generate_text("long", 60).split()
    short_item = generate_text("short", 8)
    items = [
        (1, " ".join(words)),
        (2, short_item),
        (3, None),
        (None, generate_text("unlisted", 20)),
    ]

    def make_texts_with_overlap(length):
        return [
            f"{generate_text(start, start)} {' '.join(words[start : start + length])} {generate_text(-start, start % 3)}"
            for start in range(48)
        ]

    clean_texts = [
        *make_texts_with_overlap(12),
        " ".join([*words[:12], "x", *words[8:20]]),
        generate_text("unlisted", 20),
        None,
        "",
    ]
    contaminated_texts = [
        *make_texts_with_overlap(13),
        ",\n".join(words[20:33]).upper(),
        f"x {short_item} x",
    ]
    result = drop_contaminated(
        documents(either_way, clean_texts + contaminated_texts),
        create_small_df(either_way, items, ITEM_SCHEMA),
    )
    assert rows(result) == list(enumerate(clean_texts))


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [generate_text("clean", 20)])
    assert rows(
        drop_contaminated(docs, create_small_df(spark, [], ITEM_SCHEMA))
    ) == rows(docs)
