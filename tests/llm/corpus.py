"""Synthetic documents and pure-Python reference implementations for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mastline.runtime import create_small_df

SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a text of random pseudo-words. Different seeds produce almost no words in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = generate_text(rng.random(), 1)
        words[index : index + 1] = rng.choice(
            [[new_word], [words[index], new_word], [] if len(words) > 1 else [new_word]]
        )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and at most three partitions."""
    return create_small_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for doc_id, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def make_shingles(words: list, width: int) -> set[tuple]:
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def meets_jaccard_threshold(left: set, right: set, percent: int = 80) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)
