"""Credential detection in text using only built-in Spark functions.

Three regex rules match assignments, access keys and long hexadecimal strings. In addition, every long token is
scored under two character-level Markov models, one for random strings and one for ordinary identifiers, and is
reported if the log-likelihood ratio favours the random model.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    base64,
    ceil,
    coalesce,
    col,
    concat,
    crc32,
    elt,
    explode,
    format_string,
    from_json,
    get,
    initcap,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from mastline.llm.frames import sanitized_text
from mastline.llm.training import bounded_sample

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

# The token alphabet, grouped into the character classes used for smoothing.
CHAR_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits,
    "_-/",
    "+",
)
CLASS_WEIGHT = 0.5


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_ratio: float = 8.0
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, in code points with an exclusive end.

    Matches are leftmost and non-overlapping within a kind. A token is tagged as ``random`` if its log-likelihood
    ratio is at least ``min_ratio`` nats, unless a rule matched exactly the same span. Spans are sorted by start and
    then by :data:`KINDS`. Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicate rows, null ids and empty input need no special handling.
    """
    text = coalesce("text", lit(""))

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
        )

    def is_random_token(match: Column) -> Column:
        return ~match.rlike(f"^(?:{ACCESS_KEY_PATTERN}|{HEX_PATTERN})$") & (
            model.log_ratio(match) >= min_ratio
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_PATTERN),
        _find_match_spans(text, "random", TOKEN_PATTERN, is_random_token),
    )
    return docs.withColumn("secrets", transform(sort_array(spans), resolve_kind_name))


@dataclass(frozen=True)
class RandomnessModel:
    """Transition log-likelihood ratios (random string vs. identifier) for each ASCII bigram."""

    ratios: list[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit on bigram counts from all ``samples`` (``text``, ``label``; 1 for random strings, 0 for identifiers).

        At most two counts per bigram are collected to the driver. With no samples, all ratios are zero.
        """
        bigrams = regexp_extract_all("text", lit(r"(?=([A-Za-z0-9+/_-]{2}))"))
        labelled = samples.where(col("label").isin(0, 1))
        bigram_counts = (
            labelled.select("label", explode(bigrams).alias("pair"))
            .groupBy("label", "pair")
            .count()
            .collect()
        )
        identifier_probs, random_probs = (
            _transition_probabilities(
                Counter(
                    {
                        bigram: count
                        for label, bigram, count in bigram_counts
                        if label == target_label
                    }
                )
            )
            for target_label in (0, 1)
        )
        ratios = [0.0] * (128 * 128)
        for bigram, prob in random_probs.items():
            ratios[ord(bigram[0]) * 128 + ord(bigram[1])] = round(
                math.log(prob / identifier_probs[bigram]), 3
            )
        return cls(ratios)

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token in nats. Positive values favour the random model."""
        ratio_lookup = from_json(lit(json.dumps(self.ratios)), "array<double>")

        def add_transition(acc: Column, character: Column) -> Column:
            total = acc["total"] + ratio_lookup[acc["last"] * 128 + F.ascii(character)]
            return struct(F.ascii(character).alias("last"), total.alias("total"))

        initial_state = struct(lit(0).alias("last"), lit(0.0).alias("total"))
        return aggregate(split(token, ""), initial_state, add_transition)["total"]


def generate_training_strings(docs: DataFrame, max_documents: int = 1_000) -> DataFrame:
    """Generate synthetic labelled samples for :meth:`RandomnessModel.fit` from at most ``max_documents`` documents.

    Each three-word phrase yields an identifier, by joining the words in a common naming style, and a random string,
    by hashing the phrase and encoding the digest in a common key format.
    """
    sample = bounded_sample(
        docs.select("doc_id", sanitized_text().alias("text")), max_documents, "doc_id"
    )
    repartitioned = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    trigrams = regexp_extract_all(
        lower("text"), lit(r"(?<![a-z])[a-z]+ [a-z]+ [a-z]+"), 0
    )
    phrase, digest = col("phrase"), sha1("phrase")
    identifiers = [
        replace(phrase, lit(" ")),
        replace(initcap(phrase), lit(" ")),
        replace(
            initcap(phrase), lit(" "), pmod(F.hash(phrase), lit(40)).cast("string")
        ),
        upper(translate(phrase, " ", "_")),
        replace(
            phrase, lit(" "), format_string("_%d_", pmod(F.hash(phrase), lit(3000)))
        ),
        *(translate(phrase, " ", separator) for separator in "_-/"),
    ]
    encoded = base64(unhex(digest))
    alphanumeric = translate(encoded, "+/", "")
    keys = [
        digest,
        upper(digest),
        encoded,
        translate(encoded, "+/", "-_"),
        alphanumeric,
    ]
    keys += [upper(alphanumeric), lower(alphanumeric)]

    def choose_variant(variants: list[Column]) -> Column:
        return elt((crc32(phrase) % len(variants) + 1).cast("int"), *variants)

    phrases = repartitioned.select(explode(trigrams).alias("phrase"))
    return phrases.select(
        posexplode(array(choose_variant(identifiers), choose_variant(keys))).alias(
            "label", "text"
        )
    )


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """Estimate P(second | first) for each bigram, interpolated with character-class transition probabilities."""
    alphabet, probs = "".join(CHAR_CLASSES), {}
    for source in CHAR_CLASSES:
        class_counts = {
            target: 1 + sum(counts[a + b] for a in source for b in target)
            for target in CHAR_CLASSES
        }
        class_probs = {
            b: class_counts[target] / sum(class_counts.values()) / len(target)
            for target in CHAR_CLASSES
            for b in target
        }
        for a in source:
            n_transitions = sum(counts[a + b] for b in alphabet)
            for b in alphabet:
                bigram_prob = (counts[a + b] + class_probs[b]) / (n_transitions + 1)
                probs[a + b] = (
                    1 - CLASS_WEIGHT
                ) * bigram_prob + CLASS_WEIGHT * class_probs[b]
    return probs


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return ``(start, kind, end)`` for each match that passes the optional ``predicate``.

    Offsets are computed as prefix sums of the lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        ).otherwise(array())

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        span = struct(
            start.alias("start"), lit(KINDS.index(kind)).alias("kind"), end.alias("end")
        )
        return when(predicate(match), span) if predicate else span

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array would copy it once per element."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    def compute_sums(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), ceil(log2(size(values)))), values, add_shifted
        )

    return _evaluate_once(numbers, compute_sums)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]
