"""PII detection by bootstrapping from rule-based matches, in the style of Snowball and Espresso.

Validated regex rules provide the seeds: e-mail and IP addresses, card and phone numbers. The words around each
candidate identifier form its context patterns, giving a bipartite graph of patterns and instances over the whole
corpus. Spark scores the graph iteratively: known identifiers raise a pattern's confidence, non-PII strings such as
dates lower it, and an instance inherits the confidence of its best pattern. For example, "call me on ..." is learned
from international phone numbers and then matches local ones, however many there are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from mastline.llm.arrays import rebatch_by_text_size
from mastline.llm.frames import unique_column_name, stage, sanitized_text
from mastline.runtime import release


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and match validator for each kind. The lookbehinds only prevent rescanning long character runs.
RULES: dict[str, tuple[re.Pattern | regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}
RULE_KINDS = tuple(RULES)
KINDS = (*RULE_KINDS, "identifier")
# Kind index for non-PII mentions. They are negative examples for their patterns and are never emitted as spans.
NON_PII_INDEX = len(KINDS)

# Candidate identifiers are digit groups or single tokens containing a digit or "@". Dates and amounts are non-PII.
DIGIT_GROUPS_PATTERN = r"\(?\d++(?:[ ()./-]{1,2}\d++(?![\w@]))++"
IDENTIFIER_TOKEN_PATTERN = r"(?=[\w.-]{0,64}[\d@])[\w@]++(?:[.-][\w@]++)*+"
CANDIDATE_PATTERN = re.compile(
    rf"(?<![\w@])(?:{DIGIT_GROUPS_PATTERN}|{IDENTIFIER_TOKEN_PATTERN})"
)
NON_PII_PATTERN = re.compile(
    r"\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{2,4}|\d+\.\d\d?|(19|20)\d\d-(19|20)\d\d"
)
MIN_IDENTIFIER_CHARS = 6
# Treat a colon as a word so that each field label forms its own pattern.
CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+|:")
CONTEXT_CHARS = 64
# Pseudo-count of negatives added to every pattern, so high confidence requires several known instances.
CONFIDENCE_SMOOTHING = 1
# Decimal sums are deterministic regardless of task order.
CONFIDENCE_TYPE = "decimal(5,4)"


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, iterations: int = 3
) -> DataFrame:
    """Add a ``personal_data`` column of ``(kind, start, end)`` spans, in code points with an exclusive end.

    Rule matches are leftmost and non-overlapping within a kind; matches that fail validation are dropped. Strings
    discovered within ``iterations`` bootstrap rounds are tagged as ``identifier`` wherever they occur. Spans are
    sorted by :data:`KINDS` and then by start. The ``min_confidence`` threshold is inclusive.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate texts and rows add no evidence
    and get the same spans. Rows with null ids are scanned normally, and empty input returns an empty DataFrame.
    """
    keyed_docs = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "key", _row_key()
    )
    mentions = stage(_extract_mentions(keyed_docs))
    known_instances = bootstrap(mentions, min_confidence, iterations)
    discovered = mentions.where(col("kind") == KINDS.index("identifier")).join(
        known_instances, "instance", "left_semi"
    )
    pii_mentions = mentions.where(col("kind") < len(RULE_KINDS)).unionByName(discovered)

    def resolve_kind_name(span: Column) -> Column:
        return span.withField("kind", lit(list(KINDS))[span["kind"]])

    join_key = unique_column_name(docs, "key")
    sorted_spans = transform(
        sort_array(collect_set(struct("kind", "start", "end"))), resolve_kind_name
    )
    spans = stage(
        pii_mentions.groupBy(col("key").alias(join_key)).agg(
            sorted_spans.alias("personal_data")
        )
    )
    release(mentions, known_instances)
    scanned_docs = (
        docs.drop("personal_data")
        .withColumn(join_key, _row_key())
        .join(spans, join_key, "left")
    )
    return scanned_docs.withColumn(
        "personal_data", coalesce("personal_data", array())
    ).drop(join_key)


def bootstrap(mentions: DataFrame, min_confidence: float, iterations: int) -> DataFrame:
    """Return every seed or discovered ``instance`` with its ``confidence``.

    A pattern's confidence (``trust``) is the smoothed mean confidence of its distinct labelled instances: known
    identifiers, and non-PII strings, which count as 0. As in Snowball, unlabelled instances are ignored. A new
    instance inherits the confidence of its best pattern, so confidence decays with each hop from the seeds. All
    steps are joins or aggregations with a map-side combine, so very frequent patterns are not a bottleneck.
    """
    is_non_pii = (col("kind") == NON_PII_INDEX).alias("ordinary")
    edges = stage(
        mentions.select(
            "instance", is_non_pii, explode("patterns").alias("pattern")
        ).distinct()
    )
    candidate_edges = edges.where(~col("ordinary"))
    seeds = mentions.where(col("kind") < len(RULE_KINDS)).select("instance").distinct()
    known_instances = stage(
        seeds.withColumn("confidence", lit(1).cast(CONFIDENCE_TYPE))
    )
    for _ in range(iterations):
        by_pattern = edges.join(known_instances, "instance", "left").groupBy("pattern")
        n_labelled = count_if(col("confidence").isNotNull() | col("ordinary"))
        pattern_confidence = coalesce(F.sum("confidence"), lit(0)).cast("double") / (
            n_labelled + CONFIDENCE_SMOOTHING
        )
        patterns = stage(
            by_pattern.agg(pattern_confidence.alias("trust")).where(
                col("trust") >= min_confidence
            )
        )
        promoted = (
            candidate_edges.join(patterns, "pattern")
            .groupBy("instance")
            .agg(F.max("trust").cast(CONFIDENCE_TYPE))
        )
        previous_instances = known_instances
        known_instances = stage(
            known_instances.union(
                promoted.join(known_instances, "instance", "left_anti")
            )
        )
        converged = known_instances.count() == previous_instances.count()
        release(patterns, previous_instances)
        if converged:
            break
    release(edges)
    return known_instances


def _row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids without turning duplicate texts into a hot key."""
    return struct(
        xxhash64("doc_id").alias("id"), xxhash64(sanitized_text()).alias("text")
    )


def _extract_mentions(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate: document ``key``, ``kind``, span, ``instance`` and ``patterns``."""
    span_fields = [(name, pa.int32()) for name in ("kind", "start", "end")]
    mention_type = pa.struct(
        [*span_fields, ("instance", pa.string()), ("patterns", pa.list_(pa.string()))]
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            # Prefilter: every rule match and candidate contains a digit or "@".
            batch = batch.filter(pc.match_substring_regex(batch["text"], r"[\p{Nd}@]"))
            mentions = pa.array(
                [list(_iter_text_mentions(text)) for text in batch["text"].to_pylist()],
                pa.list_(mention_type),
            )
            keys = batch["key"].take(mentions.value_parent_indices())
            yield pa.RecordBatch.from_struct_array(mentions.values).append_column(
                "key", keys
            )

    schema = "kind int, start int, end int, instance string, patterns array<string>, key struct<id:long, text:long>"
    return keyed_docs.select("key", "text").mapInArrow(extract_partition, schema)


def _iter_text_mentions(text: str) -> Iterator[tuple]:
    seeds = sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in enumerate(RULES.values())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    for start, end, kind in seeds:
        yield kind, start, end, text[start:end].lower(), _extract_context_patterns(
            text, start, end
        )

    running_max_ends = [0, *accumulate((end for _, end, _ in seeds), max)]
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        overlaps_seed = running_max_ends[bisect_left(seeds, (end,))] > start
        if not overlaps_seed:
            is_non_pii = (
                end - start < MIN_IDENTIFIER_CHARS
                or NON_PII_PATTERN.fullmatch(match[0])
            )
            kind = NON_PII_INDEX if is_non_pii else KINDS.index("identifier")
            yield kind, start, end, match[0].lower(), _extract_context_patterns(
                text, start, end
            )


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the two words before a span and from one word on each side, within the same line.

    The span is replaced by ``<name>`` if it contains letters and by ``<number>`` otherwise.
    """
    words_before = CONTEXT_WORD_PATTERN.findall(
        text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2].lower()
    )[-2:]
    words_after = CONTEXT_WORD_PATTERN.findall(
        text[end : end + CONTEXT_CHARS].partition("\n")[0].lower()
    )[:1]
    placeholder = "<name>" if any(map(str.isalpha, text[start:end])) else "<number>"
    contexts = [
        [*words_before, placeholder],
        *([*words_before[-1:], placeholder, word] for word in words_after),
    ]
    return [" ".join(context) for context in contexts if words_before]
