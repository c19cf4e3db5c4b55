"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

This implements PPJoin (Xiao et al., 2008). When each line's tokens are sorted by ascending frequency, two similar
lines must share a prefix token. Candidate pairs are pruned by length, positional and bitmap filters (Sandes et al.,
2020), none of which produce false negatives, and the remaining pairs are verified on the actual words.

A line needs only one earlier match, so the full set of pairs is never materialized. Candidates are grouped and
compared with their group's leader (its earliest line). Only those that do not match the leader are compared with
the rest of the group, in tiles of bounded size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from mastline.llm import arrays
from mastline.llm.arrays import RaggedArray
from mastline.llm.frames import unique_column_name, stage, join_doc_results
from mastline.llm.tiles import Columns, compare_tiles, split_groups_into_tiles
from mastline.runtime import broadcast_if_small, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tokens are hashed into this many counters, so the frequency table has a fixed size of one byte per counter.
NUM_COUNTERS = 1 << 22
COUNTER_BLOCK_SIZE = 1 << 14
POSTINGS_PER_SHARD = 50_000
BATCHES_PER_PACK = 6
PAIRS_AT_ONCE = 1 << 18
GROUP_BLOCK = 2_000
CROWD_BLOCK = 30_000
# Longer lines saturate the default 128-bit bitmap, so they get a second bitmap with one or two bits per token.
SHORT_LINE_TOKENS = 144
MAX_BITMAP_WORDS = 256

_LINE_KEY = ["doc_id", "line_no"]
_FILTER_COLUMNS = ["size", "bits_a", "bits_b"]
_LEADER_KEY = ["leader_doc", "leader_line"]
_POSTING_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "bits_a", "bits_b")]
    + [(name, "<i4") for name in ("line_no", "size", "position", "token")]
)
# Takes two parallel arrays of line indices and returns a boolean mask of the pairs that pass.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def dedup_lines(
    docs: DataFrame, min_percent: int = 80, crowd: int = 4_000
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add ``n_lines`` and the zero-based indices in ``removed_lines``.

    Text is split on line feeds. A line's tokens are its distinct words, split on ASCII whitespace with A-Z lowercased.
    A line is removed if its Jaccard similarity to any earlier line, kept or not, is at least ``min_percent``.
    Lines are ordered by ``doc_id`` and then position, so duplicates within a document count. Lines without words are
    always kept and are not counted, so null and empty texts are unchanged. Long texts and lines are compared in full.

    Rows with the same ``doc_id`` are treated as copies of one document and get the same result. Rows with a null
    ``doc_id`` are excluded from matching and keep their text. Empty input gives an empty result. A token that appears
    in more than ``crowd`` line prefixes is a hot key and is split across tasks, which does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    unique_lines = stage(
        _deduplicate_token_sets(
            _build_line_signatures(
                texts, _estimate_token_frequencies(texts), min_percent, crowd
            )
        )
    )
    candidates = stage(_find_candidate_groups(unique_lines, min_percent, crowd))
    duplicates = _find_duplicate_lines(
        candidates.join(_words_of(candidates, texts), _LINE_KEY), min_percent
    )
    flagged_lines = unique_lines.select(*_LINE_KEY, lit(False).alias("repeats")).union(
        duplicates.withColumn("repeats", lit(True))
    )
    retained_lines = array_except(
        collect_list("line_no"), collect_set(when(col("repeats"), col("line_no")))
    )
    retained_col = unique_column_name(docs, "kept")
    retained_by_doc = stage(
        flagged_lines.groupBy("doc_id").agg(retained_lines.alias(retained_col))
    )
    release(unique_lines, candidates, duplicates)
    return _remove_duplicate_lines(
        join_doc_results(docs, retained_by_doc), retained_col
    )


def _tokenize_lines(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the word hashes of every line and the number of lines in each text."""
    data = arrays.encode_utf8(pc.ascii_lower(texts))
    line_starts = np.append(0, np.flatnonzero(data.values == 0x0A) + 1)
    return arrays.hash_words(data.values, line_starts), np.diff(
        np.searchsorted(line_starts, data.offsets)
    )


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens & NUM_COUNTERS - 1).view(np.int64)


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to log-scale levels that fit in one byte."""
    return np.ceil(5 * np.log2(counts + 1)).astype(np.uint8)


def _estimate_token_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the corpus-wide token frequency for each counter, quantized by :func:`_quantize_counts`.

    Counter collisions can overestimate a token's frequency. The join stays exact as long as all lines use the same
    token order.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in arrays.rebatch_by_text_size(batches):
            np.add.at(
                counts, _counter_index(_tokenize_lines(batch["text"])[0].values), 1
            )
        nonzero = RaggedArray(
            np.arange(NUM_COUNTERS, dtype=np.int32),
            np.arange(0, NUM_COUNTERS + 1, COUNTER_BLOCK_SIZE),
        ).where(counts > 0)
        columns = {
            "counters": nonzero.to_arrow(),
            "counts": RaggedArray(counts[nonzero.values], nonzero.offsets).to_arrow(),
        }
        yield pa.record_batch(
            {"block": np.arange(len(nonzero.sizes)), **columns}
        ).filter(nonzero.sizes > 0)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTER_BLOCK_SIZE, np.int64)
        for batch in batches:
            counters, increments = (
                batch[name].flatten().to_numpy() for name in ("counters", "counts")
            )
            np.add.at(counts, counters % COUNTER_BLOCK_SIZE, increments)
        yield pa.record_batch(
            {
                "block": batch["block"][:1],
                "levels": [_quantize_counts(counts).tobytes()],
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "block long, counters array<int>, counts array<long>"
    )
    levels = np.zeros(
        (NUM_COUNTERS // COUNTER_BLOCK_SIZE, COUNTER_BLOCK_SIZE), np.uint8
    )
    for row in (
        partial_counts.groupBy("block")
        .applyInArrow(merge_counts, "block long, levels binary")
        .collect()
    ):
        levels[row.block] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def _build_line_signatures(
    texts: DataFrame, levels: np.ndarray, min_percent: int, crowd: int
) -> DataFrame:
    """Compute each line's size, bitmaps, fingerprint and prefix. The first ``n_rare`` prefix tokens cannot be hot keys."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            tokens, lines_per_text = _tokenize_lines(batch["text"])
            sets = _sort_tokens_by_frequency(tokens, levels)
            prefix_lengths = np.minimum(
                sets.sizes * (100 - min_percent) // 100 + 1, sets.sizes
            )
            prefix_tokens = sets.values[
                np.repeat(sets.offsets[:-1], prefix_lengths)
                + arrays.ragged_arange(prefix_lengths)
            ]
            prefixes = RaggedArray(
                prefix_tokens.astype(np.int32), arrays.sizes_to_offsets(prefix_lengths)
            )
            bits = np.uint64(1) << (sets.values >> 58)
            in_upper_half = sets.values >> 57 & 1
            columns = {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), lines_per_text),
                "line_no": arrays.ragged_arange(lines_per_text).astype(np.int32),
                "size": sets.sizes.astype(np.int32),
                "bits_a": sets.reduce(np.bitwise_xor, bits * in_upper_half).view(
                    np.int64
                ),
                "bits_b": sets.reduce(np.bitwise_xor, bits * (1 - in_upper_half)).view(
                    np.int64
                ),
                **arrays.fingerprint_sets(sets),
                "wide_bits": _build_bitmaps(
                    RaggedArray(sets.values >> 32, sets.offsets),
                    _bitmap_word_counts(sets.sizes),
                ).to_arrow(),
                "prefix": prefixes.to_arrow(),
                "n_rare": prefixes.where(
                    levels[_counter_index(prefix_tokens)] < _quantize_counts(crowd + 1)
                ).sizes.astype(np.int32),
            }
            yield pa.record_batch(columns).filter(sets.sizes > 0)

    base_schema = "doc_id long, line_no int, size int, bits_a long, bits_b long, set_a long, set_b long"
    return texts.mapInArrow(
        compute_signatures,
        f"{base_schema}, wide_bits array<long>, prefix array<int>, n_rare int",
    )


def _bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of 64-bit words in the wide bitmap for each line size: zero or a power of two."""
    n_words = 1 << np.ceil(np.log2(np.maximum(sizes / 64, 1))).astype(np.int64)
    return np.where(sizes > SHORT_LINE_TOKENS, np.minimum(n_words, MAX_BITMAP_WORDS), 0)


def _build_bitmaps(sets: RaggedArray, widths: np.ndarray) -> RaggedArray:
    """Build an XOR bitmap for each set, where every token flips one bit. ``widths`` are in 64-bit words."""
    sets = sets.where(np.repeat(widths > 0, sets.sizes))
    tokens = sets.values.astype(np.int64)
    set_idx = sets.owners()
    offsets = arrays.sizes_to_offsets(widths)
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words, offsets[set_idx] + (tokens >> 6) % widths[set_idx], 1 << (tokens & 63)
    )
    return RaggedArray(words, offsets)


def _sort_tokens_by_frequency(tokens: RaggedArray, levels: np.ndarray) -> RaggedArray:
    """Return each line's distinct tokens, sorted by frequency level and then by hash."""
    codes, vocabulary = pd.factorize(tokens.values)
    hash_order = np.argsort(vocabulary)
    order = hash_order[
        np.argsort(levels[_counter_index(vocabulary[hash_order])], kind="stable")
    ]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    keys = np.sort(tokens.owners() << 32 | ranks[codes])
    unique_keys = RaggedArray(keys, tokens.offsets).where(arrays.run_start_mask(keys))
    return RaggedArray(
        vocabulary[order][unique_keys.values & 0xFFFFFFFF], unique_keys.offsets
    )


def _deduplicate_token_sets(lines: DataFrame) -> DataFrame:
    """Keep the earliest line for each token set. Later copies are duplicates and cannot produce new matches."""
    earliest = F.min(
        struct(*_LINE_KEY, *_FILTER_COLUMNS, "wide_bits", "prefix", "n_rare")
    )
    return lines.groupBy("set_a", "set_b").agg(earliest.alias("line")).select("line.*")


def _find_candidate_groups(
    unique_lines: DataFrame, min_percent: int, crowd: int
) -> DataFrame:
    """Group lines so that every similar pair shares a group. Each group is keyed by its earliest line."""
    posting_cols = [
        *_LINE_KEY,
        *_FILTER_COLUMNS,
        "wide_bits",
        "n_rare",
        posexplode("prefix").alias("position", "token"),
    ]
    frequent_postings = (
        unique_lines.where(col("n_rare") < F.size("prefix"))
        .select(posting_cols)
        .where("position >= n_rare")
    )
    hot_tokens = stage(
        frequent_postings.groupBy("token")
        .count()
        .where(col("count") > crowd)
        .select("token")
    )
    hot_tokens = broadcast_if_small(hot_tokens, n_hot_tokens := hot_tokens.count())

    rare_tokens = F.slice("prefix", 1, col("n_rare")).alias("tokens")
    rare_prefixes = unique_lines.select(
        *_LINE_KEY, *_FILTER_COLUMNS, "wide_bits", lit(0).alias("position"), rare_tokens
    )
    non_hot_postings = frequent_postings.join(
        hot_tokens, "token", "left_anti"
    ).withColumn("tokens", array("token"))
    max_postings = (
        unique_lines.agg(F.sum(col("size") / 100 * (100 - min_percent) + 1)).first()[0]
        or 1
    )
    groups = _filter_postings(
        _pack_postings(
            rare_prefixes.union(non_hot_postings.select(rare_prefixes.columns)),
            max_postings,
        ),
        min_percent,
    )
    if n_hot_tokens:
        groups = groups.unionByName(
            _filter_hot_tokens(
                frequent_postings.join(hot_tokens, "token"), n_hot_tokens, min_percent
            )
        )
    return groups.groupBy(*_LEADER_KEY, *_LINE_KEY, *_FILTER_COLUMNS).agg(
        F.min("position").alias("position")
    )


def _filter_hot_tokens(
    postings: DataFrame, n_tokens: int, min_percent: int
) -> DataFrame:
    """Build one candidate group per hot token, whose posting list is too large for a single task.

    Each group holds the lines that pass the filters with at least one other line in the list.
    """
    member_cols = [*_LINE_KEY, *_FILTER_COLUMNS, "position"]

    def filter_tile(probes: Columns, candidates: Columns) -> Columns:
        sizes = np.append(probes["size"], candidates["size"])
        wide_filter = _make_wide_bitmap_filter(
            sizes,
            np.concatenate([*probes["wide_bits"], *candidates["wide_bits"]]),
            min_percent,
        )

        def is_candidate_pair(probe: np.ndarray, other: np.ndarray) -> np.ndarray:
            is_distinct = np.any(
                [probes[name][probe] != candidates[name][other] for name in _LINE_KEY],
                axis=0,
            )
            return is_distinct & wide_filter(probe, other + len(probes["size"]))

        matched = _has_match(probes, candidates, is_candidate_pair, min_percent)
        return {name: probes[name][matched] for name in ("group", *member_cols)}

    is_probe = explode(lit([True, False])).alias("asks")
    join_sides = postings.select(
        col("token").alias("group"), *member_cols, "wide_bits", is_probe
    )
    schema = "group int, doc_id long, line_no int, size int, bits_a long, bits_b long, position int"
    members = stage(
        compare_tiles(
            _split_into_tiles(join_sides, CROWD_BLOCK), filter_tile, schema
        ).distinct()
    )
    leaders = members.groupBy("group").agg(F.min(struct(*_LINE_KEY)).alias("leader"))
    leaders = broadcast_if_small(
        leaders.select("group", "leader.*").toDF("group", *_LEADER_KEY), n_tokens
    )
    return members.join(leaders, "group").drop("group")


def _split_into_tiles(join_sides: DataFrame, capacity: int) -> DataFrame:
    """Split both sides of each group into blocks of about ``capacity`` lines, weighting long lines by their size."""
    weight = greatest(col("size") / SHORT_LINE_TOKENS, lit(1))
    return split_groups_into_tiles(
        join_sides.withColumn("line", struct(*_LINE_KEY)), "line", weight, capacity
    ).drop("line")


def _pack_postings(lines: DataFrame, max_postings: float) -> DataFrame:
    """Create a posting for each entry of ``tokens``, numbered from ``position``, and pack them by token ``shard``.

    Postings are small and numerous, so shuffling them as binary buffers is much cheaper than one row per posting.
    """
    n_shards = math.ceil(max_postings / POSTINGS_PER_SHARD)

    def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_PACK)):
            batch = pa.concat_batches(chunk)
            lengths = batch["tokens"].value_lengths().to_numpy()
            tokens = batch["tokens"].flatten().to_numpy()
            order = np.argsort(shard_ids := tokens % n_shards)
            shard_ids = shard_ids[order]
            line_idx = np.repeat(np.arange(len(batch)), lengths)[order]
            packed = np.empty(len(order), _POSTING_DTYPE)
            for name in (*_LINE_KEY, *_FILTER_COLUMNS, "position"):
                packed[name] = batch[name].to_numpy()[line_idx]
            packed["position"] += arrays.ragged_arange(lengths)[order]
            packed["token"] = tokens[order]
            bitmaps = RaggedArray.from_arrow(batch["wide_bits"]).take(line_idx)
            offsets = np.append(
                np.flatnonzero(arrays.run_start_mask(shard_ids)), len(packed)
            )
            payload = {
                "parcel": to_binary_array(packed, offsets),
                "wide_bits": to_binary_array(bitmaps.values, bitmaps.offsets[offsets]),
            }
            yield pa.record_batch({"shard": shard_ids[offsets[:-1]], **payload})

    return lines.mapInArrow(pack_batches, "shard int, parcel binary, wide_bits binary")


def _filter_postings(packed_postings: DataFrame, min_percent: int) -> DataFrame:
    """Group each token's bounded posting list into connected components of the pairs that pass all filters."""

    def group_shard(shard: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(shard["parcel"].to_numpy()), _POSTING_DTYPE)
        order = np.argsort(packed["token"].astype(np.int64) << 32 | packed["size"])
        postings = {name: packed[name].take(order) for name in _POSTING_DTYPE.names}
        wide_bits = np.frombuffer(b"".join(shard["wide_bits"].to_numpy()), np.int64)
        wide_filter = _make_wide_bitmap_filter(packed["size"], wide_bits, min_percent)
        labels = np.arange(len(order))
        for shorter, longer in _generate_candidate_pairs(postings, min_percent):
            new_edges = np.flatnonzero(labels[shorter] != labels[longer])
            new_edges = new_edges[
                wide_filter(order[shorter[new_edges]], order[longer[new_edges]])
            ]
            labels = arrays.label_components(
                len(labels), labels[shorter[new_edges]], labels[longer[new_edges]]
            )[labels]
        members = np.flatnonzero(np.bincount(labels)[labels] > 1)
        members = members[
            np.lexsort(
                [
                    postings["line_no"][members],
                    postings["doc_id"][members],
                    labels[members],
                ]
            )
        ]
        is_leader = arrays.run_start_mask(labels[members])
        leaders = members[is_leader][np.cumsum(is_leader) - 1]
        leader_keys = {
            leader_col: postings[name][leaders]
            for leader_col, name in zip(_LEADER_KEY, _LINE_KEY)
        }
        return pa.table(
            leader_keys
            | {
                name: postings[name][members]
                for name in (*_LINE_KEY, *_FILTER_COLUMNS, "position")
            }
        )

    base_schema = "leader_doc long, leader_line int, doc_id long, line_no int, size int, bits_a long, bits_b long"
    return packed_postings.groupBy("shard").applyInArrow(
        group_shard, f"{base_schema}, position int"
    )


def _generate_candidate_pairs(
    postings: dict[str, np.ndarray], min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs that pass the length, positional and bitmap filters. Input must be sorted by token and size."""
    size = postings["size"].astype(np.int64)
    max_match_size = (
        _scaled_max_match_size(size, postings["position"], min_percent) // min_percent
    )
    token_base = np.cumsum(arrays.run_start_mask(postings["token"])) << 40
    window_ends = np.searchsorted(
        token_base + size, token_base + max_match_size, side="right"
    )
    n_candidates = np.maximum(window_ends - np.arange(len(size)) - 1, 0)
    bitmaps = np.stack([postings["bits_a"], postings["bits_b"]])
    for chunk in arrays.weighted_slices(n_candidates, PAIRS_AT_ONCE):
        shorter = np.repeat(np.arange(chunk.start, chunk.stop), n_candidates[chunk])
        longer = shorter + 1 + arrays.ragged_arange(n_candidates[chunk])
        distances = _hamming_distance(bitmaps, shorter, longer)
        passing = (
            size[shorter] <= max_match_size[longer]
        ) & _meets_similarity_threshold(
            distances, size[shorter] + size[longer], min_percent
        )
        yield shorter[passing], longer[passing]


def _has_match(
    probes: Columns, candidates: Columns, predicate: PairPredicate, min_percent: int
) -> np.ndarray:
    """Flag probe lines that pass the length, positional and bitmap filters and ``predicate`` with any candidate.

    Candidates are checked in growing batches, starting at the probe's own size. Each probe stops at its first match.
    """
    n_probes = len(probes["size"])
    size_order = np.argsort(candidates["size"])
    columns = {
        name: np.append(probes[name], candidates[name][size_order])
        for name in (*_FILTER_COLUMNS, "position")
    }
    size = columns["size"].astype(np.int64)
    bitmaps = np.stack([columns["bits_a"], columns["bits_b"]])
    max_match_size = (
        _scaled_max_match_size(size, columns["position"], min_percent) // min_percent
    )
    min_match_size = -(-size[:n_probes] * min_percent // 100)
    start, pivot, end = (
        np.searchsorted(size[n_probes:], bound)
        for bound in (min_match_size, size[:n_probes], max_match_size[:n_probes] + 1)
    )
    n_candidates = end - start
    matched = np.zeros(n_probes, bool)
    n_checked = 0
    while len(pending := np.flatnonzero(~matched & (n_candidates > n_checked))):
        batch_size = min(n_checked + 16, max(PAIRS_AT_ONCE // len(pending), 1))
        pair_counts = np.minimum(n_candidates[pending] - n_checked, batch_size)
        probe = np.repeat(pending, pair_counts)
        other = (
            n_probes
            + start[probe]
            + ((pivot - start)[probe] + n_checked + arrays.ragged_arange(pair_counts))
            % n_candidates[probe]
        )
        passes_bitmap = _meets_similarity_threshold(
            _hamming_distance(bitmaps, probe, other),
            size[probe] + size[other],
            min_percent,
        )
        passing = np.flatnonzero(passes_bitmap & (size[probe] <= max_match_size[other]))
        if len(passing):
            matched[
                probe[passing][
                    predicate(probe[passing], size_order[other[passing] - n_probes])
                ]
            ] = True
        n_checked += batch_size
    return matched


def _hamming_distance(
    bitmaps: np.ndarray, probe: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance for each pair of bitmaps. Each column of ``bitmaps`` is one bitmap."""
    return sum(
        np.bitwise_count((word[probe] ^ word[other]).view(np.uint64)).astype(np.int64)
        for word in bitmaps
    )


def _make_wide_bitmap_filter(
    sizes: np.ndarray, wide_bits: np.ndarray, min_percent: int
) -> PairPredicate:
    """Build a bitmap filter over the lines' concatenated wide bitmaps. A pair with a short line always passes."""
    sizes, widths = sizes.astype(np.int64), _bitmap_word_counts(sizes)
    offsets = arrays.sizes_to_offsets(widths)

    @cache
    def fold_bitmaps(width: int) -> np.ndarray:
        bitmaps = np.zeros((width, len(sizes)), np.int64)
        for source_width in np.unique(widths[widths >= width]):
            line_idx = np.flatnonzero(widths == source_width)
            bitmaps[:, line_idx] = np.bitwise_xor.reduce(
                wide_bits[
                    np.arange(source_width).reshape(-1, width, 1) + offsets[line_idx]
                ]
            )
        return bitmaps

    def passes_filter(probe: np.ndarray, other: np.ndarray) -> np.ndarray:
        min_widths = np.minimum(widths[probe], widths[other])
        distances = np.zeros(len(probe), np.int64)
        for width in np.unique(min_widths[min_widths > 0]):
            mask = min_widths == width
            distances[mask] = _hamming_distance(
                fold_bitmaps(width), probe[mask], other[mask]
            )
        return _meets_similarity_threshold(
            distances, sizes[probe] + sizes[other], min_percent
        )

    return passes_filter


def _scaled_max_match_size(
    size: np.ndarray, position: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return ``min_percent`` times the maximum size of a match whose first shared token is at ``position``.

    At position 0 this is the length filter. At later positions, fewer tokens remain to overlap.
    """
    return (size - position) * (100 + min_percent) - size * min_percent


def _meets_similarity_threshold(
    diff_size: np.ndarray | Column, total_size: np.ndarray | Column, min_percent: int
) -> np.ndarray | Column:
    """Check the Jaccard threshold for two sets, given their symmetric difference size and the sum of their sizes."""
    return diff_size * (100 + min_percent) <= total_size * (100 - min_percent)


def _words_of(suspects: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the distinct ``words`` of each candidate line."""
    candidate_docs = texts.join(
        suspects.groupBy("doc_id").agg(collect_set("line_no").alias("numbers")),
        "doc_id",
    )
    split_docs = candidate_docs.select(
        "doc_id", "numbers", explode(array(split("text", "\n"))).alias("lines")
    )
    lines = split_docs.withColumn("line_no", explode("numbers"))
    lowercased = translate(
        get("lines", "line_no"), string.ascii_uppercase, string.ascii_lowercase
    )
    return lines.select(
        *_LINE_KEY,
        array_distinct(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)).alias(
            "words"
        ),
    )


def _find_duplicate_lines(members: DataFrame, min_percent: int) -> DataFrame:
    """Return the lines that are similar to an earlier line in any of their candidate groups."""
    probe, other = col("own"), col("other")
    total_size = probe["size"] + other["size"]
    is_similar = _meets_similarity_threshold(
        total_size - 2 * F.size(array_intersect(probe["words"], other["words"])),
        total_size,
        min_percent,
    )

    size = col("size").cast("long").alias("size")
    line = struct(
        struct(*_LINE_KEY).alias("at"), size, "position", "bits_a", "bits_b", "words"
    )
    is_leader = (col("leader_doc") == col("doc_id")) & (
        col("leader_line") == col("line_no")
    )
    members = stage(
        members.select(*_LEADER_KEY, is_leader.alias("leads"), line.alias("own"))
    )
    non_leaders = members.where("NOT leads").drop("leads")
    leaders = members.where("leads").select(*_LEADER_KEY, probe.alias("other"))
    leader_results = stage(
        non_leaders.join(leaders, _LEADER_KEY).select(
            *_LEADER_KEY, "own", is_similar.alias("matched")
        )
    )
    release(members)

    is_unresolved = ((count("*") > 1) & ~bool_and("matched")).alias("unsettled")
    unresolved_groups = leader_results.join(
        stage(
            leader_results.groupBy(*_LEADER_KEY).agg(is_unresolved).where("unsettled")
        ),
        _LEADER_KEY,
    )
    join_sides = unresolved_groups.select(
        xxhash64(*_LEADER_KEY).alias("group"),
        "own.at.*",
        *(probe[name].alias(name) for name in (*_FILTER_COLUMNS, "position")),
        array_join(probe["words"], " ").alias("words"),
        explode(when(col("matched"), lit([False])).otherwise(lit([False, True]))).alias(
            "asks"
        ),
    )
    tiles = _split_into_tiles(join_sides, GROUP_BLOCK)
    tile_matches = compare_tiles(
        tiles,
        lambda *sides: _verify_candidates(*sides, min_percent),
        "doc_id long, line_no int",
    )
    duplicates = stage(
        leader_results.where("matched").select("own.at.*").union(tile_matches)
    )
    release(leader_results)
    return duplicates


def _verify_candidates(
    probes: Columns, candidates: Columns, min_percent: int
) -> Columns:
    """Return the probe lines whose word sets are similar to that of an earlier candidate.

    A bitmap of about eight bits per word prunes most near misses before the exact comparison.
    """
    doc_id, line_no, size, words = (
        np.append(probes[name], candidates[name])
        for name in (*_LINE_KEY, "size", "words")
    )
    words = pc.split_pattern(pa.array(words, pa.large_string()), " ")
    sets = RaggedArray(
        words.flatten().dictionary_encode().indices.to_numpy(), words.offsets.to_numpy()
    )
    sorted_keys = np.sort(sets.owners() << 32 | sets.values)
    width = min(int(size.mean()) // 8 + 1, MAX_BITMAP_WORDS)
    bitmaps = (
        _build_bitmaps(sets, np.full(len(size), width)).values.reshape(-1, width).T
    )

    def is_duplicate(probe: np.ndarray, other: np.ndarray) -> np.ndarray:
        other = other + len(probes["size"])
        total_size = size[probe] + size[other]
        is_similar = np.zeros(len(probe), bool)
        is_earlier = np.where(
            doc_id[other] == doc_id[probe],
            line_no[other] < line_no[probe],
            doc_id[other] < doc_id[probe],
        )
        passing = np.flatnonzero(is_earlier)
        passing = passing[
            _meets_similarity_threshold(
                _hamming_distance(bitmaps, probe[passing], other[passing]),
                total_size[passing],
                min_percent,
            )
        ]
        for chunk in arrays.weighted_slices(total_size[passing], PAIRS_AT_ONCE):
            pairs = passing[chunk]
            candidate_sets = sets.take(other[pairs])
            lookup_keys = (
                np.repeat(probe[pairs], candidate_sets.sizes) << 32
                | candidate_sets.values
            )
            overlap = candidate_sets.where(
                sorted_keys.take(np.searchsorted(sorted_keys, lookup_keys), mode="clip")
                == lookup_keys
            ).sizes
            is_similar[pairs] = _meets_similarity_threshold(
                total_size[pairs] - 2 * overlap, total_size[pairs], min_percent
            )
        return is_similar

    matched = _has_match(probes, candidates, is_duplicate, min_percent)
    return {name: probes[name][matched] for name in _LINE_KEY}


def _remove_duplicate_lines(docs: DataFrame, retained_col: str) -> DataFrame:
    """Remove non-blank lines whose indices are not listed in the column ``retained_col``."""
    lines_col = unique_column_name(docs, "lines")
    non_blank_col = unique_column_name(docs, "worded")
    non_blank_indices = transform(
        lines_col, lambda line, line_no: when(line.rlike(WORD_PATTERN), line_no)
    )
    docs = docs.withColumn(lines_col, split(coalesce("text", lit("")), "\n"))
    docs = docs.withColumn(non_blank_col, array_compact(non_blank_indices))
    retained_indices = when(col("doc_id").isNull(), col(non_blank_col)).otherwise(
        coalesce(retained_col, array())
    )
    docs = docs.withColumns(
        {
            "n_lines": F.size(non_blank_col).cast("long"),
            "removed_lines": array_except(non_blank_col, retained_indices),
        }
    )
    output_indices = array_except(
        sequence(lit(0), F.size(lines_col) - 1), "removed_lines"
    )
    deduplicated_text = array_join(
        transform(output_indices, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    text = when(F.size("removed_lines") > 0, deduplicated_text).otherwise(col("text"))
    return docs.withColumn("text", text).drop(retained_col, lines_col, non_blank_col)
