"""Cluster near-duplicate documents using HyperMinHash, with exact verification on full shingle sets.

Documents with identical sets are deduplicated first. The rest are assigned to LSH buckets by banding their registers
and compared in two passes, without materializing all pairs in a bucket. The first pass compares each document with
a single bucket leader, which connects a cluster of near-duplicates in linear time. The second compares only members
outside their bucket's largest component with the others, in tiles of bounded size. Both passes use the Jaccard
estimate from the sketches to select pairs for verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    max_by,
    mode,
    struct,
    when,
)

from mastline.llm import arrays, hyperminhash
from mastline.llm.arrays import RaggedArray
from mastline.llm.frames import stage, sanitized_text, join_doc_results
from mastline.llm.tiles import (
    Columns,
    compare_tiles,
    split_groups_into_tiles,
    concat_batches,
)
from mastline.primitives.graph import connected_components
from mastline.runtime import release

TILE_DOCUMENTS = 512
TILE_SHINGLES = 1 << 17
# A pair is verified on its full sets unless the estimate is over this many standard errors below the threshold.
ESTIMATE_TOLERANCE = 5
# Contract the similarity graph down to at most this many edges, which need about 20 MB in a single task.
FINISH_EDGES = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching criteria and the maximum false negative rate for a pair exactly at the threshold."""

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each document's connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Each text, regardless of length, is represented by the
    64-bit hashes of its distinct shingles; a text shorter than the shingle width is a single shingle. Two documents
    share an edge if their Jaccard similarity is at least ``min_percent``. Null and empty texts have empty sets and no
    edges. Rows with the same ``doc_id`` are treated as copies and get the same result. Rows with a null ``doc_id``
    are excluded from matching and get nulls. Empty input gives an empty result.
    """
    return join_doc_results(docs, _compute_duplicate_classes(docs, likeness))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per :func:`near_duplicate_classes` component, plus all rows with a null id."""
    canonical_ids = (
        _compute_duplicate_classes(docs, likeness)
        .where(col("doc_id") == col("component_id"))
        .select("doc_id")
    )
    deduplicated = (
        docs.where(col("doc_id").isNotNull())
        .dropDuplicates(["doc_id"])
        .join(canonical_ids, "doc_id")
    )
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    data = arrays.encode_utf8(pc.ascii_lower(texts))
    words = arrays.hash_words(data.values, data.offsets)
    position = arrays.ragged_arange(words.sizes)
    remaining = np.repeat(words.sizes, words.sizes) - position
    hashes = arrays.mix64(words.values)
    for offset in range(1, width):
        hashes = arrays.mix64(
            hashes + np.roll(words.values, -offset) * (remaining > offset)
        )
    shingles = RaggedArray(hashes, words.offsets).where(
        (remaining >= width) | (position == 0)
    )
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    return shingles.where(
        arrays.run_start_mask(shingles.values)
        | arrays.run_start_mask(shingles.owners())
    )


def _compute_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    sketches = stage(_sketch_texts(texts, likeness))
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "registers", "bands")
    )
    by_fingerprint = sketches.where(col("n_shingles") > 0).groupBy("set_a", "set_b")
    unique_sketches = stage(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    members = _assign_lsh_buckets(unique_sketches)
    candidate_sketches = unique_sketches.select(
        "doc_id", "n_shingles", "registers"
    ).join(members, "doc_id", "left_semi")
    candidate_docs = stage(candidate_sketches.join(texts, "doc_id"))

    leader_groups = _filter_candidate_groups(
        _group_by_leader(members), candidate_docs, likeness
    )
    leader_edges = _find_verified_edges(leader_groups, candidate_docs, likeness)
    leader_components = _find_components(leader_edges)
    cross_groups = _filter_candidate_groups(
        _find_cross_component_groups(members, leader_components, leader_groups),
        candidate_docs,
        likeness,
    )
    cross_edges = _find_verified_edges(cross_groups, candidate_docs, likeness)
    components = _find_components(leader_components.toDF("a", "b").union(cross_edges))
    min_doc_ids = stage(
        components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    )

    labels = components.join(min_doc_ids, "component").select(
        col("doc_id").alias("original"), "smallest"
    )
    labeled_sets = unique_sketches.select(
        "set_a", "set_b", col("doc_id").alias("original")
    ).join(labels, "original", "left")
    component_id = F.min(coalesce("smallest", "original", "doc_id")).alias(
        "component_id"
    )
    labeled_docs = sketches.join(labeled_sets, ["set_a", "set_b"], "left")
    classes = stage(
        labeled_docs.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), component_id
        )
    )
    release(
        sketches,
        unique_sketches,
        members,
        candidate_docs,
        leader_groups,
        leader_edges,
        cross_groups,
        cross_edges,
        min_doc_ids,
    )
    return classes


def _sketch_texts(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    band_width = hyperminhash.choose_band_width(
        likeness.min_percent / 100, likeness.miss_rate
    )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], likeness.shingle_words)
            registers = hyperminhash.compute_registers(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    **arrays.fingerprint_sets(sets),
                    "registers": pa.array([row.tobytes() for row in registers]),
                    "bands": arrays.matrix_to_arrow(
                        hyperminhash.band_keys(registers, band_width)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>"
    return texts.mapInArrow(compute_sketches, schema)


def _assign_lsh_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members and ``leader`` of each LSH ``bucket`` that holds more than one document.

    The leader is the member whose buckets have the largest total size. In a cluster of near-duplicates, this is the
    source document or the one closest to it. The other members may all match it without matching each other.
    """
    entries = unique_sketches.select("doc_id", explode("bands").alias("bucket"))
    shared_buckets = stage(
        entries.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    by_document = entries.join(shared_buckets, "bucket").groupBy("doc_id")
    scored_docs = stage(
        by_document.agg(
            F.sum("size").alias("company"), collect_list("bucket").alias("buckets")
        )
    )
    entries = scored_docs.select(
        "doc_id", "company", explode("buckets").alias("bucket")
    )
    leader = max_by("doc_id", struct("company", "doc_id"))
    leaders = stage(entries.groupBy("bucket").agg(leader.alias("leader")))
    members = stage(entries.drop("company").join(leaders, "bucket"))
    release(shared_buckets, scored_docs, leaders)
    return members


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build comparison groups that pair each document with its most frequent bucket leader other than itself."""
    non_leaders = members.where(col("doc_id") != col("leader")).groupBy("doc_id")
    assignments = non_leaders.agg(mode("leader", deterministic=True).alias("group"))
    join_sides = assignments.withColumn(
        "doc_id", explode(array("doc_id", "group"))
    ).distinct()
    doc_id = col("doc_id")
    return join_sides.withColumns(
        {"asks": doc_id != col("group"), "component": doc_id, "home": doc_id}
    )


def _find_cross_component_groups(
    members: DataFrame, components: DataFrame, leader_groups: DataFrame
) -> DataFrame:
    """Build a comparison group for each bucket that spans multiple components.

    Members outside the largest component are compared with all members. A document's ``home`` is its verification
    group: the leader its sketch matched, whether or not that match was verified, or else the document itself.
    """
    labeled_members = members.join(components, "doc_id", "left").select(
        col("bucket").alias("group"),
        "doc_id",
        coalesce("component", "doc_id").alias("component"),
    )
    component_sizes = (
        labeled_members.groupBy("group", "component").count().groupBy("group")
    )
    bucket_stats = component_sizes.agg(
        max_by("component", "count").alias("main"), count("*").alias("parts")
    )
    assignments = leader_groups.where("asks").select(
        "doc_id", col("group").alias("home")
    )
    mixed_buckets = labeled_members.join(assignments, "doc_id", "left").join(
        stage(bucket_stats.where(col("parts") > 1)), "group"
    )
    probe_flags = when(col("component") == col("main"), lit([False])).otherwise(
        lit([False, True])
    )
    verification_group = coalesce("home", "doc_id").alias("home")
    return mixed_buckets.select(
        "group",
        "doc_id",
        explode(probe_flags).alias("asks"),
        "component",
        verification_group,
    )


def _filter_candidate_groups(
    groups: DataFrame, candidate_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Reduce comparison groups to documents whose sketches indicate a likely match in another component."""
    groups = stage(groups)
    sketch_tiles = split_groups_into_tiles(
        groups, "doc_id", lit(1), TILE_DOCUMENTS
    ).join(candidate_docs.drop("text"), "doc_id")
    schema = "group long, doc_id long, asks boolean, component long, n_shingles long"
    filtered_groups = stage(
        compare_tiles(
            sketch_tiles,
            lambda *sides: _estimate_candidate_pairs(*sides, likeness),
            schema,
        ).distinct()
    )
    release(groups)
    return filtered_groups


def _find_verified_edges(
    groups: DataFrame, candidate_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all components that have a verified match within a group."""
    weight = greatest("n_shingles", lit(TILE_SHINGLES // TILE_DOCUMENTS))
    text_tiles = split_groups_into_tiles(groups, "doc_id", weight, TILE_SHINGLES).join(
        candidate_docs.select("doc_id", "text"), "doc_id"
    )
    return stage(
        compare_tiles(
            text_tiles,
            lambda *sides: _verify_candidate_pairs(*sides, likeness),
            "a long, b long",
        )
    )


def _estimate_candidate_pairs(
    probes: Columns, candidates: Columns, likeness: SimilarityConfig
) -> Columns:
    """Assign both documents of each likely pair to the candidate's verification group (``home``).

    This way a pair that shares many buckets is verified once, and near-duplicates, which share a ``home``, are
    verified together.
    """

    def decode_sketches(side: Columns) -> tuple[np.ndarray, np.ndarray]:
        registers = np.frombuffer(b"".join(side["registers"]), np.uint16)
        return registers.reshape(-1, hyperminhash.BUCKETS), side["n_shingles"]

    def assign_groups(
        side: Columns, rows: np.ndarray, group_ids: np.ndarray
    ) -> Columns:
        return {"group": group_ids} | {
            name: side[name][rows]
            for name in ("doc_id", "asks", "component", "n_shingles")
        }

    threshold = likeness.min_percent / 100
    estimate, n_buckets = hyperminhash.estimate_jaccard(
        *decode_sketches(probes), *decode_sketches(candidates)
    )
    is_likely_match = estimate >= threshold - ESTIMATE_TOLERANCE * np.sqrt(
        threshold * (1 - threshold) / n_buckets
    )
    probe_idx, candidate_idx = np.nonzero(
        is_likely_match & (probes["component"][:, None] != candidates["component"])
    )
    group_ids, group_idx = np.unique(candidates["home"], return_inverse=True)
    probe_rows, probe_group_idx = np.divmod(
        np.unique(probe_idx * len(group_ids) + group_idx[candidate_idx]), len(group_ids)
    )
    candidate_rows = np.unique(candidate_idx)
    return concat_batches(
        [
            assign_groups(probes, probe_rows, group_ids[probe_group_idx]),
            assign_groups(
                candidates, candidate_rows, candidates["home"][candidate_rows]
            ),
        ]
    )


def _verify_candidate_pairs(
    probes: Columns, candidates: Columns, likeness: SimilarityConfig
) -> Columns:
    """Compare the full shingle sets and return a spanning forest of the matches instead of every edge."""
    left, right = (
        shingle_sets(pa.array(side["text"]), likeness.shingle_words)
        for side in (probes, candidates)
    )
    overlap = _intersection_sizes(left, right)
    rows, columns = np.nonzero(
        100 * overlap
        >= likeness.min_percent * (left.sizes[:, None] + right.sizes - overlap)
    )
    nodes, node_idx = np.unique(
        np.append(probes["component"], candidates["component"]), return_inverse=True
    )
    roots = nodes[
        arrays.label_components(
            len(nodes), node_idx[rows], node_idx[len(overlap) + columns]
        )
    ]
    return {"a": roots[roots != nodes], "b": nodes[roots != nodes]}


def _intersection_sizes(
    left: RaggedArray, right: RaggedArray, step: int = 4096
) -> np.ndarray:
    """Compute pairwise intersection sizes as a blockwise product of the incidence matrices over shared shingles."""
    sorted_values = (np.sort(sets.values) for sets in (left, right))
    shared = np.intersect1d(
        *(values[arrays.run_start_mask(values)] for values in sorted_values),
        assume_unique=True,
    )

    def iter_incidence_blocks(sets: RaggedArray) -> Iterator[np.ndarray]:
        columns = np.searchsorted(shared, sets.values)
        is_shared = shared.take(columns, mode="clip") == sets.values
        rows, (block_ids, columns) = sets.owners()[is_shared], np.divmod(
            columns[is_shared], step
        )
        for block_id in range(block_ids.max() + 1):
            block = np.zeros((len(sets.sizes), min(step, len(shared))), np.float32)
            block[rows[block_ids == block_id], columns[block_ids == block_id]] = 1
            yield block

    sizes = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    if len(shared):
        for left_block, right_block in zip(
            iter_incidence_blocks(left), iter_incidence_blocks(right)
        ):
            sizes += (left_block @ right_block.T).astype(np.int64)
    return sizes


def _find_components(edges: DataFrame) -> DataFrame:
    def label_in_memory(edge_table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([edge_table["a"].to_numpy(), edge_table["b"].to_numpy()]),
            return_inverse=True,
        )
        return pa.table(
            {
                "node": nodes,
                "root": nodes[
                    arrays.label_components(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )

    def label_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return (
            remaining_edges.coalesce(1)
            .groupBy()
            .applyInArrow(label_in_memory, "node long, root long")
        )

    return connected_components(edges, label_in_single_task, FINISH_EDGES).toDF(
        "doc_id", "component"
    )
