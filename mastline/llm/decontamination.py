"""Benchmark contamination detection using only built-in Spark functions.

A short benchmark item has near-zero Jaccard similarity to a long document containing it, so matching uses
*containment*: the fraction of the item's shingles present in the document. As in LSH Ensemble (Zhu et al., 2016),
sets are partitioned by size, and each partition is searched with parameters that are safe for its largest set.

Each item has a bottom-k MinHash sketch, with k determined by its partition. A document's sketch must cover the hash
range of every partition whose items it is large enough to contain, so it grows with the document. The fraction of an
item's sketch present in the document's sketch estimates containment, and the few candidate pairs are then verified
against the exact shingles. Since k exceeds the number of shingles allowed to be missing, there are no false negatives.

A document can quote a long part of an item and still fall below the containment threshold, for example after line
deduplication removes the item's middle lines. These *passages* are detected by exact word n-gram matching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mastline.llm.frames import stage, sanitized_text
from mastline.runtime import broadcast_if_small, materialize_with_metrics, release

WORD_PATTERN = r"[\p{L}\p{N}]+"
# Ratio between the upper size bounds of consecutive partitions.
PARTITION_GROWTH = 1.5
# Sketch values beyond the minimum needed to avoid false negatives. Each one reduces false positive candidates.
EXTRA_SKETCH_VALUES = 2


def find_leaks(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return document-item pairs where the document has at least ``min_percent`` of the item's distinct shingles.

    ``items`` must have ``item_id`` and ``text`` columns. The result has ``doc_id``, ``item_id``, ``n_shingles`` (the
    item's total), ``n_shared`` and ``containment``. Words are lowercased runs of letters and digits, and a text with
    fewer than ``shingle_words`` words forms a single shingle. Text is never truncated. Null or empty texts and rows
    with a null id never match, duplicate rows count once, and other columns are ignored. If either input is empty,
    the result is empty.
    """
    item_index, metrics = materialize_with_metrics(
        _sketch_items(items, shingle_words, min_percent),
        shingles=coalesce(F.sum("n_shingles"), lit(0)),
        values=coalesce(F.sum(size("sketch")), lit(0)),
    )
    texts = docs.where(col("doc_id").isNotNull()).select("doc_id", "text")

    sketches = item_index.select("item", "required", explode("sketch").alias("shingle"))
    hits = _sketch_documents(texts, item_index, shingle_words).join(
        broadcast_if_small(sketches, metrics["values"]), "shingle"
    )
    hit_counts = hits.groupBy("doc_id", "item", "required").agg(
        count_distinct("shingle").alias("found")
    )
    candidates = stage(
        hit_counts.where(col("found") >= col("required")).select("doc_id", "item")
    )

    candidate_docs = texts.join(candidates.select("doc_id").distinct(), "doc_id")
    item_shingles = broadcast_if_small(
        item_index.select(explode("shingles").alias("shingle")), metrics["shingles"]
    )
    doc_shingles = _explode_shingles(candidate_docs, shingle_words, _join_words).join(
        item_shingles, "shingle", "left_semi"
    )
    pair_shingles = candidates.join(item_index, "item").select(
        "doc_id", "item", explode("shingles").alias("shingle")
    )
    shared_shingles = pair_shingles.join(
        doc_shingles, ["doc_id", "shingle"], "left_semi"
    )
    shared_counts = (
        shared_shingles.groupBy("doc_id", "item")
        .agg(count("*").alias("n_shared"))
        .join(item_index, "item")
    )
    leaks = stage(
        shared_counts.where(
            100 * col("n_shared") >= min_percent * col("n_shingles")
        ).select(
            "doc_id",
            explode("item_ids").alias("item_id"),
            "n_shingles",
            "n_shared",
            (col("n_shared") / col("n_shingles")).alias("containment"),
        )
    )
    release(item_index, candidates)
    return leaks


def find_passages(
    docs: DataFrame, items: DataFrame, passage_words: int = 13
) -> DataFrame:
    """Return each distinct ``doc_id`` whose text contains at least ``passage_words`` consecutive words of an item.

    Tokenization and edge cases follow :func:`find_leaks`, so a shorter item only matches a document consisting of
    exactly the same words. Candidates are selected by hash and then verified against the passage text.
    """
    item_ngrams = _explode_shingles(
        items.where(col("item_id").isNotNull()).select("text"),
        passage_words,
        _shingle_hash_and_text,
    )
    passages, metrics = materialize_with_metrics(
        item_ngrams.select("shingle.*").distinct(), passages=count("*")
    )

    def find_matching_doc_ids(
        texts: DataFrame, key_col: str, shingle_fn: Callable[..., Column]
    ) -> DataFrame:
        keys = broadcast_if_small(
            passages.select(col(key_col).alias("shingle")), metrics["passages"]
        )
        return stage(
            _explode_shingles(texts, passage_words, shingle_fn)
            .join(keys, "shingle")
            .select("doc_id")
            .distinct()
        )

    texts = docs.where(col("doc_id").isNotNull()).select("doc_id", "text")
    candidates = find_matching_doc_ids(texts, "hash", xxhash64)
    verified_doc_ids = find_matching_doc_ids(
        texts.join(candidates, "doc_id"), "spelled", _join_words
    )
    release(passages, candidates)
    return verified_doc_ids


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    passage_words: int = 13,
) -> DataFrame:
    """Drop documents flagged by :func:`find_leaks` or :func:`find_passages`, leaving other rows unchanged."""
    containment_matches = find_leaks(docs, items, shingle_words, min_percent).select(
        "doc_id"
    )
    leaks = containment_matches.union(find_passages(docs, items, passage_words))
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _shingle_hash_and_text(*words: Column) -> Column:
    return struct(xxhash64(*words).alias("hash"), _join_words(*words).alias("spelled"))


def _explode_shingles(
    texts: DataFrame, shingle_words: int, shingle_fn: Callable[..., Column]
) -> DataFrame:
    """Replace ``text`` with one row per ``shingle``, adding the text's shingle count as ``positions``."""
    tokenized = texts.withColumn(
        "words", regexp_extract_all(lower(sanitized_text()), lit(WORD_PATTERN), 0)
    ).drop("text")
    with_counts = tokenized.withColumn(
        "positions", greatest(size("words") - shingle_words + 1, lit(1))
    )
    exploded = with_counts.withColumn(
        "at", explode(sequence(lit(0), col("positions") - 1))
    )
    shingle = shingle_fn(
        *(get("words", col("at") + offset) for offset in range(shingle_words))
    )
    return (
        exploded.where(col("at") < size("words"))
        .withColumn("shingle", shingle)
        .drop("words", "at")
    )


def _sketch_items(items: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Compute the shingles and bottom-k sketch for each distinct ``item`` text.

    ``required`` is the minimum number of sketch values a candidate document must match, and ``fewest`` is the
    minimum number of shingles a document needs to reach the containment threshold.
    """

    def max_missing(n_shingles: Column) -> Column:
        return floor(n_shingles * (100 - min_percent) / 100)

    texts = items.where(col("item_id").isNotNull()).select(
        "item_id", sha2("text", 256).alias("item"), "text"
    )
    by_item = _explode_shingles(texts, shingle_words, _shingle_hash_and_text).groupBy(
        "item"
    )
    shingle_sets = by_item.agg(
        collect_set("item_id").alias("item_ids"), collect_set("shingle").alias("set")
    )
    set_size = size("set").cast("long")
    partition = ceil(log(PARTITION_GROWTH, set_size))
    max_set_size = ceil(F.pow(lit(PARTITION_GROWTH), partition))
    sketch = F.slice(
        sort_array("set.hash"),
        1,
        (max_missing(max_set_size) + 1 + EXTRA_SKETCH_VALUES).cast("int"),
    )
    return shingle_sets.select(
        "item",
        "item_ids",
        set_size.alias("n_shingles"),
        col("set.spelled").alias("shingles"),
        sketch.alias("sketch"),
        (size(sketch) - max_missing(set_size)).alias("required"),
        (set_size - max_missing(set_size)).alias("fewest"),
        partition.alias("partition"),
    )


def _sketch_documents(
    texts: DataFrame, item_index: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each document's shingle hashes up to the maximum sketch hash of any partition it is long enough to match.

    Collects one row per size partition to the driver. Bounds grow geometrically, so there are at most about 50.
    """
    partition_stats = (
        item_index.groupBy("partition")
        .agg(F.min("fewest"), F.max(array_max("sketch")))
        .collect()
    )
    hash_threshold = lit(None)
    for _, min_shingles, max_hash in sorted(partition_stats, key=lambda row: row[-1]):
        hash_threshold = when(col("positions") >= min_shingles, max_hash).otherwise(
            hash_threshold
        )
    return _explode_shingles(texts, shingle_words, xxhash64).where(
        col("shingle") <= hash_threshold
    )
