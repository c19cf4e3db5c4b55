"""Exact token counts for texts of any length, using overlapping chunks.

Long texts are split into overlapping chunks, which are distributed across the cluster and tokenized with offsets.
Tokens near a chunk's edges may differ from those of the full text, so adjacent chunks are joined at a *splice
point*: a shared token boundary that is stable in any context. If an overlap contains no splice point, the chunk is
retried with a larger overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    floor,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
)

from mastline.llm.arrays import rebatch_by_text_size
from mastline.llm.frames import unique_column_name, map_texts, stage, sanitized_text
from mastline.primitives import union_all

# Characters of context on each side of a splice point that suffice to verify it is stable.
SPLICE_MARGIN = 32
OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without adding BOS, EOS or other special tokens.

    Null and empty texts count as 0. Long texts are deduplicated by content hash before tokenization. Duplicate
    rows, null ids and empty input need no special handling. The result does not depend on ``chunk_chars`` or
    ``overlap``; a run with no splice point, such as one repeated letter, is eventually tokenized as a single chunk.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    docs = docs.withColumn("n_bytes", octet_length(sanitized_text()).cast("long"))
    is_long = col("n_bytes") > chunk_chars
    token_count_udf = map_texts(lambda: tokenizer.open().counts, "long")
    short_docs = docs.where(~is_long).withColumn(
        "n_tokens", token_count_udf(sanitized_text())
    )

    join_key = unique_column_name(docs, "digest")
    long_docs = (
        docs.where(is_long)
        .drop("n_tokens")
        .withColumn(join_key, sha2(sanitized_text(), 256))
    )
    distinct_texts = long_docs.groupBy(col(join_key).alias("digest")).agg(
        first(sanitized_text()).alias("text")
    )
    counts = _count_tokens_chunked(
        distinct_texts, tokenizer, chunk_chars, overlap
    ).withColumnRenamed("digest", join_key)
    return short_docs.unionByName(long_docs.join(counts, join_key).drop(join_key))


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a SentencePiece ``.model`` file or a ``tokenizer.json`` file, which travels with the tasks."""

    content: bytes
    is_json: bool

    @classmethod
    def load(cls, path: str | Path) -> TokenizerFile:
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")

    def open(self) -> _SentencePieceModel | _HuggingFaceModel:
        return (
            _HuggingFaceModel(self.content)
            if self.is_json
            else _SentencePieceModel(self.content)
        )


class _SentencePieceModel:
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._pieces = set(
            self._model.id_to_piece(list(range(self._model.get_piece_size())))
        )
        self._longest = max(map(len, self._pieces))
        if self._longest > SPLICE_MARGIN:
            raise ValueError(
                f"pieces of more than {SPLICE_MARGIN} characters are not supported"
            )

    def counts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(len, self._model.encode(texts.to_pylist(), num_threads=1)), pa.int64()
        )

    def token_starts(self, text: str) -> list[int]:
        return [
            start for start, _ in self._model.encode_as_offset_mapping(text)["offsets"]
        ]

    def is_stable(self, text: str, offset: int) -> bool:
        """Check that no vocabulary piece spans ``offset``, so tokens cannot merge across it."""
        window = text[offset - SPLICE_MARGIN : offset + SPLICE_MARGIN]
        escaped = window.replace(" ", "▁")
        spanning_substrings = (
            escaped[start:end]
            for start in range(SPLICE_MARGIN - 1, SPLICE_MARGIN - self._longest, -1)
            for end in range(SPLICE_MARGIN + 1, start + self._longest + 1)
        )
        return self._pieces.isdisjoint(spanning_substrings) and self._model.normalize(
            window
        ) in (escaped, f"▁{escaped}")


class _HuggingFaceModel:
    def __init__(self, content: bytes):
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    def counts(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._model.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(map(len, encodings), pa.int64())

    def token_starts(self, text: str) -> list[int]:
        """Return each token's start offset, including a leading space that the tokenizer dropped or trimmed."""
        starts = (
            start
            for start, _ in self._model.encode(text, add_special_tokens=False).offsets
        )
        return [start - (text[start - 1 : start] == " ") for start in starts]

    def is_stable(self, text: str, offset: int) -> bool:
        """Check that ``offset`` is a single space between letters where the pre-tokenizer splits the text.

        Such a position is stable because tokens never span two words.
        """
        pre_tokenizer = self._model.pre_tokenizer
        window = text[offset - 1 : offset + 2]
        return bool(
            pre_tokenizer
            and re.fullmatch(r"[^\W\d_] [^\W\d_]", window)
            and pre_tokenizer.pre_tokenize_str(window)[1:]
        )


def _count_tokens_chunked(
    texts: DataFrame, tokenizer: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``digest``. Retries stop at the latest when the overlap reaches the end of the text."""
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        _get_shuffle_partitions(texts),
    )
    pending = texts.withColumn("numbers", _chunk_indices(chunk_chars))
    pass_results = []
    while True:
        chunks = _split_into_chunks(pending, chunk_chars, overlap).repartition(
            n_partitions, "digest", "number"
        )
        pass_results.append(stage(_count_chunk_tokens(chunks, tokenizer, chunk_chars)))
        failed_chunks = pass_results[-1].where(col("n_tokens").isNull())
        if not failed_chunks.count():
            return stage(
                union_all(pass_results)
                .groupBy("digest")
                .agg(F.sum("n_tokens").alias("n_tokens"))
            )
        pending = texts.join(
            failed_chunks.groupBy("digest").agg(
                collect_list("number").alias("numbers")
            ),
            "digest",
        )
        overlap *= OVERLAP_GROWTH_FACTOR


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _chunk_indices(chunk_chars: int) -> Column:
    return sequence(lit(0), floor((length("text") - 1) / chunk_chars))


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks, with one row per chunk index in ``numbers``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            chunks = []
            for row in batch.to_pylist():
                for number in row["numbers"]:
                    start = number * chunk_chars
                    end = (number + 1) * chunk_chars + overlap
                    text = row["text"][start:end]
                    at_end = end >= len(row["text"])
                    chunks.append(
                        {
                            "digest": row["digest"],
                            "number": number,
                            "text": text,
                            "at_end": at_end,
                        }
                    )
            yield pa.RecordBatch.from_pylist(chunks)

    return texts.mapInArrow(
        split_batches, "digest string, number long, text string, at_end boolean"
    )


def _count_chunk_tokens(
    chunks: DataFrame, tokenizer: TokenizerFile, chunk_chars: int
) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in rebatch_by_text_size(batches):
            model = model or tokenizer.open()
            rows = batch.select(["text", "number", "at_end"]).to_pylist()
            counts = pa.array(
                [
                    _count_tokens_between_splices(model, chunk_chars, **row)
                    for row in rows
                ],
                pa.int64(),
            )
            yield batch.select(["digest", "number"]).append_column("n_tokens", counts)

    return chunks.mapInArrow(
        count_partition_tokens, "digest string, number long, n_tokens long"
    )


def _count_tokens_between_splices(
    model: _SentencePieceModel | _HuggingFaceModel,
    chunk_chars: int,
    text: str,
    number: int,
    at_end: bool,
) -> int | None:
    """Count the tokens between this chunk's splice point and the next, or return None if the overlap is too small.

    A chunk's splice point is the first stable offset between its leading margin and that of the next chunk. A chunk
    with no splice point returns 0, and its tokens are counted by the preceding chunk.
    """

    def find_splice_point(start: int, end: int) -> int | None:
        return next(
            (
                offset
                for offset in range(start, min(end, len(text) - SPLICE_MARGIN))
                if model.is_stable(text, offset)
            ),
            None,
        )

    next_search_start = chunk_chars + SPLICE_MARGIN
    if not at_end and len(text) < next_search_start + SPLICE_MARGIN:
        return None
    start_splice = find_splice_point(SPLICE_MARGIN, next_search_start) if number else 0
    if start_splice is None:
        return 0
    end_splice = find_splice_point(next_search_start, len(text))
    if end_splice is None and not at_end:
        return None
    token_starts = model.token_starts(text)
    return (
        _count_tokens_before(token_starts, end_splice)
        if end_splice
        else len(token_starts)
    ) - (_count_tokens_before(token_starts, start_splice) if start_splice else 0)


def _count_tokens_before(token_starts: list[int], splice_point: int) -> int:
    count = bisect_left(token_starts, splice_point)
    if token_starts[count : count + 1] != [splice_point]:
        raise ValueError(
            "the tokenizer put no boundary at a stable position, so its chunks cannot be spliced"
        )
    return count
