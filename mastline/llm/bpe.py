"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

The merges are done here, on a contiguous rank array. A word is a row of parts beside a row of the ranks of
their adjacent pairs; each step finds the minimum rank, deletes that boundary and refreshes the two neighbouring
ranks. All words with equally many parts take the step together, and each distinct word of a batch is merged once.
Only Unicode normalisation and the split into words are left to the file's own rules.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from mastline.llm.arrays import (
    RaggedArray,
    ragged_arange,
    sizes_to_offsets,
    weighted_slices,
)
from mastline.llm.frames import map_texts, sanitized_text, expand_struct

# Scanning for the minimum rank is quadratic in word length, so words longer than this many bytes use a heap.
SHORT_WORD_LIMIT = 128
IDS_PER_BATCH = 1 << 20
# Memory limit for the per-task cache of segments and their token ids.
CACHE_BYTES = 32 << 20
NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without adding BOS or EOS tokens.

    Null or empty text produces an empty array, and long text is never truncated. Special token strings map to
    their ids. Rank ties are broken by merging the leftmost pair first. Rows are encoded independently, so
    duplicate rows, null ids and empty DataFrames need no special handling.
    """
    encode_udf = map_texts(lambda: BpeCodec(vocabulary).encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, preserving special tokens.

    A null array produces an empty string. Null and out-of-vocabulary ids are skipped.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BpeCodec(vocabulary)
        for token_ids in batches:
            token_ids = token_ids.fill_null([])
            for batch_slice in weighted_slices(
                token_ids.value_lengths().to_numpy() + 1, IDS_PER_BATCH
            ):
                yield codec.decode(token_ids[batch_slice])

    return docs.withColumn("decoded", decode_udf(col("token_ids").cast("array<int>")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, with the same semantics as :func:`encode` and :func:`decode`.

    Adds ``n_tokens``, ``packed_ids`` (little-endian uint32, the format used by training shards)
    and ``decoded``, the text as the model sees it.
    """
    schema = "n_tokens long, packed_ids binary, decoded string"
    return expand_struct(
        docs,
        map_texts(lambda: BpeCodec(vocabulary).round_trip, schema)(sanitized_text()),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, stored as compact arrays for serialization to executors."""

    tokens: list[str]
    special: dict[str, int]
    pairs: np.ndarray
    merged: np.ndarray
    inner_ids: np.ndarray
    final_ids: np.ndarray
    text_rules: str
    decodes_bytes: bool

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a ``tokenizer.json`` file. Options that this encoder does not honour are refused."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        symbols = [chr(code) for code in range(ord(max(_byte_symbols())) + 1)]
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return cls(
            tokens=[id_to_token[token_id] for token_id in range(len(id_to_token))],
            special=special_tokens,
            pairs=np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            inner_ids=np.array([vocab.get(symbol, -1) for symbol in symbols], np.int32),
            final_ids=np.array(
                [vocab.get(symbol + suffix, -1) for symbol in symbols], np.int32
            ),
            text_rules=json.dumps(config | empty_model_config),
            decodes_bytes=config["decoder"] is not None,
        )


class BpeCodec:
    """Per-task BPE encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._pairs = pd.Index(vocabulary.pairs)
        tokenizer = Tokenizer.from_str(vocabulary.text_rules)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokens = vocabulary.tokens
        self._spellings = pa.array(
            map(self._bytes_of, tokens) if vocabulary.decodes_bytes else tokens
        )
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = _split_segments(texts)
        dict_encoded = segments.values.dictionary_encode()
        dict_indices = (
            pc.index_in(self._seen, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen) + np.arange(
            len(cache_misses)
        )
        token_ids = pa.concat_arrays(
            [self._seen_ids, self._encode_segments(cache_misses)]
        )
        if self._seen.nbytes + cache_misses.nbytes + token_ids.nbytes <= CACHE_BYTES:
            self._seen, self._seen_ids = (
                pa.concat_arrays([self._seen, cache_misses]),
                token_ids,
            )
        return _concat_lists(
            token_ids.take(cache_indices[dict_encoded.indices.to_numpy()]),
            segments.offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        input_ids = RaggedArray(
            ids.flatten().fill_null(-1).to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy()),
        )
        valid_ids = input_ids.where(
            (input_ids.values >= 0) & (input_ids.values < len(self._spellings))
        )
        tokens = pa.ListArray.from_arrays(
            valid_ids.offsets.astype(np.int32), self._spellings.take(valid_ids.values)
        )
        if not self.vocabulary.decodes_bytes:
            return pc.binary_join(tokens, " ")
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        token_ids = self.encode(texts)
        values = token_ids.values.to_numpy().astype("<u4")
        packed_ids = pa.array(
            [
                values[start:end].tobytes()
                for start, end in pairwise(token_ids.offsets.to_pylist())
            ]
        )
        fields = [
            token_ids.value_lengths().cast(pa.int64()),
            packed_ids,
            self.decode(token_ids),
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "packed_ids", "decoded"])

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        words = pa.array(
            [self._words(segment) for segment in segments.to_pylist()],
            pa.list_(pa.string()),
        )
        dict_encoded = words.values.dictionary_encode()
        return _concat_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            words.offsets,
        )

    def _words(self, segment: str) -> list[str]:
        """Pre-tokenize into byte-level words. Special tokens get a leading space, which is never a byte symbol."""
        if not self._special.search(segment):
            return [word for word, _ in self._split(self._normalize(segment))]
        parts = enumerate(self._special.split(segment))
        return list(
            chain.from_iterable(
                [f" {part}"] if i % 2 else self._words(part) for i, part in parts
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        vocabulary = self.vocabulary
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(sizes)
        starts = offsets[:-1]
        last_indices = offsets[1:] - 1
        symbols = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        tokens = vocabulary.inner_ids.take(symbols, mode="clip")
        tokens[last_indices] = vocabulary.final_ids.take(
            symbols[last_indices], mode="clip"
        )
        for word_idx in pc.indices_nonzero(pc.starts_with(words, " ")).to_pylist():
            tokens[starts[word_idx]], sizes[word_idx] = (
                vocabulary.special[words[word_idx].as_py()[1:]],
                1,
            )

        long_word_indices = np.flatnonzero(sizes > SHORT_WORD_LIMIT)
        self._merge_short_words(tokens, starts, sizes)
        for word_idx in long_word_indices:
            merged = self._merge_long_word(
                tokens[starts[word_idx] : offsets[word_idx + 1]]
            )
            (
                tokens[starts[word_idx] : starts[word_idx] + len(merged)],
                sizes[word_idx],
            ) = merged, len(merged)
        return RaggedArray(
            tokens[np.repeat(starts, sizes) + ragged_arange(sizes)],
            sizes_to_offsets(sizes),
        ).to_arrow()

    def _merge_short_words(
        self, flat_tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges in place, writing each word's tokens at its start offset and its token count to ``sizes``.

        Words are processed longest first. Each merge removes one token, moving the word into the next shorter group.
        """
        size_order = np.argsort(sizes)
        max_width = int(sizes[sizes <= SHORT_WORD_LIMIT].max(initial=1))
        bounds = np.searchsorted(sizes[size_order], np.arange(max_width + 2))
        active = size_order[:0]
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = size_order[bounds[width] : bounds[width + 1]]
            new_tokens = flat_tokens[starts[new_indices, None] + np.arange(width)]
            active = np.concatenate([active, new_indices])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(active)), merge_pos] == NO_MERGE
            (
                flat_tokens[starts[active[done], None] + np.arange(width)],
                sizes[active[done]],
            ) = (tokens[done], width)
            active = active[~done]
            tokens, ranks = self._delete_boundary(
                tokens[~done], ranks[~done], merge_pos[~done]
            )
        flat_tokens[starts[active]], sizes[active] = tokens[:, 0], 1

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens at ``pos`` and ``pos + 1`` in each row and recompute the adjacent pair ranks."""
        rows = np.arange(len(tokens))
        before_merge = np.arange(ranks.shape[1]) < pos[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        tokens[rows, pos] = self.vocabulary.merged[ranks[rows, pos]]
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for boundary in (pos - 1, pos):
            in_bounds = (boundary >= 0) & (boundary < ranks.shape[1])
            row, left = rows[in_bounds], boundary[in_bounds]
            ranks[row, left] = self._ranks(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _merge_long_word(self, symbols: np.ndarray) -> list[int]:
        """Apply merges to one word using a min-heap, in the same order as :meth:`_merge_short_words`."""
        tokens, n_symbols = symbols.tolist(), len(symbols)
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self.vocabulary.merged[rank]), None
            next_pos[pos], prev_pos[next_pos[right]], ranks[right] = (
                next_pos[right],
                pos,
                NO_MERGE,
            )
            for left in (prev_pos[pos], pos):
                ranks[left] = NO_MERGE
                if left >= 0 and next_pos[left] < n_symbols:
                    if (
                        pair := tokens[left] << 32 | tokens[next_pos[left]]
                    ) in self._pairs:
                        ranks[left] = self._pairs.get_loc(pair)
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32).reshape(left.shape)

    def _bytes_of(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self.vocabulary.special
            else token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
        )


def _byte_symbols() -> list[str]:
    """Return the symbol for each byte: its own character if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(_byte_symbols())}


def _split_segments(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space that follows a known non-whitespace character.

    Neither words nor normalisation cross these boundaries, so segments can be encoded independently and cached.
    """
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    # Match visible ASCII or the last byte of a two-byte character from U+00C0 up; neither can be whitespace.
    is_non_space = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    )
    is_boundary[2:-1] = (data[2:] == 0x20) & is_non_space
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_offsets).astype(np.int32), segments
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "words that are not split into bytes": last_step.get("type") != "ByteLevel",
        "a space added before texts": last_step.get("add_prefix_space"),
        "a decoder other than the byte-level one": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            option: any(token[option] for token in config["added_tokens"])
            for option in token_options
        },
    }
    if unsupported := [name for name, failed in checks.items() if failed]:
        raise ValueError(
            f"this tokenizer file is not supported: {', '.join(unsupported)}"
        )
