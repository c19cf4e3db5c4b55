"""Executor-side NumPy helpers for hashing words in Arrow batches and working with ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_ONE, _MIX_TWO = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.sizes[rows]
        return RaggedArray(
            self.values[np.repeat(self.offsets[rows], sizes) + ragged_arange(sizes)],
            sizes_to_offsets(sizes),
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values``, which must be aligned with ``self.values``, per row. Empty rows reduce to 0."""
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), values.dtype)
        result[non_empty] = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        return result

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight exceeds ``limit`` by at most the weight of their last item."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def text_slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes, including a fixed per-row overhead."""
    return weighted_slices(pc.binary_length(texts).to_numpy() + 256, limit)


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about 1 MiB of ``text`` to bound downstream memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group start indices. The input must be sorted by ``keys``."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts = np.flatnonzero(
            np.any([run_start_mask(batch[key].to_numpy()) for key in keys], axis=0)
        )
        if len(starts) > 1:
            yield batch[: starts[-1]], starts[:-1]
        remainder = [batch[starts[-1] :]]
    for batch in remainder:
        yield batch, np.zeros(1, np.int64)


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Encode each text as UTF-8, appending a newline so that no word spans two texts."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]),
        offsets.astype(np.int64),
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of ``True``. The last element must be ``False``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_ONE
    values ^= values >> 27
    values *= _MIX_TWO
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes in each span, reading 8-byte blocks."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )

    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_block_counts)
    offsets = 8 * (ragged_arange(tail_block_counts) + 1)
    tail_hashes = mix64(
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_hashes + offsets.view(np.uint64) * GOLDEN))
    return hashes


def hash_words(data: np.ndarray, offsets: np.ndarray) -> RaggedArray:
    """Hash the words between each pair of consecutive byte offsets, splitting on ASCII whitespace."""
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return RaggedArray(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def fingerprint_sets(sets: RaggedArray) -> dict[str, np.ndarray]:
    """Return an order-independent fingerprint of each set of hashes as two 64-bit columns."""
    return {
        "set_a": sets.reduce(np.add, sets.values).view(np.int64),
        "set_b": sets.reduce(np.add, mix64(sets.values)).view(np.int64),
    }


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
    return labels
