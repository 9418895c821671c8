"""Split and hash the words in an Arrow batch of texts without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once. Intermediate arrays use about 30 times as much memory.
CHUNK_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_set(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~byte_set(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text i are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)


class TextBytes:
    """Newline-terminated texts in one UTF-8 byte array. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array) -> None:
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        non_null = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(
            non_null, empty, newline
        ).buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])

    def runs(self, byte_mask: np.ndarray = NON_WHITESPACE) -> Spans:
        """Return maximal runs of bytes in a `byte_set` that excludes newline; by default, words."""
        bounds = np.flatnonzero(np.diff(byte_mask[self.data], prepend=False))
        starts, ends = bounds.reshape(-1, 2).T.copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def read_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return uint64_view[start] << (8 * np.maximum(start + 8 - end, 0)).astype(
                np.uint64
            )

        lengths = ends - starts
        hashes = mix64(
            read_block(starts, ends) - GOLDEN_RATIO_64 * lengths.astype(np.uint64)
        )
        n_tail = (lengths - 1) // 8
        span_idx = parent_indices(n_tail)
        block_idx = concat_ranges(np.ones_like(n_tail), n_tail)
        tail = read_block(starts[span_idx] + 8 * block_idx, ends[span_idx])
        np.add.at(
            hashes,
            span_idx,
            mix64(tail + GOLDEN_RATIO_64 * block_idx.astype(np.uint64)),
        )
        return hashes


def pieces(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split `texts` into chunks exceeding `limit` bytes by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    offsets = counts_to_offsets(sizes)
    n_chunks = -(-offsets[-1] // limit)
    starts = np.flatnonzero(
        np.diff(offsets[:-1] * n_chunks // max(offsets[-1], 1), prepend=-1)
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def shingles(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `width`-word shingle hashes and per-text shingle counts from word hashes and counts.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    starts = concat_ranges(counts_to_offsets(counts)[:-1], n_shingles)
    n_words = np.repeat(counts, n_shingles)
    hashes = words[starts]
    for pos in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + words.take(starts + pos, mode="clip") * (
            pos < n_words
        )
    return mix64(hashes), n_shingles


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (`left`, `right`) index pairs in ascending order."""
    pairs = np.sort(left << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
