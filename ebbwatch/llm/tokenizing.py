"""Encode batches of texts with the `tokenizers` library."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbwatch.llm.words import (
    TextBytes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)

# The word cache is reset once it exceeds this many entries, at about 50 bytes each.
_KNOWN_WORDS = 2_000_000
_SLOTS_PER_WORD = 4
_WORDS_PER_CALL = 512
_SPACED_SAMPLE = " It's  12 o'clock,\tsaid\nZoë .\r\nYes \v no\f!"

# The concatenated token ids of several texts or words, and the token count of each.
Encoded = tuple[np.ndarray, np.ndarray]


class CachingEncoder:
    """Encodes texts without adding special tokens.

    Tokenization is slow and words repeat, so token ids are cached per word. This applies only if
    the tokenizer drops whitespace, so that a text's ids are the concatenation of its words' ids.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: _WordCache | None = None
        self.works_by_word = self._drops_white_space()

    def vocabulary_size(self) -> int:
        """Return the largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the token ids and per-text token counts. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if not self.works_by_word:
            return self._encode_whole(texts.to_pylist())
        if self._known is None or len(self._known.ids) > _KNOWN_WORDS:
            self._known = _WordCache()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        entries = self._known.entries(words.dictionary, self._encode_words)
        ids, tokens_per_word = self._known.ids.take(entries[words.indices.to_numpy()])
        return ids, np.diff(
            counts_to_offsets(tokens_per_word)[word_lists.offsets.to_numpy()]
        )

    def _encode_whole(self, texts: list[str]) -> Encoded:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain(*ids), np.uint32), np.fromiter(map(len, ids), np.int64)

    def _encode_words(self, words: list[str]) -> Encoded:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(lengths, start + np.array(encoded.word_ids, np.int64), 1)
        return np.array(ids, np.uint32), lengths

    def _drops_white_space(self) -> bool:
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        by_text, _ = self._encode_whole([_SPACED_SAMPLE])
        by_word, _ = self._encode_words(_SPACED_SAMPLE.split())
        return np.array_equal(by_text, by_word) and all(
            text.split() == [text] for text in added
        )


class _WordCache:
    """Direct-mapped cache from words to token `ids`. A slot collision evicts the older word."""

    def __init__(self) -> None:
        self._entry_in_slot = np.zeros(_SLOTS_PER_WORD * _KNOWN_WORDS, np.int32)
        self._spellings = _ListBuffer("B")
        self.ids = _ListBuffer("I")

    def entries(
        self, words: pa.Array, encode: Callable[[list[str]], Encoded]
    ) -> np.ndarray:
        """Return each word's index into `ids`, encoding and inserting any cache misses."""
        text = TextBytes(words)
        starts = text.offsets[:-1]
        sizes = np.diff(text.offsets)
        slots = text.hashes(starts, starts + sizes) % len(self._entry_in_slot)
        entries = self._entry_in_slot[slots]

        is_hit = self._spellings.sizes(entries) == sizes
        candidates = np.flatnonzero(is_hit)
        cached_bytes, _ = self._spellings.take(entries[candidates])
        mismatches = (
            cached_bytes
            != text.data[concat_ranges(starts[candidates], sizes[candidates])]
        )
        is_hit[candidates[parent_indices(sizes[candidates])[mismatches]]] = False

        misses = np.flatnonzero(~is_hit)
        entries[misses] = self._entry_in_slot[slots[misses]] = len(
            self.ids
        ) + np.arange(len(misses))
        self._spellings.extend(
            text.data[concat_ranges(starts[misses], sizes[misses])], sizes[misses]
        )
        self.ids.extend(*encode(words.take(misses).to_pylist()))
        return entries


class _ListBuffer:
    """Variable-length lists stored in one append-only buffer. The list at index 0 is empty."""

    def __init__(self, typecode: str) -> None:
        self._values = array(typecode)
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Append `values` as consecutive lists of the given sizes."""
        self._offsets.frombytes((len(self._values) + np.cumsum(sizes)).tobytes())
        self._values.frombytes(values.tobytes())

    def sizes(self, indices: np.ndarray) -> np.ndarray:
        """Return the sizes of the lists at `indices`."""
        offsets = np.asarray(self._offsets)
        return offsets[indices + 1] - offsets[indices]

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values and the sizes of the lists at `indices`."""
        sizes = self.sizes(indices)
        return (
            np.asarray(self._values)[
                concat_ranges(np.asarray(self._offsets)[indices], sizes)
            ],
            sizes,
        )
