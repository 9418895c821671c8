"""Document-level text statistics for any language that separates words with spaces."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.llm.words import (
    TextBytes,
    byte_set,
    list_array,
    parent_indices,
    pieces,
    shingles,
)

_UPPERCASE = byte_set(string.ascii_uppercase.encode())
_LETTER = byte_set(string.ascii_letters.encode() + bytes(range(128, 256)))
_DIGIT = byte_set(string.digits.encode())
_PROSE_PUNCTUATION = byte_set(b".,;:?'\"()-")
_SYMBOL = byte_set(string.punctuation.encode()) & ~_PROSE_PUNCTUATION
_SENTENCE_END = byte_set(b'.?!"')
_NON_NEWLINE = ~byte_set(b"\r\n")


class TextStatistics(NamedTuple):
    """Arrays with one value per text. Shares are in [0, 1], and 0 when the denominator is 0."""

    log_words: np.ndarray
    log_word_length: np.ndarray
    log_words_per_line: np.ndarray
    letter_share: np.ndarray
    capital_share: np.ndarray
    digit_share: np.ndarray
    prose_mark_share: np.ndarray
    symbol_share: np.ndarray
    short_word_share: np.ndarray
    long_word_share: np.ndarray
    non_word_share: np.ndarray
    finished_line_share: np.ndarray
    repeated_word_share: np.ndarray
    repeated_phrase_share: np.ndarray
    repeated_line_share: np.ndarray


def text_statistics(text: Column) -> Column:
    """Return each text's `TextStatistics` as an array column. Null and empty texts yield zeros."""

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.vstack(
            [
                np.column_stack(compute_statistics(texts[chunk]))
                for chunk in pieces(texts)
            ]
        )
        return list_array(
            rows.astype(np.float32).ravel(), np.full(len(rows), rows.shape[1])
        )

    return statistics(text)


def compute_statistics(texts: pa.Array) -> TextStatistics:
    """Compute the statistics for a batch of texts."""
    text = TextBytes(texts)
    words = text.runs()
    lines = text.runs(_NON_NEWLINE)
    word_lengths = words.ends - words.starts
    word_hashes = text.hashes(words.starts, words.ends)

    def byte_share(byte_mask: np.ndarray) -> np.ndarray:
        match_counts = np.add.reduceat(
            byte_mask[text.data], text.offsets[:-1], dtype=np.int32
        )
        return match_counts / np.diff(text.offsets)

    return TextStatistics(
        log_words=np.log1p(words.counts),
        log_word_length=np.log1p(_mean_per_text(word_lengths, words.counts)),
        log_words_per_line=np.log1p(words.counts / np.maximum(lines.counts, 1)),
        letter_share=byte_share(_LETTER),
        capital_share=byte_share(_UPPERCASE),
        digit_share=byte_share(_DIGIT),
        prose_mark_share=byte_share(_PROSE_PUNCTUATION),
        symbol_share=byte_share(_SYMBOL),
        short_word_share=_mean_per_text(word_lengths <= 3, words.counts),
        long_word_share=_mean_per_text(word_lengths > 24, words.counts),
        non_word_share=_mean_per_text(~_LETTER[text.data[words.starts]], words.counts),
        finished_line_share=_mean_per_text(
            _SENTENCE_END[text.data[lines.ends - 1]], lines.counts
        ),
        repeated_word_share=_duplicate_fraction(word_hashes, words.counts),
        repeated_phrase_share=_duplicate_fraction(
            *shingles(word_hashes, words.counts, 3)
        ),
        repeated_line_share=_duplicate_fraction(
            text.hashes(lines.starts, lines.ends), lines.counts
        ),
    )


def _mean_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(parent_indices(counts), values, len(counts)) / np.maximum(
        counts, 1
    )


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's elements that duplicate an earlier one in that text."""
    sorted_keys = np.sort(
        parent_indices(counts) << 44 | (hashes >> np.uint64(20)).astype(np.int64)
    )
    return _mean_per_text(np.diff(sorted_keys, prepend=-1) == 0, counts)
