"""Score texts with an interpolated Kneser-Ney n-gram model, implemented as a backoff automaton.

Each state is a word history. Its arcs are the n-grams that extend that history, weighted by their
smoothed log-probabilities, and its failure arc drops the oldest word and applies the backoff
weight. A text's score is the weight of the unique path that consumes it.

The model retains every training n-gram, so it is never assembled on a single machine. Spark
aggregates the counts one order at a time, and each block of documents receives only the states and
arcs reachable from its own texts. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.automaton import ROOT, BackoffAutomaton
from ebbwatch.llm.blocks import Block, BlockedCorpus, KeyCounts, KeyTotals
from ebbwatch.llm.words import GOLDEN_RATIO_64, counts_to_offsets, concat_ranges, mix64
from ebbwatch.sources.scratch import materialize, short_lived_tables

# Hashes of the start-of-text and end-of-text tokens.
_BOUNDARY_TOKEN_HASHES = mix64(np.array([1, 2], np.uint64))
_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def score_texts(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train on the rows where `held_out` is false, then score all rows.

    Texts are tokenized into words (with A-Z lowercased) plus an end token; a null or empty text has
    only the end token. Out-of-vocabulary words share one vocabulary entry. Duplicate rows are each
    counted, and a null `held_out` is treated as true. With no training rows, all scores are 0.
    Other columns are ignored, and empty input produces empty output.

    Returns:
        For each row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
        `train_tokens`, `base_score` and `score` (the log10 probability of the text under an add-one
        unigram model and under this model), and the `perplexity` derived from `score`.
    """
    if not 1 <= order <= 16:
        raise ValueError("the order must lie between 1 and 16")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    passthrough_cols = [doc_id, F.coalesce(held_out, F.lit(True)).alias("held_out")]
    with short_lived_tables(docs.sparkSession) as store:
        corpus = BlockedCorpus(docs, passthrough_cols, store)
        counts, higher_order = [], None
        for length in range(order, 0, -1):
            higher_order = store(
                corpus.sum_by_key(partial(_count_ngrams, length), given=higher_order)
            )
            counts.insert(0, higher_order)
        train_docs = corpus.documents().filter(~F.col("held_out"))
        train_tokens = train_docs.agg(F.sum(F.col("n_words") + 1)).first()[0] or 0
        score_fn = partial(
            _score_block, [_summarise_ngrams(df) for df in counts], train_tokens
        )
        scores = materialize(corpus.apply(score_fn, _SCORES_SCHEMA, *counts))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


@dataclass(frozen=True)
class _NgramSummary:
    """The distinct count, total count and discount for all n-grams of one order."""

    distinct: int
    total: int
    discount: float


@dataclass(frozen=True)
class _Ngrams:
    """The distinct n-grams of one order in a block.

    Attributes:
        keys: The n-gram hashes, in ascending order.
        at: For each position in the block, the index of the n-gram that ends there.
        history: For each n-gram, the index of the (n-1)-gram without its last word.
        suffix: For each n-gram, the index of the (n-1)-gram without its first word.
        word: For each n-gram, the unigram index of its last word.
    """

    keys: np.ndarray
    at: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    word: np.ndarray


class _TokenStream:
    """A block's token sequence and its `ngrams`, with start and end tokens around each text."""

    def __init__(self, block: Block, order: int) -> None:
        lengths = block.counts + 2
        self.starts = counts_to_offsets(lengths)[:-1]
        self.is_training = np.repeat(~block.documents["held_out"].to_numpy(), lengths)
        self.is_training[self.starts] = False

        keys, token_ids = np.unique(
            np.concatenate([block.vocabulary, _BOUNDARY_TOKEN_HASHES]),
            return_inverse=True,
        )
        self.start_token, end_token = token_ids[-2:]
        self.tokens = np.full(lengths.sum(), end_token, np.int32)
        self.tokens[self.starts] = self.start_token
        self.tokens[concat_ranges(self.starts + 1, block.counts)] = token_ids[
            block.words
        ]

        # A start token is its own predecessor, so histories never cross document boundaries.
        self._previous = np.arange(len(self.tokens), dtype=np.int32) - 1
        self._previous[self.starts] = self.starts
        empty_history = np.zeros(len(keys), np.int32)
        self.ngrams = [
            _Ngrams(
                keys, self.tokens, empty_history, empty_history, np.arange(len(keys))
            )
        ]
        while len(self.ngrams) < order:
            self.ngrams.append(self._extended(self.ngrams[-1]))

    def occurrences(self, ngrams: _Ngrams) -> np.ndarray:
        """Count the occurrences of each n-gram in the block's training texts."""
        return np.bincount(ngrams.at[self.is_training], minlength=len(ngrams.keys))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding its start token."""
        return np.add.reduceat(
            np.where(self.tokens == self.start_token, 0, values), self.starts
        )

    def _extended(self, lower_order: _Ngrams) -> _Ngrams:
        history_ids = lower_order.at[self._previous]
        hashes = mix64(
            lower_order.keys[history_ids] * GOLDEN_RATIO_64
            + self.ngrams[0].keys[self.tokens]
        )
        keys, ngram_ids = np.unique(hashes, return_inverse=True)
        positions = np.empty(len(keys), np.int32)
        positions[ngram_ids] = np.arange(len(ngram_ids))
        parts = (
            history_ids[positions],
            lower_order.at[positions],
            self.tokens[positions],
        )
        return _Ngrams(keys, ngram_ids.astype(np.int32), *parts)


def _count_ngrams(
    length: int, block: Block, higher_order: KeyTotals | None = None
) -> KeyCounts:
    """Compute a block's partial counts for the n-grams of the given length.

    The highest order uses raw counts. Lower orders use continuation counts (distinct preceding
    words), plus the total and distinct counts of the n-grams extending each history. Only the block
    that owns a higher-order n-gram counts it. For unigrams, the last measure is the raw count.
    """
    stream = _TokenStream(block, length + (higher_order is not None))
    ngrams = stream.ngrams[length - 1]
    if higher_order is None:
        return ngrams.keys, [stream.occurrences(ngrams)]
    extended = stream.ngrams[length]
    counts = higher_order.measures[0]
    owned_mask = higher_order.owned & (counts > 0)
    bincount = partial(np.bincount, minlength=len(ngrams.keys))
    measures = [
        bincount(extended.suffix[owned_mask]),
        bincount(extended.history[owned_mask], counts[owned_mask]).astype(np.int64),
        bincount(extended.history[owned_mask]),
    ]
    return ngrams.keys, measures + ([stream.occurrences(ngrams)] if length == 1 else [])


def _summarise_ngrams(counts: DataFrame) -> _NgramSummary:
    sums = counts.agg(*map(F.sum, ["distinct", "total", "once", "twice"])).first()
    distinct, total, singletons, doubletons = (value or 0 for value in sums)
    return _NgramSummary(
        distinct, total, discount=(singletons + 1) / (singletons + 2 * doubletons + 2)
    )


def _build_automaton(
    stream: _TokenStream, summaries: list[_NgramSummary], totals: tuple[KeyTotals, ...]
) -> BackoffAutomaton:
    """Build the submodel reachable from a block: the root plus a state per lower-order n-gram."""
    order = len(summaries)
    vocab_size = len(stream.ngrams[0].keys)
    state_offsets = counts_to_offsets(
        [1, *(len(ngrams.keys) for ngrams in stream.ngrams[:-1])]
    )
    start_state = (
        state_offsets[order - 1] + stream.ngrams[-2].at[0] if order > 1 else ROOT
    )
    arcs = [([ROOT], [stream.start_token], [start_state], [0.0])]
    failure_arcs = [([ROOT], [0.0])]

    probability = np.array([1 / (summaries[0].distinct + 1)])
    history_counts = np.array([summaries[0].total])
    n_successors = np.array([summaries[0].distinct])
    for length, (ngrams, summary, order_totals) in enumerate(
        zip(stream.ngrams, summaries, totals), 1
    ):
        counts = order_totals.measures[0]
        divisor = np.maximum(history_counts, 1)
        backoff = np.where(
            history_counts > 0, summary.discount * n_successors / divisor, 1
        )
        discounted = np.maximum(counts - summary.discount, 0) / divisor[ngrams.history]
        probability = discounted + backoff[ngrams.history] * probability[ngrams.suffix]

        seen = np.flatnonzero(
            counts > 0 if length > 1 else ngrams.word != stream.start_token
        )
        history_offset = state_offsets[length - 1]
        targets = (
            state_offsets[length] + seen
            if length < order
            else history_offset + ngrams.suffix[seen]
        )
        weights = np.log10(probability[seen])
        arcs.append(
            (history_offset + ngrams.history[seen], ngrams.word[seen], targets, weights)
        )
        if length > 1:
            backoff_states = (
                state_offsets[length - 2] + stream.ngrams[length - 2].suffix
            )
            failure_arcs.append((backoff_states, np.log10(backoff)))
        if length < order:
            history_counts, n_successors = order_totals.measures[1:3]
    return BackoffAutomaton(
        tuple(map(np.concatenate, zip(*arcs))),
        tuple(map(np.concatenate, zip(*failure_arcs))),
        n_labels=vocab_size,
        memory=order - 1,
    )


def _score_block(
    summaries: list[_NgramSummary], train_tokens: int, block: Block, *totals: KeyTotals
) -> pa.Table:
    stream = _TokenStream(block, len(summaries))
    unigram_counts = totals[0].measures[-1]
    unigram_log_probs = np.log10(
        (unigram_counts + 1) / (train_tokens + summaries[0].distinct + 1)
    )
    token_log_probs = _build_automaton(stream, summaries, totals).traverse(
        stream.tokens
    )
    return pa.table(
        {
            "doc_id": block.documents["doc_id"],
            "held_out": block.documents["held_out"],
            "n_tokens": block.counts + 1,
            "n_known": stream.per_text((unigram_counts > 0)[stream.tokens]),
            "train_tokens": np.full(len(block.counts), train_tokens),
            "base_score": stream.per_text(unigram_log_probs[stream.tokens]),
            "score": stream.per_text(token_log_probs),
        }
    )
