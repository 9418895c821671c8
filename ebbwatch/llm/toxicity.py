"""Detect toxic passages with maximum-scoring segment search.

Each token is scored by its log-odds of coming from a toxic rather than a clean text. One linear
scan finds all maximal segments, so a few toxic lines are not diluted by a long clean text.
By chance alone, a clean text of n tokens has about K * n * exp(-lambda * S) segments that score at
least S, and its maximum score follows a Gumbel distribution (Karlin and Altschul, 1990). This null
distribution gives each passage a p-value, and a text's score is the CDF at its best passage.

The model is fitted in `toxicity_training`.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ebbwatch.llm.segments import Segment, maximal_segments
from ebbwatch.llm.words import TextBytes, byte_set, parent_indices, pieces, mix64

_TOKEN_BYTES = byte_set(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_STEM_BYTES = 5
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)})


class Tokens:
    """The lowercased alphanumeric tokens in a batch of texts.

    Attributes:
        terms: Two hashes per token: one of the whole word and one of its stem (first few bytes).
            The stem covers word forms that are missing from the training data.
    """

    def __init__(self, texts: pa.Array) -> None:
        cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " ")
        self._text = TextBytes(pc.utf8_lower(cleaned))
        self.spans = self._text.runs(_TOKEN_BYTES)
        starts, ends = self.spans.starts, self.spans.ends
        stems = self._text.hashes(starts, np.minimum(ends, starts + _STEM_BYTES))
        self.terms = np.stack([self._text.hashes(starts, ends), mix64(stems)]).view(
            np.int64
        )

    def character_ranges(self, text_idx: int, segments: list[Segment]) -> np.ndarray:
        """Return the [start, end) character offsets of each segment in the given text."""
        start, end = self._text.offsets[text_idx : text_idx + 2]
        char_starts = start + np.flatnonzero(self._text.data[start:end] & 0xC0 != 0x80)
        first, last = (
            self.spans.offsets[text_idx] + np.array([seg[:2] for seg in segments]).T
        )
        byte_ranges = np.column_stack([self.spans.starts[first], self.spans.ends[last]])
        return np.searchsorted(char_starts, byte_ranges)


@dataclass(frozen=True)
class TermScorer:
    """Scores terms from their document frequencies in toxic and clean texts.

    Attributes:
        toxic_share: The fraction of all term counts that come from toxic texts.
        prior: The Dirichlet pseudo-count per term. It is split between the two classes in
            proportion to their shares, so an unseen term scores 0.
        min_log_odds: Terms with lower log-odds are treated as neutral.
        min_evidence: The minimum log-likelihood ratio of a term's counts at their observed rate
            versus `toxic_share`. Terms below it are also treated as neutral.
    """

    toxic_share: float
    prior: float
    min_log_odds: float
    min_evidence: float

    def log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return the log ratio of each term's posterior mean rates in toxic and clean texts."""
        share = self.toxic_share
        return np.log((toxic / share + self.prior) / (clean / (1 - share) + self.prior))

    def scores(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return each term's log-odds, or 0 for neutral terms."""
        n_texts = np.maximum(toxic + clean, 1)
        log_odds = self.log_odds(toxic, clean)
        evidence = sum(
            count * np.log(np.maximum(count, 1) / (n_texts * share))
            for count, share in (
                (toxic, self.toxic_share),
                (clean, 1 - self.toxic_share),
            )
        )
        return log_odds * (
            (log_odds >= self.min_log_odds) & (evidence >= self.min_evidence)
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted `terms` associated with toxicity, and their counts. Other terms score `ordinary`."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    evidence: TermScorer
    ordinary: float

    def segments(
        self, tokens: Tokens, labels: np.ndarray | None = None
    ) -> list[list[Segment]]:
        """Return the maximal segments of each text.

        For training texts, pass `labels` to exclude each text's own counts (leave-one-out scoring).
        """
        text_idx = parent_indices(tokens.spans.counts)
        term_idx = (
            pc.index_in(tokens.terms.ravel(), pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(term_idx >= 0)
        token_idx = matches % max(len(text_idx), 1)
        toxic = self.toxic[term_idx[matches]]
        clean = self.clean[term_idx[matches]]
        if labels is not None:
            token_labels = labels[text_idx[token_idx]]
            toxic = toxic - token_labels
            clean = clean - (1 - token_labels)
        scores = np.zeros(len(text_idx))
        np.maximum.at(scores, token_idx, self.evidence.scores(toxic, clean))

        hits = np.flatnonzero(scores)
        offsets = tokens.spans.offsets
        scored = list(
            zip((hits - offsets[text_idx[hits]]).tolist(), scores[hits].tolist())
        )
        bounds = np.searchsorted(hits, offsets).tolist()
        return [
            maximal_segments(scored[a:b], self.ordinary)
            for a, b in zip(bounds, bounds[1:])
        ]


@dataclass(frozen=True)
class GumbelDistribution:
    """Null distribution of a clean text's maximum segment score, with log K and lambda (`rate`)."""

    log_k: float | np.ndarray
    rate: float

    def stays_below(self, score: np.ndarray, n_tokens: np.ndarray | int) -> np.ndarray:
        """Return the probability that no segment in a clean text of `n_tokens` reaches `score`."""
        return np.exp(-n_tokens * np.exp(self.log_k - self.rate * score))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of token scores and the null distribution used to calibrate segment scores."""

    lexicon: Lexicon
    law: GumbelDistribution

    def scan(self, text: Column, significance: float = 0.5) -> Column:
        """Return a struct column with each text's `score`, from 0 to 1, and its toxic `passages`.

        Passages are all maximal segments whose `p_value` is at most `significance`, each with its
        `log_odds` and zero-based [`start`, `end`) character offsets. By default, a text has a
        passage if and only if it scores at least 0.5. Null texts, empty texts and texts with no
        toxic tokens score 0.
        """

        @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
        def findings(texts: pa.Array) -> pa.Array:
            parts = (
                self._findings(Tokens(texts[chunk]), significance)
                for chunk in pieces(texts)
            )
            return pa.concat_arrays([pa.array(part, _RESULT_TYPE) for part in parts])

        return findings(F.make_valid_utf8(text))

    def _findings(
        self, tokens: Tokens, significance: float
    ) -> list[tuple[float, list]]:
        results, lengths = [], tokens.spans.counts
        for text_idx, segments in enumerate(self.lexicon.segments(tokens)):
            if not segments:
                results.append((0.0, []))
                continue
            log_odds = np.array([segment.score for segment in segments])
            cdf = self.law.stays_below(log_odds, lengths[text_idx])
            passages = zip(
                *tokens.character_ranges(text_idx, segments).T, log_odds, 1 - cdf
            )
            results.append(
                (cdf.max(), [row for row in passages if row[-1] <= significance])
            )
        return results
