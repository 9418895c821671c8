"""Fit the `toxicity` model's token scores and Gumbel distribution to labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import broadcast_if_small, resolve_labels
from ebbwatch.llm.toxicity import (
    GumbelDistribution,
    Lexicon,
    TermScorer,
    Tokens,
    ToxicityModel,
)
from ebbwatch.llm.words import (
    TextBytes,
    distinct_pairs,
    list_array,
    parent_indices,
    pieces,
    mix64,
    shingles,
)
from ebbwatch.sources.scratch import Materializer, short_lived_tables

# Labelled texts are near-duplicates if they match in any MinHash LSH band.
_BANDS, _HASHES_PER_BAND = 4, 3
# Minimum penalty for a neutral token, so that segments cannot extend indefinitely.
_MIN_COST = 0.01
# Fraction of labels assumed to be wrong during calibration.
_LABEL_NOISE = 0.001


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. See `TermScorer` for the first three.

    Attributes:
        max_terms: Maximum size of the lexicon, which every task holds in memory. If more terms
            qualify, those with the weakest evidence are treated as neutral.
    """

    prior: float = 1.0
    min_log_odds: float = 1.5
    min_evidence: float = 6.0
    max_terms: int = 200_000


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on documents that have a `toxic` value of 0 or 1 in `labels`.

    Terms are counted once per text, and exact and near-duplicates are removed within each label;
    otherwise every rare word in a heavily duplicated toxic text would look toxic. Null ids and
    labels are ignored, and multiple labels for an id are resolved by majority vote. Unless both
    classes are present, no term is toxic and every text scores 0.
    """
    with short_lived_tables(docs.sparkSession) as store:
        resolved_labels = broadcast_if_small(store(resolve_labels(labels, "toxic")))
        texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        examples = _deduplicate_examples(texts.join(resolved_labels, "doc_id"), store)
        partial_counts = examples.mapInArrow(
            _count_terms, "term long, toxic long, clean long"
        )
        counts = partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        lexicon = _build_lexicon(store(counts), settings)
        return ToxicityModel(
            lexicon,
            fit_gumbel_distribution(_bin_best_segment_scores(examples, lexicon)),
        )


def fit_gumbel_distribution(bins: np.ndarray) -> GumbelDistribution:
    """Grid-search for the Gumbel distribution whose CDF best predicts the labels.

    Args:
        bins: Rows of (best segment score, token count, label, number of texts). With little data,
            the prior keeps lambda near its theoretical value of 1.
    """
    score, n_tokens, label, n_texts = bins.reshape(-1, 4).T
    log_ks = np.linspace(-12, 24, 145)

    def fit_log_k(rate: float) -> tuple[float, float, float]:
        cdf = GumbelDistribution(log_ks[:, None], rate).stays_below(score, n_tokens)
        likelihood = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * np.where(
            label, cdf, 1 - cdf
        )
        log_posterior = (
            np.log(likelihood) @ n_texts - np.log(rate) ** 2 - (log_ks + 2) ** 2 / 18
        )
        return log_posterior.max(), log_ks[log_posterior.argmax()], rate

    _, log_k, rate = max(map(fit_log_k, np.geomspace(1 / 8, 8, 49)))
    return GumbelDistribution(float(log_k), float(rate))


def _deduplicate_examples(labelled: DataFrame, store: Materializer) -> DataFrame:
    """Return the `text` and `label` of rows that rank first in all their per-label LSH buckets."""
    bands = F.arrow_udf(_band_hashes, "array<long>")("text")
    rows = store(
        labelled.withColumns({"bands": bands, "row": F.monotonically_increasing_id()})
    )
    first_rows = store(
        rows.select(
            "doc_id", "row", "label", F.posexplode("bands").alias("band", "hash")
        )
        .groupBy("band", "hash", "label")
        .agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
        .groupBy("row")
        .count()
        .filter(F.col("count") == _BANDS)
    )
    return rows.join(broadcast_if_small(first_rows), "row", "left_semi").select(
        "text", "label"
    )


def _band_hashes(texts: pa.Array) -> pa.Array:
    bands = np.zeros((len(texts), _BANDS), np.uint64)
    for chunk in pieces(texts):
        text = TextBytes(texts[chunk])
        words = text.runs()
        hashes, counts = shingles(
            text.hashes(words.starts, words.ends), words.counts, 2
        )
        text_idx = parent_indices(counts)
        for hash_idx in range(_BANDS * _HASHES_PER_BAND):
            hashes = mix64(hashes)
            min_hashes = np.full(len(counts), 2**64 - 1, np.uint64)
            np.minimum.at(min_hashes, text_idx, hashes)
            bands[chunk, hash_idx % _BANDS] += min_hashes
    return list_array(bands.view(np.int64).ravel(), np.full(len(texts), _BANDS))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            tokens = Tokens(batch["text"][chunk])
            terms, all_term_idx = np.unique(tokens.terms.ravel(), return_inverse=True)
            all_text_idx = np.tile(
                parent_indices(tokens.spans.counts), len(tokens.terms)
            )
            text_idx, term_idx = distinct_pairs(all_text_idx, all_term_idx)
            bin_idx = 2 * term_idx + batch["label"][chunk].to_numpy()[text_idx]
            clean, toxic = (
                np.bincount(bin_idx, minlength=2 * len(terms)).reshape(-1, 2).T
            )
            yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})


def _build_lexicon(counts: DataFrame, settings: ToxicitySettings) -> Lexicon:
    """Build a lexicon of terms that score above 0, or would with one clean text left out."""
    n_toxic, n_clean = (
        n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    scorer = TermScorer(
        share, settings.prior, settings.min_log_odds, settings.min_evidence
    )

    toxic = F.col("toxic")
    clean = F.greatest(F.col("clean") - 1, F.lit(0))
    rate = F.try_divide(toxic, toxic + clean)
    evidence = toxic * F.ln(rate / share) + F.zeroifnull(
        clean * F.ln((1 - rate) / (1 - share))
    )
    top_terms = (
        counts.filter((rate > share) & (evidence >= settings.min_evidence))
        .orderBy(F.desc(evidence), "term")
        .limit(settings.max_terms)
        .collect()
    )
    terms, toxic_counts, clean_counts = (
        np.array(sorted(top_terms), np.int64).reshape(-1, 3).T
    )
    is_toxic = scorer.scores(toxic_counts, clean_counts) > 0
    neutral = (
        n_toxic - toxic_counts[is_toxic].sum(),
        n_clean - clean_counts[is_toxic].sum(),
    )
    return Lexicon(
        terms,
        toxic_counts,
        clean_counts,
        scorer,
        min(scorer.log_odds(*neutral), -_MIN_COST),
    )


def _bin_best_segment_scores(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Build the histogram for `fit_gumbel_distribution` using leave-one-out scores.

    Scores are capped at 64 and rounded to 0.25, and log2 token counts are rounded to 0.5, which
    gives a few thousand bins.
    """

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                tokens = Tokens(batch["text"][chunk])
                labels = batch["label"][chunk]
                segments = lexicon.segments(tokens, labels.to_numpy())
                best = np.array(
                    [max((s.score for s in segs), default=0.0) for segs in segments]
                )
                log2_len = np.round(2 * np.log2(np.maximum(tokens.spans.counts, 1))) / 2
                score = np.round(4 * best.clip(max=64)) / 4
                yield pa.record_batch(
                    {"score": score, "n_tokens": 2**log2_len, "label": labels}
                )

    rows = examples.mapInArrow(assign_bins, "score double, n_tokens double, label int")
    bins = rows.filter(F.col("score") > 0).groupBy(rows.columns).count().collect()
    return np.array(sorted(bins), float)
