"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, so the model is linear. Each partition
computes partial sums of the normal equations and Spark aggregates them; only the aggregate, whose
size depends solely on the settings, is collected and solved. The sums are kept per fold so that
every labelled row gets an out-of-fold score. The calibration is fitted to those scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import broadcast_if_small, resolve_labels
from ebbwatch.llm.text_statistics import TextStatistics, text_statistics
from ebbwatch.llm.words import list_array
from ebbwatch.sources.scratch import short_lived_tables

_N_STATISTICS = len(TextStatistics._fields)
# Prevents a statistic with near-zero variance in the training data from dominating all distances.
_MIN_STDDEV = 0.05
# Bin width for calibrating ridge scores, which are clipped to [-1, 2].
_SCORE_STEP = 0.005


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality classifier.

    Attributes:
        features: The number of random Fourier features.
        bandwidth: The Gaussian kernel bandwidth, in standard deviations of the statistics.
        ridge: The L2 regularization strength.
        folds: The number of cross-validation folds used for calibration.
        seed: The random seed for the features and the fold assignment.
    """

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.05
    folds: int = 4
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map that approximates a Gaussian kernel on standardized statistics."""

    means: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, settings: QualitySettings
    ) -> FourierFeatures:
        """Sample the frequencies from the kernel's spectral density, which is also Gaussian."""
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.normal(
            0, 1 / settings.bandwidth, (len(means), settings.features)
        )
        phases = rng.uniform(0, 2 * np.pi, settings.features)
        return cls(means, frequencies / stddevs[:, None], phases)

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per array of statistics, with a trailing 1 for the intercept."""
        points = statistics.flatten().to_numpy().reshape(-1, len(self.means))
        cosines = np.cos((points - self.means) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(points))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""

        @F.arrow_udf("double")
        def probability(statistics: pa.Array) -> pa.Array:
            ridge_scores = (self.features(statistics) * self.weights).sum(axis=1)
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities).round(9)
            )

        return probability(text_statistics(text))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows whose text scores at least `threshold`, without a shuffle.

        Duplicate rows and all input columns are preserved, regardless of column names.
        """
        return docs.filter(self.score(F.col("text")) >= threshold)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on every document that has a `quality` of 0 or 1 in `labels`.

    Null ids and null labels are ignored. Multiple labels for an id are resolved by majority vote,
    and documents are not deduplicated. With no labelled documents, every text scores 0.5.
    """
    fold = F.pmod(F.xxhash64(F.lit(settings.seed), "text"), settings.folds).alias(
        "fold"
    )
    with short_lived_tables(docs.sparkSession) as materialize_temp:
        resolved_labels = broadcast_if_small(
            materialize_temp(resolve_labels(labels, "quality"))
        )
        train_df = materialize_temp(
            docs.select("doc_id", "text")
            .join(resolved_labels, "doc_id")
            .select(text_statistics(F.col("text")).alias("statistics"), "label", fold)
        )
        features = FourierFeatures.draw(*_compute_means_and_stddevs(train_df), settings)
        fold_sums = _build_normal_equations(train_df, features, settings.folds)
        total = fold_sums.sum(axis=0)
        cv_weights = np.array(
            [_solve_ridge(total - fold_sum, settings.ridge) for fold_sum in fold_sums]
        )
        calibration = fit_isotonic_curve(
            _count_out_of_fold_scores(train_df, features, cv_weights)
        )
    return QualityModel(features, _solve_ridge(total, settings.ridge), *calibration)


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots and values of an isotonic fit to (score, row count, positive count) bins.

    Uses the pool adjacent violators algorithm, with one knot at the mean score of each pool. If
    there are no bins, the curve is a constant 0.5.
    """
    pools: list[np.ndarray] = []
    for score, n_rows, n_positives in sorted(bins):
        pool = np.array([score * n_rows, n_positives, n_rows], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, n_positives, n_rows = np.array(pools or [[0, 1, 2]]).T
    return score_sums / n_rows, n_positives / n_rows


def _compute_means_and_stddevs(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[index] for index in range(_N_STATISTICS)]
    moments_df = train_df.agg(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    )
    means, stddevs = np.nan_to_num(np.array(moments_df.first(), float))
    return means, np.maximum(stddevs, _MIN_STDDEV)


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures, n_folds: int
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, with features Z and labels y."""
    n_weights = len(features.phases) + 1
    shape = (n_folds, n_weights, n_weights + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(n_folds):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            terms = list_array(
                sums.ravel(), np.full(n_folds * n_weights, n_weights + 1)
            )
            yield pa.record_batch(
                {"equation": np.arange(n_folds * n_weights), "terms": terms}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_weights + 1)
        for batch in batches:
            total += (
                batch["terms"]
                .flatten()
                .to_numpy()
                .reshape(-1, n_weights + 1)
                .sum(axis=0)
            )
        yield pa.record_batch({"equation": batch["equation"][:1], "terms": [total]})

    schema = "equation long, terms array<double>"
    partials_df = train_df.mapInArrow(compute_partial_sums, schema)
    equations = np.zeros((n_folds * n_weights, n_weights + 1))
    for equation, terms in (
        partials_df.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        equations[equation] = terms
    return equations.reshape(shape)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _count_out_of_fold_scores(
    train_df: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> list[tuple[float, int, int]]:
    """Count the rows and positive labels in each bin of out-of-fold ridge scores."""

    @F.arrow_udf("double")
    def binned_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (features(statistics) * cv_weights[fold.to_numpy()]).sum(axis=1)
        return pa.array(np.round(scores.clip(-1, 2) / _SCORE_STEP) * _SCORE_STEP)

    scored_df = train_df.select(
        binned_score("statistics", "fold").alias("score"), "label"
    )
    return scored_df.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
