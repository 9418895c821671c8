"""Class-weighted gradient boosting with early stopping on a validation ranking metric.

MLlib trains the trees across the cluster. Its built-in early stopping monitors the loss with no
patience, and it does not support warm starts, so training runs a few fits of increasing size.
Large tables use packed boosting instead, where each fit resumes from the previous one, or a single
full-size fit if the settings do not support packing. Earlier trees never depend on later ones, so
each round is evaluated only once, and the metric history ends at the round where evaluating after
every tree would have stopped.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.model.classifier import ChurnModel
from ebbwatch.model.inputs import (
    FEATURE_VECTOR_COLUMN,
    input_schema,
    input_struct,
    vector_stages,
)
from ebbwatch.model.packed_boosting import PackedBooster, supports_packed_boosting
from ebbwatch.model.round_metrics import metrics_by_round
from ebbwatch.model.trees import StagedScores
from ebbwatch.operators.classification import label_counts
from ebbwatch.operators.splits import TRAIN, VALIDATION
from ebbwatch.settings import DEFAULT_BOOSTING, Boosting
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import TRAINING_HISTORY
from ebbwatch.sources.scratch import ensure_checkpoint_dir, materialize

logger = logging.getLogger(__name__)

# Growth factor of the tree count between fits, chosen so that all earlier fits combined cost less
# than the last one.
_GROWTH = 2.5
# Larger training sets keep improving for more rounds and make retraining each tree more expensive.
# At or above this size, skip the smaller fits so that at most `max_rounds` trees are trained.
ONE_FIT_USERS = 500_000
# Packed boosting has a higher startup cost per job than MLlib, but a much lower cost per row.
PACKED_USERS = 500_000
# Evaluating a block of rounds reapplies all earlier trees, so larger blocks are cheaper overall.
_ROUNDS_AT_ONCE = 160


class RoundMetrics(NamedTuple):
    """Exact, unweighted ranking metrics for one round; None where a class is missing."""

    auc: float | None = None
    average_precision: float | None = None


@dataclass(frozen=True)
class TrainingResult:
    """The result of training with early stopping.

    Attributes:
        model: The model truncated to the best round.
        grown: The full model, with every trained tree.
        validation: Validation metrics for each round, up to the stopping round.
    """

    model: ChurnModel
    grown: ChurnModel
    validation: list[RoundMetrics]

    @property
    def stopped_model(self) -> ChurnModel:
        """The model truncated to the round at which training stopped."""
        return self.grown.first_rounds(len(self.validation))


def train(
    users: DataFrame, features: Sequence[str], params: Boosting = DEFAULT_BOOSTING
) -> TrainingResult:
    """Fit on the `train` split and select the number of trees on the full `validation` split.

    `users` must contain `user_id`, `churn_label`, `split` and the features. It is scanned several
    times, so pass a materialized DataFrame.
    """
    training_set = TrainingSet(_filter_splits(users, TRAIN), features, params)
    validation_df = _filter_splits(users, VALIDATION)
    if training_set.packed:
        # Materialize the validation split: it is relatively small and each block rescans it.
        required_cols = {"churn_label", *features}
        validation_df = materialize(
            validation_df.drop(*set(users.columns) - required_cols)
        )
    sizes = iter(_select_fit_sizes(training_set))
    staged = None
    history: list[RoundMetrics] = []
    best = 1
    while (evaluated := len(history)) < (
        stop := min(best + params.patience, params.max_rounds)
    ):
        if training_set.packed:
            staged = StagedScores(
                training_set.packed.grow(_block_end(evaluated, best, params)),
                validation_df,
            )
        elif staged is None or evaluated == staged.model.rounds:
            staged = StagedScores(training_set.fit(next(sizes)), validation_df)
        last = (
            staged.model.rounds
            if training_set.packed
            else min(stop, staged.model.rounds)
        )
        history += rate_rounds(staged, evaluated, last)
        best = best_round(
            [getattr(m, params.stop_metric) for m in history], params.patience
        )
    logger.info(
        "kept %d of %d trees, with validation %s", best, stop, history[best - 1]
    )
    full_model = (
        training_set.fit(staged.model.rounds) if training_set.packed else staged.model
    )
    return TrainingResult(full_model.first_rounds(best), full_model, history[:stop])


def refit(
    users: DataFrame, model: ChurnModel, params: Boosting = DEFAULT_BOOSTING
) -> ChurnModel:
    """Retrain on `train` and `validation` combined, with the features and tree count of `model`."""
    return refit_rounds(users, model.features, model.rounds, params)


def refit_rounds(
    users: DataFrame, features: Sequence[str], rounds: int, params: Boosting
) -> ChurnModel:
    """Fit exactly `rounds` trees on the combined `train` and `validation` splits."""
    return TrainingSet(_filter_splits(users, TRAIN, VALIDATION), features, params).fit(
        rounds
    )


def learning_curve(
    users: DataFrame, result: TrainingResult, rate_train: bool = True
) -> DataFrame:
    """Return train and validation metrics for each round, up to the stopping round.

    Validation metrics are already computed. Evaluating the much larger train split takes one pass
    per block of rounds, so its columns are left null when `rate_train` is False.
    """
    rounds = len(result.validation)
    block_size = _ROUNDS_AT_ONCE
    train_metrics = [RoundMetrics()] * rounds
    if rate_train:
        staged = StagedScores(result.stopped_model, _filter_splits(users, TRAIN))
        for start in range(0, rounds, block_size):
            train_metrics[start : start + block_size] = rate_rounds(
                staged, start, min(start + block_size, rounds)
            )
    best = result.model.rounds
    rows = (
        (
            round_num,
            trn.average_precision,
            val.average_precision,
            trn.auc,
            val.auc,
            round_num == best,
        )
        for round_num, (trn, val) in enumerate(zip(train_metrics, result.validation), 1)
    )
    return create_literal_df(users.sparkSession, rows, TRAINING_HISTORY)


def rate_rounds(staged: StagedScores, after: int, last: int) -> list[RoundMetrics]:
    """Compute the metrics for rounds `after + 1` through `last`."""
    metrics_df = metrics_by_round(staged.between(after, last))
    by_round = {
        row.round: RoundMetrics(row.auc, row.average_precision)
        for row in metrics_df.collect()
    }
    return [
        by_round.get(round_num, RoundMetrics())
        for round_num in range(after + 1, last + 1)
    ]


def best_round(metric_values: Sequence[float | None], patience: int) -> int:
    """Return the best round (1-based), stopping after `patience` rounds without improvement."""
    best_idx = 0
    for idx, value in enumerate(metric_values):
        if idx - best_idx > patience:
            break
        if value is not None and value > metric_values[best_idx]:
            best_idx = idx
    return best_idx + 1


def fit_sizes(params: Boosting) -> list[int]:
    """Return the tree count of each fit (128, 320 and 800 by default). This affects only cost."""
    sizes = [params.max_rounds]
    while (smaller := math.ceil(sizes[0] / _GROWTH)) > 2 * params.patience:
        sizes.insert(0, smaller)
    return sizes


def should_fit_once(num_train_users: int, params: Boosting) -> bool:
    """Return whether to run a single fit of `max_rounds` trees instead of all `fit_sizes`."""
    return min(num_train_users, params.max_fit_rows) >= ONE_FIT_USERS


def num_training_partitions(rows: int) -> int:
    """Return the number of partitions for the training data.

    MLlib samples rows by position, so reproducibility requires partitioning that depends only on
    the data, not on the cluster. Each tree level runs as a job, so small tables get few partitions.
    Partition size is capped at roughly one million rows.
    """
    return max(2, math.isqrt(rows // 2_000), rows // 1_000_000)


class TrainingSet:
    """Training `rows`, sampled, weighted, partitioned and materialized once for reuse across fits.

    Above `max_fit_rows`, users are downsampled by a hash of their ID, stratified by label. The
    minority class gets up to half of the rows, and the weights correct for the sampling rate.
    """

    def __init__(
        self, users: DataFrame, features: Sequence[str], params: Boosting
    ) -> None:
        self.inputs = input_schema(users.schema, features)
        self.params = params
        positives, negatives = users.agg(*label_counts()).first()
        if positives == 0 or negatives == 0:
            class_summary = f"{positives} churned and {negatives} active users"
            raise ValueError(f"training needs both classes, but has {class_summary}")

        def get_fraction(class_count: int, other_count: int) -> float:
            return min(
                1.0,
                max(params.max_fit_rows / 2, params.max_fit_rows - other_count)
                / class_count,
            )

        churned = F.col("churn_label") == 1
        fraction = F.when(churned, get_fraction(positives, negatives)).otherwise(
            get_fraction(negatives, positives)
        )
        sample_hash = (
            F.pmod(F.xxhash64(F.lit(f"fit {params.seed}"), "user_id"), 2**53) / 2**53
        )
        weight = F.when(
            churned, params.positive_weight or negatives / positives
        ).otherwise(1.0)

        ensure_checkpoint_dir(users.sparkSession)
        self.count = min(positives + negatives, params.max_fit_rows)
        sampled_df = users.filter(sample_hash < fraction)
        label_and_weight = ("churn_label", (weight / fraction).alias("weight"))
        self.packed: PackedBooster | None = None
        if self.count >= PACKED_USERS and supports_packed_boosting(
            len(features), params
        ):
            key = F.xxhash64(F.lit(f"trees {params.seed}"), "user_id").alias("key")
            inputs = input_struct(users.schema, features)
            self.rows = materialize(sampled_df.select(key, inputs, *label_and_weight))
            self.packed = PackedBooster(self.rows, self.count, self.inputs, params)
        else:
            partitioned_df = sampled_df.repartition(
                num_training_partitions(self.count), "user_id"
            )
            sorted_df = partitioned_df.sortWithinPartitions("user_id")
            vectors_df = PipelineModel(vector_stages(features)).transform(sorted_df)
            self.rows = vectors_df.select(
                FEATURE_VECTOR_COLUMN, *label_and_weight
            ).checkpoint()

    def fit(self, rounds: int) -> ChurnModel:
        """Fit a model with exactly `rounds` trees."""
        logger.info("growing %d trees", rounds)
        if self.packed is not None:
            return self.packed.fit(rounds)
        booster = GBTClassifier(
            featuresCol=FEATURE_VECTOR_COLUMN,
            labelCol="churn_label",
            weightCol="weight",
            lossType="logistic",
            maxIter=rounds,
            maxDepth=self.params.max_depth,
            stepSize=self.params.learning_rate,
            subsamplingRate=self.params.row_sample,
            featureSubsetStrategy=str(float(self.params.feature_sample)),
            maxBins=self.params.max_bins,
            minInstancesPerNode=self.params.min_leaf_rows,
            seed=self.params.seed,
        )
        return ChurnModel(self.inputs, booster.fit(self.rows))


def _block_end(evaluated: int, best: int, params: Boosting) -> int:
    """Return the next block's end, capped at the stopping round once half the patience is used."""
    end = min(evaluated + _ROUNDS_AT_ONCE, params.max_rounds)
    return (
        min(end, best + params.patience)
        if evaluated - best >= params.patience / 2
        else end
    )


def _select_fit_sizes(training_set: TrainingSet) -> list[int]:
    params = training_set.params
    return (
        [params.max_rounds]
        if should_fit_once(training_set.count, params)
        else fit_sizes(params)
    )


def _filter_splits(users: DataFrame, *splits: str) -> DataFrame:
    return users.filter(F.col("split").isin(*splits))
