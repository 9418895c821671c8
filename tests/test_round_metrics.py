"""Tests for batched evaluation of boosting rounds, using synthetic users with many tied scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch import Boosting
from ebbwatch.model import round_metrics, training
from ebbwatch.model.tree_arrays import rounded_down
from ebbwatch.model.trees import StagedScores
from ebbwatch.operators.ranking import ranking_metrics


@pytest.fixture(scope="module")
def users(spark):
    level = F.when(F.col("id") % 3 > 0, F.pmod(F.hash("id"), 50) / 7)
    is_churned = F.coalesce(level, F.lit(3.0)) + F.pmod(F.xxhash64("id"), 6) > 6
    return spark.range(900, numPartitions=3).select(
        F.format_string("u%d", "id").alias("user_id"),
        is_churned.cast("int").alias("churn_label"),
        level.alias("level"),
    )


@pytest.fixture(scope="module")
def model(users):
    return training.TrainingSet(users, ["level"], Boosting(max_depth=3)).fit(3)


def test_scores_are_packed_into_one_row_per_task_round_and_label(model, users):
    num_tasks, num_rounds, num_labels = 3, 2, 2
    assert (
        StagedScores(model, users).between(1, 3).count()
        == num_tasks * num_rounds * num_labels
    )


def test_metrics_are_exact_regardless_of_slice_count(model, users, monkeypatch):
    baseline_metrics = training.rate_rounds(StagedScores(model, users), 1, 3)
    expected = ranking_metrics(model.score(users)).first()
    assert baseline_metrics[-1] == pytest.approx(
        (expected.auc, expected.average_precision), abs=1e-15
    )

    monkeypatch.setattr(round_metrics, "_USERS_PER_SLICE", 100)
    sliced_scores = StagedScores(model, users.repartition(5))
    assert sliced_scores.between(1, 3).select("slice").distinct().count() > 3
    assert training.rate_rounds(sliced_scores, 1, 3) == baseline_metrics


@pytest.mark.parametrize("label, rating", [(0, (None, None)), (1, (None, 1.0))])
def test_undefined_metrics_are_none_for_single_class_data(model, users, label, rating):
    staged = StagedScores(model, users.filter(F.col("churn_label") == label))
    assert training.rate_rounds(staged, 0, 1) == [rating]


def test_rounded_threshold_separates_adjacent_float32_values():
    lower = np.linspace(-3, 3, 101, dtype=np.float32)
    upper = np.nextafter(lower, np.float32("inf"))
    assert np.array_equal(rounded_down((lower.astype(float) + upper) / 2), lower)
