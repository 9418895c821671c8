"""Test large-dataset training paths using small synthetic data and lowered size thresholds."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from ebbwatch import Boosting
from ebbwatch.model import training
from ebbwatch.plans.training import _fit
from tests.support import collect_by_key

FAST_BOOSTING = Boosting(max_depth=2, max_rounds=5, patience=2)


@pytest.fixture(scope="module")
def users(spark):
    level = F.pmod(F.hash("id"), 10)
    return spark.range(600, numPartitions=2).select(
        F.format_string("u%d", "id").alias("user_id"),
        (level > 6).cast("int").alias("churn_label"),
        F.when(F.col("id") % 5 == 0, "validation").otherwise("train").alias("split"),
        level.alias("level"),
    )


def scores(model, users):
    return collect_by_key(model.score(users), "user_id", "score")


def test_large_dataset_fits_once_and_matches_stepwise_training(users, monkeypatch):
    original_fit = training.TrainingSet.fit
    fitted_rounds = []

    def fit_spy(training_set, rounds):
        fitted_rounds.append(rounds)
        return original_fit(training_set, rounds)

    monkeypatch.setattr(training, "fit_sizes", lambda params: [2, 5])
    stepwise_result = training.train(users, ["level"], FAST_BOOSTING)
    monkeypatch.setattr(training.TrainingSet, "fit", fit_spy)
    monkeypatch.setattr(training, "ONE_FIT_USERS", 480)
    single_fit_result = training.train(users, ["level"], FAST_BOOSTING)
    assert fitted_rounds == [5]
    assert single_fit_result.validation == stepwise_result.validation
    assert scores(single_fit_result.model, users) == scores(
        stepwise_result.model, users
    )


def test_large_refit_runs_concurrently_and_matches_sequential_refit(users, monkeypatch):
    original_fit = training.TrainingSet.fit
    start_barrier = Barrier(2, timeout=120)

    def fit_after_barrier(training_set, rounds):
        start_barrier.wait()
        return original_fit(training_set, rounds)

    _, sequential_model = _fit(users, ["level"], FAST_BOOSTING, refit=True)
    monkeypatch.setattr(training.TrainingSet, "fit", fit_after_barrier)
    monkeypatch.setattr(training, "ONE_FIT_USERS", 480)
    _, concurrent_model = _fit(users, ["level"], FAST_BOOSTING, refit=True)
    assert concurrent_model.rounds == sequential_model.rounds < FAST_BOOSTING.max_rounds
    assert scores(concurrent_model, users) == scores(sequential_model, users)


def test_learning_curve_evaluates_rounds_in_large_batches(users, monkeypatch):
    model = training.TrainingSet(users, ["level"], FAST_BOOSTING).fit(1)
    round_ranges = []

    def fake_rate_rounds(staged, after, last):
        round_ranges.append((after, last))
        return [
            training.RoundMetrics(round_no / 1000)
            for round_no in range(after + 1, last + 1)
        ]

    monkeypatch.setattr(training, "rate_rounds", fake_rate_rounds)
    monkeypatch.setattr(training.TrainingResult, "stopped_model", model)
    result = training.TrainingResult(model, model, [training.RoundMetrics()] * 350)
    history = collect_by_key(
        training.learning_curve(users, result), "round", "train_auc"
    )
    assert round_ranges == [(0, 160), (160, 320), (320, 350)]
    assert history == {round_no: round_no / 1000 for round_no in range(1, 351)}
