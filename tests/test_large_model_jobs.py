"""Test model jobs with large-dataset (packed-row) boosting forced on a small synthetic export."""

from __future__ import annotations

from statistics import mean

import pytest

from ebbwatch import Boosting, Export
from ebbwatch.model import explain, forecast, training
from ebbwatch.operators import geography, user_reports, users
from ebbwatch.plans import features, study
from ebbwatch.plans import training as jobs
from ebbwatch.sources.scratch import materialize
from tests.support import collect_by_key, compute_pairwise_auc

FAST_BOOSTING = Boosting(max_depth=2, max_rounds=3, patience=2, min_leaf_rows=3)


@pytest.fixture(scope="module")
def export(spark, odd_parquet):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "PACKED_USERS", 1)
        patch.delattr(training, "GBTClassifier")
        yield Export(spark, odd_parquet)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("large"))


@pytest.fixture(scope="module")
def trained(spark, export, folder):
    features.run_features(spark, export, folder)
    return jobs.run_training(spark, folder, folder, params=FAST_BOOSTING)


@pytest.fixture(scope="module")
def table(export):
    return materialize(users.user_features(export.reviews(), export.accounts()))


def test_holdout_report_matches_stored_scores(trained):
    holdout_rows = (
        trained.scores.filter("split = 'test'").select("churn_label", "score").collect()
    )
    reports = trained.holdout_report.collect()
    assert len(reports) == 2
    for report in reports:
        flagged_labels = [
            label
            for label, score in holdout_rows
            if score >= report.threshold_pct / 100
        ]
        assert (report.tp, report.fp) == (
            flagged_labels.count(1),
            flagged_labels.count(0),
        )
        assert report.auc == pytest.approx(compute_pairwise_auc(holdout_rows))


def test_risk_by_state_reconciles_with_total_score(export, trained, table):
    states_df = geography.latest_state(export.reviews(), export.businesses())
    scores_with_state_df = trained.model.score(table).join(
        states_df.select("user_id", "state"), "user_id"
    )
    state_rows = user_reports.risk_by_state(scores_with_state_df).collect()
    total_score = sum(collect_by_key(trained.scores, "user_id", "score").values())
    assert sum(row.mean_score * row.total_users for row in state_rows) == pytest.approx(
        total_score
    )


def test_attribution_is_consistent_with_scores_and_mean_impacts(trained, table):
    attribution_df = materialize(explain.score_attribution(trained.model, table))
    rows = attribution_df.collect()
    expected = collect_by_key(trained.scores, "user_id", "score")
    assert {row.user_id: row.score for row in rows} == pytest.approx(expected)
    impacts = collect_by_key(
        explain.attribution_summary(attribution_df), "feature", "mean_impact"
    )
    for name in trained.model.features:
        abs_contributions = [
            abs(row.contribution) for row in rows if row.feature == name
        ]
        assert impacts[name] == pytest.approx(mean(abs_contributions))


def test_study_auc_matches_training_job(spark, export, trained, tmp_path):
    output_dirs = str(tmp_path), str(tmp_path / "models")
    manifest_df = study.run_study(
        spark, export, *output_dirs, params=FAST_BOOSTING, last_stage=3
    )
    assert (
        collect_by_key(manifest_df, "output", "test_auc")["model"]
        == trained.holdout_report.first().auc
    )


def test_compact_model_scores_every_user(spark, export, table, tmp_path):
    features.run_compact_features(spark, export, str(tmp_path))
    outputs = jobs.run_compact_training(
        spark, str(tmp_path), str(tmp_path), params=FAST_BOOSTING
    )
    scores = collect_by_key(outputs.scores, "user_id", "score")
    assert scores.keys() == collect_by_key(table, "user_id", "churn_label").keys()
    assert 0 < min(scores.values()) < max(scores.values()) < 1


def test_forecast_is_independent_of_review_partitioning(export):
    baseline_scores, repartitioned_scores = (
        collect_by_key(
            forecast.run_backtest(reviews_df, export.accounts(), params=FAST_BOOSTING),
            "user_id",
            "score",
        )
        for reviews_df in (export.reviews(), export.reviews().repartition(3))
    )
    assert (
        baseline_scores == repartitioned_scores
        and len(set(baseline_scores.values())) > 1
    )
