"""Test the classifier on synthetic users whose label is a noisy function of two features."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace
from statistics import mean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ebbwatch import Boosting
from ebbwatch.model import explain, training
from ebbwatch.model.classifier import ChurnModel
from ebbwatch.model.inputs import feature_names, input_schema
from ebbwatch.model.trees import StagedScores
from ebbwatch.operators.splits import assign_splits
from ebbwatch.sources import files, schemas
from ebbwatch.sources.scratch import materialize
from tests.support import collect_by_key, compute_pairwise_auc, get_physical_plan

FEATURES = ["signal", "flag", "noise", "constant"]
FAST_BOOSTING = Boosting(max_depth=3, max_rounds=12, patience=3)


@pytest.fixture(scope="module")
def users(spark):
    """Generate synthetic users for whom a null `signal` indicates high churn risk.

    The model can learn this only if training retains rows with null features.
    """

    def uniform(seed):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), 1000) / 1000

    signal = F.when(uniform(1) > 0.1, uniform(2))
    flag = uniform(3) < 0.5
    risk = F.coalesce(signal, F.lit(1.0)) + 0.3 * flag.cast("int") + 0.6 * uniform(4)
    noise = F.expr(
        "CASE id WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') ELSE hash(id) END"
    )
    users_df = spark.range(2500).select(
        F.format_string("u%d", "id").alias("user_id"),
        (risk > 1.25).cast("int").alias("churn_label"),
        signal.alias("signal"),
        flag.alias("flag"),
        noise.alias("noise"),
        F.lit(7).alias("constant"),
    )
    return materialize(assign_splits(users_df))


@pytest.fixture(scope="module")
def trained(users):
    return training.train(users, FEATURES, FAST_BOOSTING)


@pytest.fixture(scope="module")
def model(trained):
    return trained.stopped_model


@pytest.fixture(scope="module")
def saved(spark, model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "model")
    model.save(spark, path)
    return path


def scores(model, users):
    return collect_by_key(model.score(users), "user_id", "score")


def auc(model, users, split):
    scored_df = model.score(users.filter(F.col("split") == split))
    return compute_pairwise_auc(scored_df.select("churn_label", "score").collect())


def test_model_learns_from_signal_and_missing_values(model, users):
    assert auc(model, users, "test") > 0.9
    scored_df = model.score(users)
    assert scored_df.filter("signal IS NULL").agg(F.avg("score")).first()[0] > 0.7
    assert (
        scored_df.filter(
            "score BETWEEN 0 AND 1 AND prediction = int(score >= 0.5)"
        ).count()
        == 2500
    )


@pytest.mark.parametrize(
    "series, best",
    [
        ([0.5, 0.6, 0.7], 3),
        ([0.7, 0.7, 0.7], 1),
        ([0.7, 0.6, 0.8], 3),
        ([0.7, 0.6, 0.6, 0.9], 1),
        ([None, None, None], 1),
    ],
)
def test_best_round_with_patience_of_two(series, best):
    assert training.best_round(series, patience=2) == best


def test_learning_curve_matches_truncated_model_metrics(trained, users):
    curve = training.learning_curve(users, trained).collect()
    [best_row] = [row for row in curve if row.is_best]
    assert [row.round for row in curve] == list(
        range(1, min(best_row.round + 3, 12) + 1)
    )
    assert best_row == max(curve, key=lambda row: row.validation_auc)
    for row in (curve[0], curve[1], curve[-1]):
        truncated_model = trained.stopped_model.first_rounds(row.round)
        assert row.train_auc == pytest.approx(auc(truncated_model, users, "train"))
        assert row.validation_auc == pytest.approx(
            auc(truncated_model, users, "validation")
        )
        validation_rows = truncated_model.score(
            users.filter("split = 'validation'")
        ).collect()
        precisions = [
            mean(
                other.churn_label
                for other in validation_rows
                if other.score >= user.score
            )
            for user in validation_rows
            if user.churn_label
        ]
        assert row.validation_ap == pytest.approx(mean(precisions))


def test_model_is_independent_of_fit_sizes_partitioning_and_test_split(
    trained, users, monkeypatch
):
    monkeypatch.setattr(training, "fit_sizes", lambda params: [2, 5, 12])
    retrained = training.train(
        users.filter("split <> 'test'").repartition(5), FEATURES, FAST_BOOSTING
    )
    assert retrained.validation == trained.validation
    assert scores(retrained.model, users) == scores(trained.model, users)


def test_staged_scores_avoid_shuffle_and_per_row_json_parsing(model, users):
    plan = get_physical_plan(StagedScores(model, users).between(1, 3))
    assert "Exchange" not in plan and "from_json" not in plan


def test_fit_sizes_depend_only_on_boosting_params():
    assert training.fit_sizes(Boosting()) == [128, 320, 800]
    assert training.fit_sizes(Boosting(max_rounds=1, patience=1)) == [1]


def test_each_round_is_evaluated_once_until_early_stopping(users, monkeypatch):
    metric_values = [0.5, 0.6, 0.6, 0.7, 0.7, 0.6, *[0.9] * 24]
    evaluation_calls = []

    def fake_rate_rounds(staged, after, last):
        evaluation_calls.append((after, last, staged.model.rounds))
        return [
            training.RoundMetrics(0.5, value) for value in metric_values[after:last]
        ]

    monkeypatch.setattr(training, "rate_rounds", fake_rate_rounds)
    params = Boosting(
        max_depth=1, max_rounds=30, patience=2, stop_metric="average_precision"
    )
    assert training.train(users, FEATURES, params).model.rounds == 4
    assert evaluation_calls == [(0, 3, 5), (3, 4, 5), (4, 5, 5), (5, 6, 12)]


def test_downsampling_preserves_class_weights_and_full_validation_set(users):
    capped_params = replace(FAST_BOOSTING, max_fit_rows=600)
    train_df = users.filter("split = 'train'")
    sampled_df = training.TrainingSet(train_df, FEATURES, capped_params).rows
    class_totals = (
        sampled_df.groupBy("churn_label").agg(F.count("*"), F.sum("weight")).collect()
    )
    negative_count = train_df.filter("churn_label = 0").count()
    for _, sample_count, total_weight in class_totals:
        assert (sample_count, total_weight) == pytest.approx(
            (300, negative_count), rel=0.15
        )

    result = training.train(users, FEATURES, capped_params)
    assert result.validation[result.model.rounds - 1].auc == pytest.approx(
        auc(result.model, users, "validation")
    )
    assert auc(result.model, users, "test") > 0.9


def test_explicit_positive_weight_overrides_class_balancing(users):
    weighted_df = training.TrainingSet(
        users, FEATURES, replace(FAST_BOOSTING, positive_weight=4.1)
    ).rows
    assert set(weighted_df.select("churn_label", "weight").collect()) == {
        (0, 1.0),
        (1, 4.1),
    }


def test_refit_preserves_round_count_and_includes_validation_split(model, users):
    refitted_model = training.refit(users, model, FAST_BOOSTING)
    assert refitted_model.rounds == model.rounds
    assert scores(refitted_model, users) != scores(model, users)
    train_only_model = training.refit(
        users.filter("split <> 'validation'"), model, FAST_BOOSTING
    )
    assert scores(train_only_model, users) == scores(model, users)


def test_training_requires_both_classes(users):
    with pytest.raises(ValueError, match="both classes, but has 0 churned"):
        training.train(users.filter("churn_label = 0"), FEATURES, FAST_BOOSTING)


def test_empty_validation_split_yields_single_tree(users):
    assert (
        training.train(
            users.filter("split = 'train'"), FEATURES, FAST_BOOSTING
        ).model.rounds
        == 1
    )


def test_model_inputs_exclude_leaky_and_non_numeric_columns():
    columns = {
        **schemas.get_column_types(schemas.USER_FEATURES),
        "days_since_last_review": schemas.INT,
    }
    assert (
        feature_names(schemas.build_schema(**columns))
        == schemas.USER_FEATURES.names[3:]
    )
    with pytest.raises(ValueError, match="not numeric: user_id"):
        input_schema(schemas.USER_FEATURES, ["fans", "user_id"])
    with pytest.raises(ValueError, match="absent: height"):
        input_schema(schemas.USER_FEATURES, ["height"])


def test_feature_importance_matches_mllib(spark, model):
    rows = explain.feature_importance(spark, model).collect()
    gain = {row.feature: row.importance for row in rows if row.kind == "gain"}
    split_counts = {row.feature: row.importance for row in rows if row.kind == "splits"}
    assert max(gain, key=gain.get) == "signal" and "constant" not in gain
    for index, name in enumerate(FEATURES[:3]):
        assert gain[name] == pytest.approx(model.trees.featureImportances[index])
        assert split_counts[name] == model.trees.toDebugString.count(
            f"If (feature {index} "
        )


def test_contributions_reconstruct_each_score(model, users):
    attribution_df = explain.score_attribution(model, users)
    expected = scores(model, users)
    rows_by_user = defaultdict(list)
    for row in attribution_df.orderBy("impact_rank").collect():
        rows_by_user[row.user_id].append(row)
    assert rows_by_user.keys() == expected.keys()
    for user_id, rows in rows_by_user.items():
        log_odds = rows[0].base_log_odds + sum(row.contribution for row in rows)
        assert (
            1 / (1 + math.exp(-log_odds))
            == pytest.approx(expected[user_id])
            == rows[0].score
        )
        magnitudes = [abs(row.contribution) for row in rows]
        assert len(magnitudes) == len(FEATURES) and magnitudes == sorted(
            magnitudes, reverse=True
        )

    summary = {
        row.feature: row
        for row in explain.attribution_summary(attribution_df).collect()
    }
    assert sorted(summary, key=lambda name: -summary[name].mean_impact) == FEATURES
    assert summary["constant"].mean_impact == 0
    assert summary["signal"].value_correlation > 0.8


def test_attribution_explodes_per_feature_not_per_tree(model, users):
    plan = get_physical_plan(explain.score_attribution(model, users))
    assert plan.count("Generate") == 1 and "Join" not in plan


def test_saved_model_loads_as_standard_pipeline_model(model, saved, users):
    row = PipelineModel.load(saved).transform(users).first()
    assert row.probability[1] == scores(model, users)[row.user_id]


def test_load_requires_fully_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no completely saved"):
        ChurnModel.load(spark, str(tmp_path))
