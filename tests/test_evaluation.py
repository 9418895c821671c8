"""Tests that metrics and curves match their definitions when scores span many partitions."""

from __future__ import annotations

import random
from statistics import mean

import pytest

from ebbwatch.model.evaluation import holdout_report
from ebbwatch.operators import classification, ranking
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import DOUBLE, INT, build_schema
from tests.support import assert_same_rows, compute_pairwise_auc

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_scores_df(spark, pairs):
    return create_literal_df(spark, pairs, build_schema(churn_label=INT, score=DOUBLE))


def generate_label_score_pairs(count, score_fn):
    rng = random.Random(count)
    risks = [rng.random() for _ in range(count)]
    return [(int(rng.random() < risk), score_fn(risk)) for risk in risks]


def count_positives_at_threshold(pairs, threshold):
    selected_labels = [label for label, score in pairs if score >= threshold]
    return sum(selected_labels), len(selected_labels) - sum(selected_labels)


def average_precision(pairs):
    counts = (
        count_positives_at_threshold(pairs, score) for label, score in pairs if label
    )
    return mean(tp / (tp + fp) for tp, fp in counts)


SAMPLES = {
    "distinct": generate_label_score_pairs(300, lambda risk: risk),
    "whole percentages": generate_label_score_pairs(
        400, lambda risk: round(risk * 100) / 100
    ),
    "one hot score": generate_label_score_pairs(
        500, lambda risk: 0.5 if 0.3 < risk < 0.7 else risk
    ),
    "crowded": generate_label_score_pairs(200, lambda risk: 0.5 + risk * 1e-9),
    "beyond 0 and 1": generate_label_score_pairs(100, lambda risk: 20 * risk - 10),
}


@pytest.fixture(params=SAMPLES)
def pairs(request):
    return SAMPLES[request.param]


def test_holdout_report_matches_known_values(spark):
    scores_df = create_scores_df(
        spark, [(1, 0.9), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.3), (0, 0.1)]
    )
    expected = (50, 3, 3, 2, 1, 1, 2, *[2 / 3] * 4, 7 / 9, 34 / 45)
    assert_same_rows(holdout_report(scores_df, [50]), [expected])


def test_ranking_metrics(spark, pairs):
    scores_df = create_scores_df(spark, pairs)
    auc = compute_pairwise_auc(pairs)
    avg_precision = average_precision(pairs)
    assert ranking.roc_auc(scores_df).first().auc == pytest.approx(auc)
    assert ranking.ranking_metrics(scores_df).first()[2:] == pytest.approx(
        (auc, avg_precision)
    )
    estimate = ranking.approx_ranking_metrics(scores_df).first()
    assert estimate.positives == sum(label for label, _ in pairs)
    assert estimate.auc == pytest.approx(auc, abs=0.005)
    assert estimate.average_precision == pytest.approx(avg_precision, abs=0.01)


def test_roc_curve_drops_exactly_the_redundant_points(spark, pairs):
    thresholds = sorted({score for _, score in pairs}, reverse=True)
    points = [
        (threshold, *count_positives_at_threshold(pairs, threshold))
        for threshold in thresholds
    ]
    corner_points = [
        point
        for prev_point, point, next_point in zip(points, points[1:], points[2:])
        if any(
            2 * point[axis] != prev_point[axis] + next_point[axis] for axis in (1, 2)
        )
    ]
    expected = enumerate([(None, 0, 0), points[0], *corner_points, points[-1]])
    curve_df = ranking.roc_curve(create_scores_df(spark, pairs)).drop("tpr", "fpr")
    assert_same_rows(curve_df, [(i, *point) for i, point in expected])


def test_threshold_sweep(spark, pairs):
    sweep_df = classification.threshold_sweep(create_scores_df(spark, pairs))
    expected = [
        (percent, *count_positives_at_threshold(pairs, percent / 100))
        for percent in range(101)
    ]
    assert_same_rows(sweep_df.select("threshold_pct", "tp", "fp"), expected)


def test_threshold_search_handles_non_monotonic_precision(spark):
    labels = [1, 0, 1, 1, 1, 0, 0]
    scores_df = create_scores_df(
        spark, [(label, 1 - i / 8) for i, label in enumerate(labels)]
    )
    assert ranking.threshold_for_precision(scores_df).collect() == [
        (0.5, 4, 1, 0.8, 1.0)
    ]
    assert ranking.threshold_for_precision(scores_df.filter("score < 1")).count() == 0


@pytest.mark.parametrize("label, precision", [(0, None), (1, 1.0)])
def test_auc_is_null_for_single_class(spark, label, precision):
    scores_df = create_scores_df(spark, [(label, 0.2), (label, 0.4), (1 - label, None)])
    assert ranking.roc_auc(scores_df).first().auc is None
    assert ranking.ranking_metrics(scores_df).first()[2:] == (None, precision)
    assert ranking.approx_ranking_metrics(scores_df).first()[2:] == (None, None)
    assert (
        ranking.precision_recall_curve(scores_df).filter("operating_point").count() == 0
    )
