"""Tests that approximate queries match exact results within their error bounds."""

from __future__ import annotations

import pytest

from ebbwatch.functions.bins import QUARTILES
from ebbwatch.queries import baseline, baseline_sql, users
from ebbwatch.queries.shared_sql import TYPED_REVIEWS, USER_LABELS
from tests.support import connect_duckdb, get_sample_export_dir


@pytest.fixture(params=["sample", "odd_parquet", "empty_parquet"])
def data_dir(request):
    is_sample = request.param == "sample"
    return (
        get_sample_export_dir("sf0.1")
        if is_sample
        else request.getfixturevalue(request.param)
    )


def exact(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_approx_quartiles(estimates, values):
    if not values:
        assert list(estimates) == [None] * 3
        return
    assert min(values) <= estimates[0] <= estimates[1] <= estimates[2] <= max(values)
    for quantile, estimate in zip(QUARTILES, estimates):
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.01) * len(values) - 1
        )


def test_approx_retention_by_length_quartile_within_tolerance(spark, data_dir):
    length_label_pairs = exact(
        data_dir,
        f"""SELECT avg(length(text)), max(churn_label)
        FROM reviews JOIN {USER_LABELS} USING (user_id) WHERE text IS NOT NULL GROUP BY user_id""",
    )
    rows = users.approx_retention_by_length_quartile(spark, data_dir).collect()
    *bin_edges, last_edge = [row.upper_edge for row in rows]
    assert last_edge is None
    assert_approx_quartiles(bin_edges, [length for length, _ in length_label_pairs])
    binned_labels = [
        (sum(length > edge for edge in bin_edges), label)
        for length, label in length_label_pairs
    ]
    for bin_index, row in enumerate(rows):
        labels = [
            label for assigned_bin, label in binned_labels if assigned_bin == bin_index
        ]
        assert (row.users, row.retained) == (len(labels), labels.count(0))


def test_approx_ranking_metrics_within_tolerance(spark, data_dir):
    [(positives, negatives, auc)] = exact(data_dir, baseline_sql.ROC_AUC)
    [(*_, avg_precision)] = exact(data_dir, baseline_sql.AVERAGE_PRECISION)
    [estimate] = baseline.approx_ranking_metrics(spark, data_dir).collect()
    assert (estimate.positives, estimate.negatives) == (positives, negatives)
    assert estimate.auc == pytest.approx(auc, abs=0.005)
    assert estimate.average_precision == pytest.approx(avg_precision, abs=0.01)
