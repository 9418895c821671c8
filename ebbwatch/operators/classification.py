"""Classification metrics at fixed thresholds for any DataFrame with `churn_label` and `score`.

Churn is predicted when the score is at least the threshold. Thresholds are integer percentages so
that they can be used as exact keys in the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import zero_if_missing, safe_divide, total
from ebbwatch.operators.shapes import union_by_name, aggregate_to_rows
from ebbwatch.settings import DEFAULT_THRESHOLD_PCT, LOWERED_THRESHOLD_PCT

REPORTED_THRESHOLDS = (DEFAULT_THRESHOLD_PCT, LOWERED_THRESHOLD_PCT)

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def label_counts() -> list[Column]:
    """Return aggregates that count churned (`positives`) and retained (`negatives`) users."""
    label = F.col("churn_label")
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def confusion_counts(
    scores: DataFrame, thresholds: Sequence[int] = REPORTED_THRESHOLDS
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` for a few thresholds (`threshold_pct`) in one pass."""

    def count_at_threshold(threshold_pct: int) -> Column:
        prediction = (F.col("score") >= threshold_pct / 100).cast("int")
        cells = (
            F.count_if(
                (F.col("churn_label") == actual) & (prediction == predicted)
            ).alias(cell)
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        )
        return F.struct(F.lit(threshold_pct).alias("threshold_pct"), *cells)

    return aggregate_to_rows(scores, map(count_at_threshold, thresholds))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. Undefined metrics are 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return counts.withColumns(
        {
            "accuracy": zero_if_missing(safe_divide(tp + tn, tp + fp + fn + tn)),
            "precision": zero_if_missing(safe_divide(tp, tp + fp)),
            "recall": zero_if_missing(safe_divide(tp, tp + fn)),
            "f1": zero_if_missing(safe_divide(2 * tp, 2 * tp + fp + fn)),
        }
    )


def classification_metrics(
    scores: DataFrame, threshold_pct: int = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Return one row with the user count, confusion counts and metrics at the given threshold."""
    user_count = sum(map(F.col, CONFUSION_CELLS)).alias("users")
    return with_metrics(
        confusion_counts(scores, [threshold_pct]).select(user_count, *CONFUSION_CELLS)
    )


def confusion_matrix(
    scores: DataFrame, thresholds: Sequence[int] = REPORTED_THRESHOLDS
) -> DataFrame:
    """Count `users` for all four (`actual`, `predicted`) pairs at each threshold."""
    cells = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("users"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scores, thresholds).select(
        "threshold_pct", F.inline(F.array(*cells))
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at every threshold from 0% to 100%.

    Users are binned by the highest threshold their score meets. Cumulative sums over these bins
    (at most 102) then give the counts for all thresholds.
    """
    bin_counts = (
        scores.filter(F.col("score").isNotNull())
        .groupBy(_highest_threshold_reached().alias("threshold_pct"))
        .agg(*label_counts())
    )
    threshold_grid = scores.sparkSession.range(0, 101, numPartitions=1)
    dense_bin_counts = (
        union_by_name(
            [
                bin_counts,
                threshold_grid.select(F.col("id").cast("int").alias("threshold_pct")),
            ]
        )
        .groupBy("threshold_pct")
        .agg(
            total("positives").alias("positives"), total("negatives").alias("negatives")
        )
    )
    threshold_window = Window.orderBy("threshold_pct")
    at_or_above_window = threshold_window.rowsBetween(0, Window.unboundedFollowing)
    below_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    counts = dense_bin_counts.select(
        "threshold_pct",
        F.sum("positives").over(at_or_above_window).alias("tp"),
        F.sum("negatives").over(at_or_above_window).alias("fp"),
        zero_if_missing(F.sum("positives").over(below_window)).alias("fn"),
        zero_if_missing(F.sum("negatives").over(below_window)).alias("tn"),
    )
    return with_metrics(counts.filter(F.col("threshold_pct") >= 0)).drop("accuracy")


def cheapest_thresholds(
    scores: DataFrame, miss_costs: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Find the threshold that minimizes `total_cost` for each false negative cost.

    A false positive costs 1. Ties go to the highest threshold, which raises the fewest alerts.
    """
    cost_window = Window.partitionBy("miss_cost").orderBy(
        "total_cost", F.desc("threshold_pct")
    )
    return (
        threshold_sweep(scores)
        .withColumn("miss_cost", F.explode(F.lit(list(miss_costs))))
        .withColumn("total_cost", F.col("fp") + F.col("miss_cost") * F.col("fn"))
        .withColumn("place", F.row_number().over(cost_window))
        .filter(F.col("place") == 1)
        .select(
            "miss_cost",
            "threshold_pct",
            "fp",
            "fn",
            "total_cost",
            "precision",
            "recall",
        )
    )


def _highest_threshold_reached() -> Column:
    """Return the largest integer p with `score >= p / 100`, clamped to [-1, 100]."""
    # Floating-point error can cross an integer boundary (0.29 * 100 < 29), so round, then verify.
    nearest_pct = F.rint(
        F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)) * 100
    )
    return (
        F.when(F.col("score") >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
