"""Ranking metrics for any DataFrame with `churn_label` and `score` columns.

Rows are aggregated by score before sorting, and the distinct scores are sorted in slices. This
avoids a single-task bottleneck with both skewed scores (one value shared by a third of all users)
and high-cardinality scores (billions of distinct values). Rows with a null score are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide, total
from ebbwatch.operators.classification import label_counts
from ebbwatch.operators.ordering import Ordering
from ebbwatch.settings import DEFAULT_THRESHOLD
from ebbwatch.sources.literals import create_literal_df

# Number of equal-width score bins between 0 and 1 used for approximate metrics.
APPROX_SCORE_BINS = 2**14


def roc_auc(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve, overall or by `groups`.

    AUC is the fraction of (churned, active) user pairs in which the churned user scores higher,
    with ties counting half. It is null if either class is missing. Pairs are counted without
    being materialized.
    """
    ordering = _descending_score_order(groups)
    positives = F.col("positives")
    negatives = F.col("negatives")
    slice_totals = (
        ordering.slices(_count_labels_by_score(scores, groups))
        .withColumn(
            "wins", negatives * (ordering.sum_within_slice("positives") - positives / 2)
        )
        .groupBy(*ordering.slice_key)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )
    cross_slice_wins = negatives.cast("double") * ordering.sum_of_earlier_slices(
        "positives"
    )
    return (
        slice_totals.withColumn("wins", F.col("wins") + cross_slice_wins)
        .groupBy(*groups)
        .agg(*_label_totals(), safe_divide(F.sum("wins"), _pair_count()).alias("auc"))
    )


def ranking_metrics(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute label counts and the exact `auc` and `average_precision`, overall or by `groups`.

    Average precision is the mean precision when each churned user's score is used as the threshold.
    """
    precision = safe_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    return (
        _thresholds(scores, groups)
        .groupBy(*groups)
        .agg(
            *_label_totals(),
            _auc().alias("auc"),
            _mean_over_positives(precision).alias("average_precision"),
        )
    )


def approx_ranking_metrics(
    scores: DataFrame, max_auc_error: float = 0.005, max_precision_error: float = 0.01
) -> DataFrame:
    """Approximate `ranking_metrics` within the given errors, in one pass without sorting the input.

    Scores are grouped into narrow bins. Only the order within a bin is unknown, which bounds the
    error. Falls back to the exact metrics if the scores are so concentrated that an error bound
    exceeds its limit. Both metrics are null unless both classes are present.
    """
    summary = _estimate_binned_metrics(scores)
    estimate = summary.first()
    if (estimate.auc_doubt or 0) > max_auc_error or (
        estimate.precision_doubt or 0
    ) > max_precision_error:
        metrics = ranking_metrics(scores)
    else:
        metrics = create_literal_df(scores.sparkSession, [estimate], summary.schema)
    precision = F.when(F.col("auc").isNotNull(), F.col("average_precision"))
    return metrics.select(
        "positives", "negatives", "auc", precision.alias("average_precision")
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Return the ROC curve points, numbered from the origin by descending score.

    A point with equal incoming and outgoing steps is dropped, as it does not change the plot.
    """
    step = F.struct("positives", "negatives")
    keep_point = F.col("previous").isNull() | ~step.eqNullSafe(F.col("next"))
    with_neighbours = _descending_score_order().neighbours(
        _count_labels_by_score(scores), step
    )
    flagged = with_neighbours.select(
        "score", "positives", "negatives", keep_point.cast("long").alias("kept")
    )
    origin = create_literal_df(scores.sparkSession, [(None, 0, 0, 1)], flagged.schema)
    points = _with_cumulative_counts(flagged.unionByName(origin), "kept").filter(
        F.col("kept") == 1
    )
    return points.select(
        (F.col("running_kept") - 1).alias("point_no"),
        "threshold",
        "tp",
        "fp",
        safe_divide(F.col("tp"), F.col("total_positives")).alias("tpr"),
        safe_divide(F.col("fp"), F.col("total_negatives")).alias("fpr"),
    )


def precision_recall_curve(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return precision and recall per distinct score, plus an endpoint with no predicted positives.

    `operating_point` flags the row that gives the same predictions as `threshold`.
    """
    user_count = F.col("positives") + F.col("negatives")
    alerts = F.when(F.col("score") >= threshold, user_count).otherwise(0)
    predicted_positives = F.col("tp") + F.col("fp")
    curve = _with_cumulative_counts(
        _count_labels_by_score(scores).withColumn("alerts", alerts), "alerts"
    ).select(
        predicted_positives.alias("predicted"),
        "threshold",
        "tp",
        *_precision_and_recall(),
        (predicted_positives == F.col("total_alerts")).alias("operating_point"),
    )
    endpoint = create_literal_df(
        scores.sparkSession, [(0, None, 0, 1.0, 0.0, False)], curve.schema
    )
    return curve.unionByName(endpoint)


def threshold_for_precision(scores: DataFrame, target: float = 0.8) -> DataFrame:
    """Find the highest threshold that maximizes recall at a precision of at least `target`.

    Precision is not monotonic, so every distinct score is evaluated. The result is empty if no
    threshold qualifies.
    """
    # Use integer arithmetic so that a precision exactly equal to the target qualifies.
    target_ratio = Fraction(str(target))
    tp = F.col("tp").cast("decimal(19)")
    fp = F.col("fp").cast("decimal(19)")
    return (
        _thresholds(scores)
        .filter(tp * target_ratio.denominator >= (tp + fp) * target_ratio.numerator)
        .select("threshold", "tp", "fp", *_precision_and_recall())
        .orderBy(F.desc("tp"), F.desc("threshold"))
        .limit(1)
    )


def _descending_score_order(groups: Sequence[str] = ()) -> Ordering:
    return Ordering(F.desc_nulls_first("score"), groups=groups)


def _count_labels_by_score(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    return (
        scores.filter(F.col("score").isNotNull())
        .groupBy(*groups, "score")
        .agg(*label_counts())
    )


def _with_cumulative_counts(
    counts: DataFrame, *measures: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Treat each score in `counts` as a `threshold` and add its cumulative `tp` and `fp`."""
    cumulative = _descending_score_order(groups).running_totals(
        counts, "positives", "negatives", *measures
    )
    return cumulative.withColumnsRenamed(
        {"score": "threshold", "running_positives": "tp", "running_negatives": "fp"}
    )


def _thresholds(scores: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    return _with_cumulative_counts(
        _count_labels_by_score(scores, groups), groups=groups
    )


def _precision_and_recall() -> list[Column]:
    tp = F.col("tp")
    return [
        safe_divide(tp, tp + F.col("fp")).alias("precision"),
        safe_divide(tp, F.col("total_positives")).alias("recall"),
    ]


def _label_totals() -> list[Column]:
    return [total(name).alias(name) for name in ("positives", "negatives")]


def _pair_count() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _auc() -> Column:
    return safe_divide(
        F.sum(F.col("negatives") * (F.col("tp") - F.col("positives") / 2)),
        _pair_count(),
    )


def _mean_over_positives(value: Column) -> Column:
    """Average `value` over the positive class.

    Decimal sums are order-independent, so identical rankings give exactly equal means.
    """
    terms = (F.col("positives") * value).cast("decimal(38, 18)")
    return safe_divide(F.sum(terms).cast("double"), F.sum("positives"))


def _estimate_binned_metrics(scores: DataFrame) -> DataFrame:
    """Return one row with the estimated AUC and average precision, and an error bound for each."""
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp, fp = F.col("tp"), F.col("fp")
    score_bin = F.floor(
        F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * APPROX_SCORE_BINS
    )
    window = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    bins = (
        scores.filter(score.isNotNull())
        .groupBy(score_bin.alias("bin"))
        .agg(*label_counts(), (F.min(score) == F.max(score)).alias("tied"))
        .withColumns(
            {"tp": F.sum(positives).over(window), "fp": F.sum(negatives).over(window)}
        )
    )

    def use_exact_if_tied(bound: Column) -> Column:
        return F.when(F.col("tied"), safe_divide(tp, tp + fp)).otherwise(bound)

    # A positive's precision is highest when it ranks after the bin's other positives and before
    # all of its negatives, and lowest in the reverse order.
    upper_bound = use_exact_if_tied(safe_divide(tp, tp + fp - negatives))
    lower_bound = use_exact_if_tied(
        safe_divide(tp - positives + 1, tp - positives + 1 + fp)
    )
    ambiguous_pairs = total(
        F.when(~F.col("tied"), positives.cast("double") * negatives)
    )
    return bins.agg(
        *_label_totals(),
        _auc().alias("auc"),
        _mean_over_positives((upper_bound + lower_bound) / 2).alias(
            "average_precision"
        ),
        safe_divide(ambiguous_pairs / 2, _pair_count()).alias("auc_doubt"),
        _mean_over_positives((upper_bound - lower_bound) / 2).alias("precision_doubt"),
    )
