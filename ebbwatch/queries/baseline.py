"""Evaluation queries for the baseline churn score, which uses recency alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import baseline, classification, ranking
from ebbwatch.queries.study import Study


def classification_metrics(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at the default threshold."""
    return classification.classification_metrics(_compute_baseline_scores(spark, data))


def confusion_matrix(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the churn confusion matrix at the default and lowered thresholds."""
    return classification.confusion_matrix(_compute_baseline_scores(spark, data))


def threshold_sweep(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute recall and false positives at each threshold in 1% steps."""
    return classification.threshold_sweep(_compute_baseline_scores(spark, data))


def threshold_by_campaign_cost(spark: SparkSession, data: str | Study) -> DataFrame:
    """Find the lowest-cost threshold for each campaign cost ratio.

    A false negative costs 1, 2, 5 or 10 times as much as a false positive.
    """
    return classification.cheapest_thresholds(_compute_baseline_scores(spark, data))


def threshold_for_target_precision(spark: SparkSession, data: str | Study) -> DataFrame:
    """Find the threshold that maximizes recall at a precision of at least 0.8."""
    return ranking.threshold_for_precision(_compute_baseline_scores(spark, data))


def roc_auc(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return ranking.roc_auc(_compute_baseline_scores(spark, data))


def roc_auc_by_state(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the exact area under the ROC curve for each state."""
    study = Study.of(spark, data)
    scores = baseline.recency_scores_with_state(
        study.reviews, study.businesses, study.rules
    )
    return ranking.roc_auc(scores, ["state"])


def roc_curve(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the ROC curve, dropping redundant points."""
    return ranking.roc_curve(_compute_baseline_scores(spark, data))


def precision_recall_curve(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the full precision-recall curve, with the default operating point marked."""
    return ranking.precision_recall_curve(_compute_baseline_scores(spark, data))


def average_precision(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the exact average precision."""
    metrics = ranking.ranking_metrics(_compute_baseline_scores(spark, data))
    return metrics.selectExpr(
        "positives + negatives AS users", "positives", "average_precision"
    )


def approx_ranking_metrics(spark: SparkSession, data: str | Study) -> DataFrame:
    """Approximate ROC AUC to within 0.005 and average precision to within 0.01, without sorting."""
    return ranking.approx_ranking_metrics(_compute_baseline_scores(spark, data))


def _compute_baseline_scores(spark: SparkSession, data: str | Study) -> DataFrame:
    study = Study.of(spark, data)
    return baseline.recency_scores(study.reviews, study.rules)
