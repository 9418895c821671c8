"""Summary metrics for evaluating a model on a holdout set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.classification import (
    REPORTED_THRESHOLDS,
    confusion_counts,
    with_metrics,
)
from ebbwatch.operators.ranking import ranking_metrics


def holdout_report(
    scores: DataFrame, thresholds: Sequence[int] = REPORTED_THRESHOLDS
) -> DataFrame:
    """Return confusion counts and metrics per threshold, plus overall AUC and average precision."""
    ranking = ranking_metrics(scores).first()
    counts_df = confusion_counts(scores, thresholds).select(
        "threshold_pct",
        (F.col("tp") + F.col("fn")).alias("positives"),
        (F.col("fp") + F.col("tn")).alias("negatives"),
        "tp",
        "fp",
        "fn",
        "tn",
    )
    return with_metrics(counts_df).withColumns(
        {
            name: F.lit(ranking[name]).cast("double")
            for name in ("auc", "average_precision")
        }
    )
