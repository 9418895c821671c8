"""Shared output names and helpers for running job steps and reporting their results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources import files
from ebbwatch.sources.literals import create_literal_df

logger = logging.getLogger("ebbwatch.plans")

# Outputs in the processed directory.
AUDIT = "audit.csv"
FIELDS = "fields.csv"
PREVIEWS = "previews.csv"
INVALID_STATES = "invalid_state_codes.csv"
USER_FEATURES = "user_churn_features.csv"
COMPACT_FEATURES = "user_churn_features.parquet"
TRAIN_IDS = "train_user_ids.txt"
TEST_IDS = "test_user_ids.txt"
PROFILE_CSV = "business_churn_profile.csv"
PROFILE_TABLE = "business_churn_profile.parquet"
USER_SCORES = "user_scores.csv"
ATTRIBUTION = "user_score_attribution.parquet"
IMPACT_SUMMARY = "feature_impact_summary.csv"
USER_RISK = "active_user_risk.csv"

# Outputs in the model directory.
MODEL = "churn_model"
SPLIT_SCORES = "scores.parquet"
TRAINING_HISTORY = "training_history.csv"
HOLDOUT_REPORT = "holdout_report.csv"
ROC_CURVE = "roc_curve.csv"
PRECISION_RECALL_CURVE = "precision_recall_curve.csv"
FEATURE_IMPORTANCE = "feature_importance.csv"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small step does not leave the cluster idle.

    Returns results in input order. If a step fails, its error is raised after the others finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as CSV and return the DataFrame read back from `path`."""
    files.write_csv(rows, path)
    return files.read_csv(rows.sparkSession, path, rows.schema)


def report(title: str, summary: DataFrame) -> DataFrame:
    """Collect a small, fixed-size summary to the driver, log it and return it as a DataFrame."""
    rows = summary.collect()
    for row in rows:
        values = ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        logger.info("%s: %s", title, values)
    return create_literal_df(summary.sparkSession, rows, summary.schema)
