"""A recency-based churn score that increases with user inactivity and requires no training.

This is the baseline that a trained model must outperform.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import timestamp_literal, seconds_between
from ebbwatch.operators.geography import latest_state
from ebbwatch.operators.users import (
    activity_aggregates,
    aggregate_by_user,
    with_churn_label,
)
from ebbwatch.settings import DEFAULT_RULES, ChurnRules


def recency_scores(reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Return each user's `score` as of the cutoff and the subsequently observed `churn_label`.

    The score rises from 0 towards 1 and reaches 0.5 after one inactivity window without a review.
    Users with no review dated before the cutoff are excluded.
    """
    users = aggregate_by_user(
        reviews,
        *activity_aggregates(),
        _last_review_before_cutoff(rules).alias("last_seen"),
    )
    return _with_recency_score(users, rules).select("user_id", "churn_label", "score")


def recency_scores_with_state(
    reviews: DataFrame, businesses: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return `recency_scores` with the `state` of each user's latest review."""
    users = latest_state(
        reviews, businesses, last_seen=_last_review_before_cutoff(rules)
    )
    return _with_recency_score(users, rules).select(
        "user_id", "churn_label", "score", "state"
    )


def _last_review_before_cutoff(rules: ChurnRules) -> Column:
    return F.max(F.when(F.col("date") < timestamp_literal(rules.cutoff), F.col("date")))


def _with_recency_score(users: DataFrame, rules: ChurnRules) -> DataFrame:
    inactive_secs = seconds_between(F.col("last_seen"), timestamp_literal(rules.cutoff))
    window_secs = timedelta(days=rules.inactivity_days).total_seconds()
    eligible_users = users.filter(F.col("last_seen").isNotNull())
    return with_churn_label(eligible_users, rules).withColumn(
        "score", inactive_secs / (inactive_secs + window_secs)
    )
