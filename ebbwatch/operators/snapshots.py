"""Point-in-time user snapshots for forecasting without data leakage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import total
from ebbwatch.functions.times import (
    calendar_days_between,
    timestamp_literal,
    parse_time,
)
from ebbwatch.operators.splits import TEST, TRAIN
from ebbwatch.operators.users import aggregate_by_user
from ebbwatch.settings import DEFAULT_RULES, ChurnRules

SNAPSHOT_FEATURES = (
    "days_since_last_review",
    "past_reviews",
    "useful_sum",
    "stars_mean",
    "stars_stddev",
    "recent_avg_len",
    "account_age_days",
)


def build_labelled_snapshots(
    reviews: DataFrame,
    accounts: DataFrame,
    dates: Mapping[str, datetime],
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one row per snapshot for each user with a review before the snapshot date.

    `dates` maps snapshot names to dates; the name is returned as `split`. Features use only
    reviews dated before the snapshot. `churn_label` is 1 if the user has no reviews in the next
    `rules.inactivity_days` days. All snapshots share one pass over `reviews` and one join with
    `accounts`.
    """
    snapshots = F.array(
        *(_snapshot_aggregate(name, rules.at(as_of)) for name, as_of in dates.items())
    )
    sign_ups = accounts.select(
        "user_id", parse_time(F.col("member_since")).alias("signed_up")
    )
    return (
        aggregate_by_user(reviews, snapshots.alias("snapshots"))
        .join(sign_ups, "user_id", "left")
        .select("user_id", "signed_up", F.inline("snapshots"))
        .filter(F.col("past_reviews") > 0)
        .withColumn(
            "account_age_days",
            calendar_days_between(F.col("signed_up"), F.col("as_of")),
        )
        .select("split", "user_id", "as_of", "churn_label", *SNAPSHOT_FEATURES)
    )


def snapshot_features(
    reviews: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each user's recency, tenure and rating features from reviews before `as_of`."""
    snapshot = build_labelled_snapshots(reviews, accounts, {"only": as_of}, rules)
    return snapshot.select("user_id", *SNAPSHOT_FEATURES)


def time_split(
    reviews: DataFrame, accounts: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Build `test` and `train` snapshots, one and two inactivity windows before the anchor date.

    The training label window therefore ends exactly on the test snapshot date.
    """
    dates = {TRAIN: rules.one_window_earlier().cutoff, TEST: rules.cutoff}
    return build_labelled_snapshots(reviews, accounts, dates, rules)


def _snapshot_aggregate(name: str, rules: ChurnRules) -> Column:
    """Return a struct that aggregates a user's reviews into a snapshot row as of `rules.anchor`."""
    review_time = F.col("date")
    as_of = timestamp_literal(rules.anchor)
    window_end = timestamp_literal(rules.anchor + timedelta(days=rules.inactivity_days))
    is_recent = review_time >= timestamp_literal(rules.recent_cutoff)
    is_retained = F.count_if((review_time >= as_of) & (review_time < window_end)) > 0

    def before_snapshot(column: str) -> Column:
        return F.when(review_time < as_of, F.col(column))

    return F.struct(
        F.lit(name).alias("split"),
        as_of.cast("date").alias("as_of"),
        (~is_retained).cast("int").alias("churn_label"),
        calendar_days_between(F.max(before_snapshot("date")), as_of).alias(
            "days_since_last_review"
        ),
        F.count(before_snapshot("date")).alias("past_reviews"),
        total(before_snapshot("useful")).alias("useful_sum"),
        F.avg(before_snapshot("stars")).alias("stars_mean"),
        F.stddev_samp(before_snapshot("stars")).alias("stars_stddev"),
        F.avg(F.when(is_recent, F.length(before_snapshot("text")))).alias(
            "recent_avg_len"
        ),
    )
