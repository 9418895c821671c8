"""Out-of-time churn prediction: train on an earlier user snapshot and score a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.model.training import train
from ebbwatch.operators.ordering import Ordering
from ebbwatch.operators.snapshots import (
    SNAPSHOT_FEATURES,
    build_labelled_snapshots,
    time_split,
)
from ebbwatch.operators.splits import TEST, TRAIN, VALIDATION, stratified_split
from ebbwatch.settings import (
    DEFAULT_BOOSTING,
    DEFAULT_RULES,
    DEFAULT_SHARES,
    Boosting,
    ChurnRules,
    SplitShares,
)
from ebbwatch.sources.scratch import materialize


def run_backtest(
    reviews: DataFrame,
    accounts: DataFrame,
    rules: ChurnRules = DEFAULT_RULES,
    shares: SplitShares = DEFAULT_SHARES,
    params: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Return predictions as of one inactivity window ago, with the observed `churn_label`.

    Reviews from that window are excluded from both training and features to prevent leakage.
    """
    scored_df = _score_later_snapshot(
        time_split(reviews, accounts, rules), shares, params
    )
    return scored_df.select("user_id", "churn_label", "score", "prediction")


def active_user_risk(
    reviews: DataFrame,
    accounts: DataFrame,
    rules: ChurnRules = DEFAULT_RULES,
    shares: SplitShares = DEFAULT_SHARES,
    params: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Rank users who are active on the anchor date by their risk of churning in the next window.

    The model is trained on the latest snapshot with known labels. Snapshots use whole calendar
    days, so a user who wrote a review on the cutoff date counts as active.
    """
    dates = {TRAIN: rules.cutoff, TEST: rules.anchor}
    snapshots = build_labelled_snapshots(reviews, accounts, dates, rules)
    is_active = F.col("days_since_last_review") <= rules.inactivity_days
    eligible_df = snapshots.filter((F.col("split") == TRAIN) | is_active)
    scored_df = _score_later_snapshot(eligible_df, shares, params).select(
        "user_id", "past_reviews", "days_since_last_review", "score"
    )
    return Ordering(F.desc("score"), "user_id").ranked(
        materialize(scored_df), "risk_rank"
    )


def _score_later_snapshot(
    snapshots: DataFrame, shares: SplitShares, params: Boosting
) -> DataFrame:
    materialized_df = materialize(snapshots)
    train_df, test_df = (
        materialized_df.filter(F.col("split") == name) for name in (TRAIN, TEST)
    )
    train_val_df = stratified_split(
        train_df, {VALIDATION: shares.validation}, shares.seed
    )
    return train(train_val_df, SNAPSHOT_FEATURES, params).model.score(test_df)
