"""User churn queries: labels, features, dataset splits and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.inputs import feature_names
from ebbwatch.operators import (
    anchors,
    backfill,
    geography,
    profiling,
    snapshots,
    splits,
    user_reports,
    users,
)
from ebbwatch.plans.features import write_id_lists
from ebbwatch.queries.study import Study
from ebbwatch.sources.scratch import materialize, create_scratch_dir


def user_labels_latest_anchor(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute churn labels using the latest review timestamp as the anchor."""
    study = Study.of(spark, data)
    return anchors.label_at_latest_review(study.reviews, study.rules)


def churn_by_anchor_choice(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the user churn rate for each of the four anchor strategies."""
    study = Study.of(spark, data)
    return anchors.churn_by_anchor(study.reviews, study.rules)


def user_static_features(spark: SparkSession, data: str | Study) -> DataFrame:
    """Build social, award and tenure features for all accounts, including those with no reviews."""
    study = Study.of(spark, data)
    return users.account_features(study.accounts, study.rules)


def user_latest_state(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return the timestamp, business and state of each user's latest review."""
    study = Study.of(spark, data)
    return geography.latest_state(study.reviews, study.businesses)


def user_modal_state(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return each user's most reviewed state."""
    study = Study.of(spark, data)
    return geography.modal_state(study.reviews, study.businesses).drop(
        "last_review_date"
    )


def user_snapshot_features(spark: SparkSession, data: str | Study) -> DataFrame:
    """Build point-in-time user features as of one inactivity window before the anchor."""
    study = Study.of(spark, data)
    return snapshots.snapshot_features(
        study.reviews, study.accounts, study.rules.cutoff, study.rules
    )


def time_based_split(spark: SparkSession, data: str | Study) -> DataFrame:
    """Build a train snapshot and a later test snapshot, each labelled from the following year."""
    study = Study.of(spark, data)
    return snapshots.time_split(study.reviews, study.accounts, study.rules)


def stratified_user_split(spark: SparkSession, data: str | Study) -> DataFrame:
    """Assign each user to train, validation or test, and write the two ID lists."""
    assignments = _assign_user_splits(Study.of(spark, data))
    write_id_lists(assignments, create_scratch_dir(spark, "processed"))
    return assignments


def split_balance_and_weights(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute the class balance of each split and the class weights for training."""
    return splits.split_balance(_assign_user_splits(Study.of(spark, data)))


def feature_summary_by_label(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute summary statistics for every model feature by churn label."""
    study = Study.of(spark, data)
    features = users.user_features(study.reviews, study.accounts, study.rules)
    return profiling.feature_summary(features, feature_names(features.schema))


def user_activity_retention(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute user retention at four fixed activity levels."""
    return user_reports.activity_retention(
        _labels_with_review_count(Study.of(spark, data))
    )


def user_retention_by_quartile(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute retention by exact quartile of lifetime review count."""
    return user_reports.retention_by_quartile(
        _labels_with_review_count(Study.of(spark, data))
    )


def approx_retention_by_length_quartile(
    spark: SparkSession, data: str | Study
) -> DataFrame:
    """Compute retention by approximate quartile of mean review length."""
    study = Study.of(spark, data)
    review_lengths = users.user_review_lengths(study.reviews, study.rules)
    return user_reports.retention_by_length_quartile(review_lengths)


def user_churn_by_latest_state(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute churn by the state of each user's latest review."""
    labels_with_state = _labels_with_latest_state(Study.of(spark, data))
    return user_reports.churn_by_latest_state(labels_with_state)


def state_churn_against_average(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute each state's churn lift over the overall rate and flag above-average states."""
    labels_with_state = _labels_with_latest_state(Study.of(spark, data))
    return user_reports.churn_lift_by_state(labels_with_state)


def user_churn_by_modal_state(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compute churn by each user's most reviewed state."""
    study = Study.of(spark, data)
    modal_states = geography.modal_state(study.reviews, study.businesses)
    return user_reports.churn_by_modal_state(
        users.with_churn_label(modal_states, study.rules)
    )


def retention_by_state_and_activity(
    spark: SparkSession, data: str | Study
) -> DataFrame:
    """Compute retention by the state of the latest review and by activity level."""
    study = Study.of(spark, data)
    labels_with_counts = users.with_review_count(
        _labels_with_latest_state(study), study.accounts
    )
    return user_reports.retention_by_state_and_activity(labels_with_counts)


def monthly_user_churn_backfill(spark: SparkSession, data: str | Study) -> DataFrame:
    """Backfill the user churn rate as of the start of each month."""
    study = Study.of(spark, data)
    return backfill.monthly_user_churn(study.reviews, rules=study.rules)


def _assign_user_splits(study: Study) -> DataFrame:
    labels = users.user_labels(study.reviews, study.rules).select(
        "user_id", "churn_label"
    )
    return splits.assign_splits(materialize(labels))


def _labels_with_review_count(study: Study) -> DataFrame:
    return users.with_review_count(
        users.user_labels(study.reviews, study.rules), study.accounts
    )


def _labels_with_latest_state(study: Study) -> DataFrame:
    latest_states = geography.latest_state(study.reviews, study.businesses)
    return users.with_churn_label(latest_states, study.rules)
