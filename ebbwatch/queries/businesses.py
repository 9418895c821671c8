"""Queries for business inactivity, rating decline and churn by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import (
    backfill,
    business_reports,
    businesses,
    inactivity_reports,
)
from ebbwatch.operators.users import activity_aggregates
from ebbwatch.plans.business_health import hand_off_profile
from ebbwatch.queries.study import Study
from ebbwatch.sources.scratch import create_scratch_dir


def business_profile_csv_handoff(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return the business profile after a CSV round trip."""
    study = Study.of(spark, data)
    checkins = study.export.checkins()
    profile = businesses.business_profile(
        study.businesses, study.reviews, checkins, study.rules
    )
    return hand_off_profile(profile, create_scratch_dir(spark, "processed"))


def business_flag_totals(spark: SparkSession, data: str | Study) -> DataFrame:
    """Count total, open, inactive, declining and flagged businesses."""
    return business_reports.flag_totals(_build_flagged_listings(spark, data))


def business_churn_by_category(spark: SparkSession, data: str | Study) -> DataFrame:
    """Aggregate flagged businesses by main category."""
    return business_reports.churn_by_category(_build_flagged_listings(spark, data))


def business_churn_by_state(spark: SparkSession, data: str | Study) -> DataFrame:
    """Aggregate flagged businesses by state."""
    return business_reports.churn_by_state(_build_flagged_listings(spark, data))


def business_churn_by_open_year(spark: SparkSession, data: str | Study) -> DataFrame:
    """Aggregate flagged businesses by the year of their first review."""
    return business_reports.churn_by_open_year(_build_flagged_listings(spark, data))


def business_churn_timeline(spark: SparkSession, data: str | Study) -> DataFrame:
    """Count flagged businesses by the year and month of their last review."""
    return business_reports.churn_timeline(_build_flagged_listings(spark, data))


def top_states_by_churned(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return the five states with the most flagged businesses."""
    return business_reports.top_states_by_churned(_build_flagged_listings(spark, data))


def top_states_by_churn_rate(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return the five states with the highest share of flagged businesses."""
    return business_reports.top_states_by_rate(_build_flagged_listings(spark, data))


def top_churned_categories(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return the ten main categories with the most flagged businesses."""
    return business_reports.top_categories(_build_flagged_listings(spark, data))


def latest_opening_cohorts(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return churn rates for the five most recent opening-year cohorts."""
    return business_reports.latest_cohorts(_build_flagged_listings(spark, data))


def category_churn_concentration(spark: SparkSession, data: str | Study) -> DataFrame:
    """Rank main categories by their share of flagged businesses, with cumulative shares."""
    return business_reports.category_concentration(_build_flagged_listings(spark, data))


def old_versus_new_business_churn(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compare the churn rate of businesses opened before 2015 with that of newer ones."""
    return business_reports.compare_old_and_new_cohorts(
        _build_flagged_listings(spark, data)
    )


def flagged_businesses(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return open businesses that are inactive and declining, with days since last review."""
    study = Study.of(spark, data)
    return businesses.flagged_businesses(
        _build_flagged_listings(spark, study), study.rules
    )


def rating_decline_watchlist(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return open businesses that have recent reviews and a rating drop."""
    return businesses.decline_watchlist(_build_flagged_listings(spark, data))


def quiet_and_declining_last_reviews(
    spark: SparkSession, data: str | Study
) -> DataFrame:
    """Flag businesses for inactivity and for a rating drop over their last five reviews."""
    study = Study.of(spark, data)
    return businesses.flag_decline_by_last_reviews(
        study.businesses, study.reviews, study.rules
    )


def monthly_business_flag_backfill(spark: SparkSession, data: str | Study) -> DataFrame:
    """Count inactive, declining and flagged businesses as of the start of each month."""
    study = Study.of(spark, data)
    return backfill.monthly_business_flags(
        study.businesses, study.reviews, rules=study.rules
    )


def business_inactivity(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return every reviewed business, labelled as churned if it is inactive."""
    return _compute_inactivity(spark, data).drop("has_open_date")


def inactivity_by_category(spark: SparkSession, data: str | Study) -> DataFrame:
    """Aggregate inactive businesses by main category."""
    return inactivity_reports.inactivity_by_category(_compute_inactivity(spark, data))


def inactivity_by_state(spark: SparkSession, data: str | Study) -> DataFrame:
    """Aggregate inactive businesses by raw state code."""
    return inactivity_reports.inactivity_by_state(_compute_inactivity(spark, data))


def inactivity_by_open_year(spark: SparkSession, data: str | Study) -> DataFrame:
    """Aggregate inactive businesses by opening year."""
    return inactivity_reports.inactivity_by_open_year(_compute_inactivity(spark, data))


def last_review_timeline(spark: SparkSession, data: str | Study) -> DataFrame:
    """Count all reviewed businesses by the month of their last review."""
    activity = businesses.aggregate_by_business(
        Study.of(spark, data).reviews, *activity_aggregates()
    )
    return inactivity_reports.last_review_timeline(activity)


def business_rule_agreement(spark: SparkSession, data: str | Study) -> DataFrame:
    """Report how many inactive businesses are flagged and why the others are not."""
    study = Study.of(spark, data)
    outcomes = businesses.rule_outcomes(study.businesses, study.reviews, study.rules)
    return inactivity_reports.rule_agreement(outcomes)


def _build_flagged_listings(spark: SparkSession, data: str | Study) -> DataFrame:
    study = Study.of(spark, data)
    totals = businesses.business_totals(study.reviews, study.rules)
    return businesses.flag_listings(study.businesses, totals, study.rules)


def _compute_inactivity(spark: SparkSession, data: str | Study) -> DataFrame:
    study = Study.of(spark, data)
    return businesses.business_inactivity(study.businesses, study.reviews, study.rules)
