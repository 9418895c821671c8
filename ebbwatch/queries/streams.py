"""Queries that run each stream over all files in an export and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.queries.study import Study
from ebbwatch.sources.scratch import create_scratch_dir
from ebbwatch.streaming import activity, ingest


def review_feed_stream_load(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return the data quality log, with one row per feed batch."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return ingest.FeedIngestStream(spark, study.export, store_dir).catch_up()


def business_activity_stream(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return each business's review dates, counts and mean ratings."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return activity.BusinessActivityStream(
        spark, study.export, store_dir, study.rules
    ).catch_up()


def user_churn_label_stream(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return each user's review dates, review count and churn label."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return activity.UserLabelStream(
        spark, study.export, store_dir, study.rules
    ).catch_up()


def churn_dashboard_stream(spark: SparkSession, data: str | Study) -> DataFrame:
    """Aggregate flagged businesses by state and main category."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return activity.ChurnDashboardStream(
        spark, study.export, store_dir, study.rules
    ).catch_up()
