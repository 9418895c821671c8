"""Queries that profile and incrementally load review batches delivered after the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.profiling import history_by_month, history_by_source
from ebbwatch.plans import deliveries
from ebbwatch.queries.study import Study
from ebbwatch.sources import feed
from ebbwatch.sources.scratch import create_scratch_dir


def review_feed_load(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return each feed line with its parse status and, if valid, its typed review fields."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return deliveries.run_feed_load(spark, study.export, store_dir).lines


def review_feed_schema(spark: SparkSession, data: str | Study) -> DataFrame:
    """Profile the fields and value types observed in the review feed."""
    return feed.profile_field_types(Study.of(spark, data).export.feed())


def review_history_append(spark: SparkSession, data: str | Study) -> DataFrame:
    """Append all batches to the review history and summarise it by month."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    history = deliveries.run_history_append(spark, study.export, store_dir)
    return history_by_month(history)


def review_history_compaction(spark: SparkSession, data: str | Study) -> DataFrame:
    """Compact the review history before appending the last batch, then summarise by source."""
    export = Study.of(spark, data).export
    store_dir = create_scratch_dir(spark, "store")
    last_batch_no = max(
        (batch.batch_no for batch in feed.deliveries(export.feed())), default=None
    )
    deliveries.run_history_append(spark, export, store_dir, before_batch=last_batch_no)
    deliveries.run_history_compaction(spark, store_dir)
    deliveries.run_history_append(spark, export, store_dir)
    # The append is idempotent, so replaying every batch adds no rows.
    return history_by_source(deliveries.run_history_append(spark, export, store_dir))


def business_activity_merge(spark: SparkSession, data: str | Study) -> DataFrame:
    """Merge all batches into the stored aggregates and return review metrics per business."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return deliveries.run_business_merge(spark, study.export, store_dir, study.rules)


def user_activity_merge(spark: SparkSession, data: str | Study) -> DataFrame:
    """Merge all batches into the stored aggregates and return behaviour metrics per user."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return deliveries.run_user_merge(spark, study.export, store_dir)


def user_label_changes(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return new, newly churned and reactivated users as of the last delivery date."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return deliveries.run_relabel(spark, study.export, store_dir, study.rules)


def business_flags_moving_anchor(spark: SparkSession, data: str | Study) -> DataFrame:
    """Refresh listing flags after each batch and return them as of the last delivery date."""
    study = Study.of(spark, data)
    store_dir = create_scratch_dir(spark, "store")
    return deliveries.run_flag_refresh(spark, study.export, store_dir, study.rules)
