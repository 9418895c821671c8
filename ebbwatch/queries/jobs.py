"""Queries that run each batch job and its upstream dependencies on an export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.plans import (
    audit,
    business_health,
    dashboards,
    export_load,
    features,
    reports,
)
from ebbwatch.plans.common import run_concurrently
from ebbwatch.plans.study import run_study
from ebbwatch.queries.study import Study
from ebbwatch.sources.scratch import create_scratch_dir


def raw_data_audit(spark: SparkSession, data: str | Study) -> DataFrame:
    """Report each raw table's row count, column with most nulls, date range and failed checks."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    return audit.run_audit(spark, study.export, processed_dir).summary


def raw_data_preflight(spark: SparkSession, data: str | Study) -> DataFrame:
    """Report export row counts, review-to-business referential integrity and the anchor date."""
    return audit.run_preflight(spark, Study.of(spark, data).export)


def export_field_drift(spark: SparkSession, data: str | Study) -> DataFrame:
    """Report present and missing fields in the raw files, with value types and null rates."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    return audit.run_schema_drift_check(spark, study.export, processed_dir).fields


def raw_export_load(spark: SparkSession, data: str | Study) -> DataFrame:
    """Load each raw table and summarise its rows, malformed lines, missing fields and times."""
    study, output_dir = _get_study_and_scratch_dir(spark, data)
    return export_load.run_export_load(spark, study.export, output_dir)


def user_churn_features(spark: SparkSession, data: str | Study) -> DataFrame:
    """Write and return the labelled feature table with fifteen features per user."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    return features.run_features(spark, study.export, processed_dir, study.rules).table


def user_features_compact(spark: SparkSession, data: str | Study) -> DataFrame:
    """Write and return the labelled feature table with four features per user."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    return features.run_compact_features(
        spark, study.export, processed_dir, study.rules
    ).table


def business_churn_profile(spark: SparkSession, data: str | Study) -> DataFrame:
    """Write and return every listing with its review metrics, check-ins and churn flags."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    return business_health.run_business_health(
        spark, study.export, processed_dir, study.rules
    ).profile


def dashboard_exports(spark: SparkSession, data: str | Study) -> DataFrame:
    """Export the six dashboard files and return all their rows."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    upstream_jobs = (features.run_features, business_health.run_business_health)
    run_concurrently(
        spark,
        *(
            partial(job, spark, study.export, processed_dir, study.rules)
            for job in upstream_jobs
        ),
    )
    return dashboards.run_dashboards(spark, study.export, processed_dir)


def inactivity_dashboard_exports(spark: SparkSession, data: str | Study) -> DataFrame:
    """Export the six dashboard files using the inactivity rule and return all their rows."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    features.run_compact_features(spark, study.export, processed_dir, study.rules)
    return dashboards.run_inactivity_dashboards(
        spark, study.export, processed_dir, study.rules
    )


def newer_export_reports(spark: SparkSession, data: str | Study) -> DataFrame:
    """Return rankings, watchlist and backfills as of the latest review, including all batches."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    return reports.run_reports(
        spark,
        study.export,
        processed_dir,
        study.rules,
        derived_anchor="latest",
        with_deliveries=True,
    )


def churn_study_end_to_end(spark: SparkSession, data: str | Study) -> DataFrame:
    """Run the full study and return a manifest of its outputs, their sizes and the model AUC."""
    study, processed_dir = _get_study_and_scratch_dir(spark, data)
    return run_study(
        spark,
        study.export,
        processed_dir,
        create_scratch_dir(spark, "models"),
        study.rules,
    )


def _get_study_and_scratch_dir(
    spark: SparkSession, data: str | Study
) -> tuple[Study, str]:
    return Study.of(spark, data), create_scratch_dir(spark, "processed")
