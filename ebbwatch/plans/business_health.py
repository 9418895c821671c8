"""Batch job that profiles and flags every business."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import business_reports
from ebbwatch.operators.businesses import business_profile
from ebbwatch.plans import common, dashboards
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources import files, schemas
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child


class BusinessHealthResult(NamedTuple):
    """The stored business profile and its counts of open and flagged businesses."""

    profile: DataFrame
    totals: DataFrame


def run_business_health(
    spark: SparkSession,
    raw: str | Export,
    processed_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> BusinessHealthResult:
    """Write the business profile and its summaries by state and by main category.

    The profile is written as CSV for external tools and as Parquet for downstream jobs, which
    need to distinguish an empty category from a null one.
    """
    export = Export.of(spark, raw)
    path = child(processed_dir, common.PROFILE_TABLE)
    files.write_parquet(
        business_profile(
            export.businesses(), export.reviews(), export.checkins(), rules
        ),
        path,
    )
    profile = files.read_parquet(spark, path, schemas.BUSINESS_PROFILE)
    summaries = [
        dashboards.build_category_table(profile),
        dashboards.build_state_table(profile),
    ]
    totals, *_ = common.run_concurrently(
        spark,
        partial(common.report, "businesses", business_reports.flag_totals(profile)),
        partial(hand_off_profile, profile, processed_dir),
        partial(dashboards.export_sheets, summaries, processed_dir),
    )
    return BusinessHealthResult(profile, totals)


def hand_off_profile(profile: DataFrame, processed_dir: str) -> DataFrame:
    """Write the profile as CSV for external tools and read it back; empty strings become null."""
    return common.export_csv(profile, child(processed_dir, common.PROFILE_CSV))
