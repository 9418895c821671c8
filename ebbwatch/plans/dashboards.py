"""Jobs that export the six small summary files used by the dashboards.

Both jobs write the same six file names, each with its own definition of business churn, so use
separate processed directories to keep both sets.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.text import state_or_unknown
from ebbwatch.operators import (
    business_reports,
    geography,
    inactivity_reports,
    user_reports,
)
from ebbwatch.operators.businesses import business_inactivity
from ebbwatch.operators.shapes import union_by_name
from ebbwatch.plans import common
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources import files, filesystem, schemas
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.scratch import materialize

logger = logging.getLogger(__name__)

# File names that the dashboards depend on, without the `.csv` extension.
BY_CATEGORY = "business_churn_by_category"
BY_STATE = "state_business_churn"
BY_OPEN_YEAR = "business_churn_by_open_year"
TIMELINE = "business_churn_timeline"
RETENTION = "user_activity_retention"
USERS_BY_STATE = "user_churn_by_state"
SHEET_NAMES = (BY_CATEGORY, BY_STATE, BY_OPEN_YEAR, TIMELINE, RETENTION, USERS_BY_STATE)


@dataclass(frozen=True)
class DashboardTable:
    """The data and export settings for one dashboard file.

    `key` lists the columns that identify a row. It is also the sort key unless `order` is set.
    The remaining attributes map rows to the common schema used by `build_overview`.
    """

    name: str
    rows: DataFrame
    key: Sequence[str]
    order: Sequence[Column | str] = ()
    label: Column | None = None
    total: str | None = "total_business"
    churned: Column | str | None = "churned"
    rate: str | None = "churn_rate"


def run_dashboards(
    spark: SparkSession, raw: str | Export, processed_dir: str
) -> DataFrame:
    """Export the six files from the stored profile and features, and return a combined overview.

    The raw reviews are read only to assign each user to the state of their latest review.
    """
    reviews = Export.of(spark, raw).reviews()
    profile_path = child(processed_dir, common.PROFILE_TABLE)
    profile = files.read_parquet(spark, profile_path, schemas.BUSINESS_PROFILE)
    features_csv = files.CsvInput(spark, child(processed_dir, common.USER_FEATURES))
    raw_features = features_csv.read(schemas.USER_FEATURES).select(
        "user_id", "churn_label", "review_count"
    )
    features = materialize(files.restore_empty_keys(raw_features, "user_id"))
    labels = features.select("user_id", "churn_label")
    users_with_state = geography.latest_state(reviews, profile).join(
        labels, "user_id", "left"
    )
    tables = [
        build_category_table(profile),
        build_state_table(profile),
        DashboardTable(
            BY_OPEN_YEAR,
            business_reports.churn_by_open_year(profile),
            ["open_year"],
            total="total",
        ),
        DashboardTable(
            TIMELINE,
            business_reports.churn_timeline(profile),
            ["year", "month"],
            label=F.format_string("%04d-%02d", "year", "month"),
            total=None,
            churned="churned_count",
            rate=None,
        ),
        DashboardTable(
            RETENTION,
            user_reports.activity_retention(features),
            ["act_bin"],
            order=[user_reports.activity_level_sort_key()],
            total="users",
            rate="retention",
        ),
        DashboardTable(
            USERS_BY_STATE,
            user_reports.churn_by_latest_state(users_with_state),
            ["state"],
            total="total_users",
        ),
    ]
    return build_overview(export_sheets(tables, processed_dir))


def run_inactivity_dashboards(
    spark: SparkSession,
    raw: str | Export,
    processed_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the six files using the inactivity rule, and return a combined overview.

    The four business files need only the raw export. The two user files are skipped, with a
    warning, unless `run_compact_features` has written its table to `processed_dir`.
    """
    export = Export.of(spark, raw)
    features_path = child(processed_dir, common.COMPACT_FEATURES)
    has_features = filesystem.exists(spark, features_path)
    reviews = export.reviews().select("user_id", "business_id", "stars", "date")
    if has_features and export.is_json("reviews"):
        # Both report types read the reviews. Materializing a few columns is cheaper than reparsing.
        reviews = materialize(reviews)
    inactivity = materialize(business_inactivity(export.businesses(), reviews, rules))
    tables = [
        DashboardTable(
            BY_CATEGORY,
            inactivity_reports.inactivity_by_category(inactivity),
            ["main_cat"],
        ),
        DashboardTable(
            BY_STATE, inactivity_reports.inactivity_by_state(inactivity), ["state"]
        ),
        DashboardTable(
            BY_OPEN_YEAR,
            inactivity_reports.inactivity_by_open_year(inactivity),
            ["open_year"],
        ),
        DashboardTable(
            TIMELINE,
            inactivity_reports.last_review_timeline(inactivity),
            ["ym"],
            total="count",
            churned=None,
            rate=None,
        ),
    ]
    if has_features:
        features = files.read_parquet(spark, features_path, schemas.COMPACT_FEATURES)
        modal_states = geography.modal_state(reviews, inactivity)
        tables += _build_compact_user_tables(features, modal_states)
    else:
        logger.warning(
            "%s is missing, so the two user reports are skipped", features_path
        )
    return build_overview(export_sheets(tables, processed_dir))


def build_category_table(profile: DataFrame) -> DashboardTable:
    """Build the table of business churn by main category, sorted by descending churned count."""
    category_churn = business_reports.churn_by_category(profile)
    return DashboardTable(
        BY_CATEGORY, category_churn, ["main_cat"], order=[F.desc("churned"), "main_cat"]
    )


def build_state_table(profile: DataFrame) -> DashboardTable:
    """Build the table of business churn by state."""
    return DashboardTable(BY_STATE, business_reports.churn_by_state(profile), ["state"])


def get_dashboard_path(processed_dir: str, name: str) -> str:
    """Return the path of the named dashboard file."""
    return child(processed_dir, f"{name}.csv")


def export_sheets(
    tables: Sequence[DashboardTable], processed_dir: str
) -> list[DashboardTable]:
    """Write the tables as CSV, verify that each file is complete, and return them as read back."""
    spark = tables[0].rows.sparkSession

    def export_table(table: DashboardTable) -> DashboardTable:
        path = get_dashboard_path(processed_dir, table.name)
        stored_df = common.export_csv(
            table.rows.orderBy(*(table.order or table.key)), path
        )
        if not files.is_complete(spark, path):
            raise OSError(f"{path} was not written completely")
        logger.info("exported %s", path)
        return replace(table, rows=files.restore_empty_keys(stored_df, *table.key))

    return common.run_concurrently(
        spark, *(partial(export_table, table) for table in tables)
    )


def build_overview(tables: Sequence[DashboardTable]) -> DataFrame:
    """Union all tables into one schema: `report`, `group_key`, `total`, `churned`, `rate`."""

    def to_overview_schema(table: DashboardTable) -> DataFrame:
        label = (
            F.col(table.key[0]).cast("string") if table.label is None else table.label
        )
        metrics = (table.total, table.churned, table.rate)
        columns = (F.lit(None) if metric is None else metric for metric in metrics)
        return table.rows.select(F.lit(table.name), label, *columns).toDF(
            "report", "group_key", "total", "churned", "rate"
        )

    return union_by_name(map(to_overview_schema, tables))


def _build_compact_user_tables(
    features: DataFrame, modal_states: DataFrame
) -> list[DashboardTable]:
    users_with_state = features.join(
        modal_states.select("user_id", "state"), "user_id", "left"
    ).withColumn("state", state_or_unknown(F.col("state")))
    return [
        DashboardTable(
            RETENTION,
            user_reports.retention_by_quartile(features),
            ["activity_bin"],
            total="users",
            churned=F.col("users") - F.col("retained"),
            rate="retention_rate",
        ),
        DashboardTable(
            USERS_BY_STATE,
            user_reports.churn_by_modal_state(users_with_state),
            ["state"],
            total="users",
        ),
    ]
