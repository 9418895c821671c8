"""Job that regenerates the recurring reports for a new export using a single set of rules."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import timestamp_literal
from ebbwatch.operators import backfill, business_reports, businesses
from ebbwatch.operators.anchors import find_anchor
from ebbwatch.operators.shapes import union_by_name
from ebbwatch.plans import common
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources import feed
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import STRING, build_schema
from ebbwatch.sources.scratch import materialize

SETTINGS_FILE = "report_settings.csv"
_REVIEW_COLUMNS = ("user_id", "business_id", "stars", "date")


class _Report(NamedTuple):
    """A report and the key and value columns to include in the overview."""

    name: str
    rows: DataFrame
    key: str
    value: str


def run_reports(
    spark: SparkSession,
    raw: str | Export,
    output_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
    derived_anchor: str | None = None,
    with_deliveries: bool = False,
) -> DataFrame:
    """Write the two top-N reports, the watchlist, both backfills and the settings used as CSV.

    Args:
        spark: The Spark session.
        raw: The export. Pass an `Export` to map renamed fields.
        output_dir: The output directory. Files from an earlier run are overwritten.
        rules: The anchor, the windows, the rating drop threshold and the minimum history.
        derived_anchor: `latest`, `day` or `month_end`, to derive the anchor from the latest review
            instead. If no review has a valid date, the reports are empty.
        with_deliveries: Whether to include valid reviews from the delivery feed.

    Returns:
        Each row of each stored report as `report`, `group_key`, `anchor`, `rank` and `value`.
    """
    export = Export.of(spark, raw)
    reviews = _select_report_reviews(export, with_deliveries)
    anchor = find_anchor(reviews, derived_anchor) if derived_anchor else rules.anchor
    rules = rules.at(anchor or rules.anchor)

    def export_report(report: _Report) -> DataFrame:
        report_df = report.rows.filter(F.lit(anchor is not None))
        stored_df = common.export_csv(
            report_df, child(output_dir, f"{report.name}.csv")
        )
        return stored_df.select(
            F.lit(report.name).alias("report"),
            F.coalesce(F.col(report.key).cast("string"), F.lit("")).alias("group_key"),
            timestamp_literal(rules.anchor).alias("anchor"),
            (F.col("rank") if "rank" in report_df.columns else F.lit(None))
            .cast("int")
            .alias("rank"),
            F.col(report.value).cast("double").alias("value"),
        )

    reports = _build_reports(export.businesses(), reviews, rules)
    overview_dfs = common.run_concurrently(
        spark, *(partial(export_report, report) for report in reports)
    )
    settings = {**asdict(rules), "anchor": anchor, "with_deliveries": with_deliveries}
    settings.update(
        {
            f"field {name}": source_name
            for name, source_name in export.field_names.items()
        }
    )
    settings_df = create_literal_df(
        spark,
        zip(settings, map(str, settings.values())),
        build_schema(name=STRING, value=STRING),
    )
    common.export_csv(
        common.report("setting", settings_df).coalesce(1),
        child(output_dir, SETTINGS_FILE),
    )
    return union_by_name(overview_dfs)


def _select_report_reviews(export: Export, with_deliveries: bool) -> DataFrame:
    """Select the review columns for the reports, materializing parsed input to avoid reparsing."""
    reviews = export.reviews().select(*_REVIEW_COLUMNS)
    if export.is_json("reviews"):
        reviews = materialize(reviews)
    if with_deliveries:
        delivered_reviews = feed.select_valid_reviews(feed.parse_lines(export.feed()))
        reviews = reviews.union(materialize(delivered_reviews.select(*_REVIEW_COLUMNS)))
    return reviews


def _build_reports(
    listings: DataFrame, reviews: DataFrame, rules: ChurnRules
) -> list[_Report]:
    totals = businesses.business_totals(reviews, rules)
    profile = materialize(businesses.flag_listings(listings, totals, rules))
    # An anchor before the default start month produces empty backfills.
    start = min(backfill.DEFAULT_START, rules.anchor.date())
    in_backfill_range = F.col("as_of") >= backfill.DEFAULT_START
    monthly_churn = backfill.monthly_user_churn(reviews, start, rules).filter(
        in_backfill_range
    )
    monthly_flags = backfill.monthly_business_flags(
        listings, reviews, start, rules
    ).filter(in_backfill_range)
    states = business_reports.top_states_by_churned(profile)
    categories = business_reports.top_categories(profile)
    watchlist = businesses.decline_watchlist(profile)
    return [
        _Report("top_states_by_churned", states, "state", "churned"),
        _Report("top_churned_categories", categories, "main_cat", "churned"),
        _Report("rating_decline_watchlist", watchlist, "business_id", "star_drop"),
        _Report("monthly_user_churn_backfill", monthly_churn, "as_of", "churn_rate"),
        _Report("monthly_business_flag_backfill", monthly_flags, "as_of", "flagged"),
    ]
