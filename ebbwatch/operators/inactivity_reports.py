"""Reports for the inactivity rule, which treats every inactive business as churned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.times import month_label
from ebbwatch.operators.businesses import RULE_OUTCOMES
from ebbwatch.operators.shapes import churn_rates, sum_by_label

# Placeholder month in the timeline for businesses without a dated review.
MISSING_MONTH = "NaT"


def inactivity_by_category(inactivity: DataFrame) -> DataFrame:
    """Compute reviewed and inactive business counts and the inactivity rate per main category."""
    return _inactivity_rates(inactivity, "main_cat")


def inactivity_by_state(inactivity: DataFrame) -> DataFrame:
    """Compute reviewed and inactive business counts and the inactivity rate per raw state code."""
    return _inactivity_rates(inactivity, "state")


def inactivity_by_open_year(inactivity: DataFrame) -> DataFrame:
    """Compute reviewed and inactive business counts and the inactivity rate per opening year.

    If any business has an opening date, years come from those dates; otherwise from first
    reviews. The two are never mixed, since a first review can lag the opening by years.
    Businesses without a year are dropped.
    """

    def build_year_struct(from_listing: bool, date_col: str) -> Column:
        return F.struct(
            F.lit(from_listing).alias("from_listing"),
            F.year(date_col).alias("open_year"),
        )

    # Aggregate both date sources in one pass. The window that picks one sees two rows per year.
    year_structs = F.array(
        build_year_struct(True, "open_date"),
        build_year_struct(False, "first_review_date"),
    )
    candidates = inactivity.select(
        "churned", "has_open_date", F.inline(year_structs)
    ).filter(F.col("has_open_date") | ~F.col("from_listing"))
    return (
        _inactivity_rates(candidates, "from_listing", "open_year")
        .withColumn("chosen", F.max("from_listing").over(Window.partitionBy()))
        .filter(
            (F.col("from_listing") == F.col("chosen")) & F.col("open_year").isNotNull()
        )
        .drop("from_listing", "chosen")
    )


def last_review_timeline(inactivity: DataFrame) -> DataFrame:
    """Count all reviewed businesses, active or not, by the month of their `last_review_date`."""
    return inactivity.groupBy(
        month_label(F.col("last_review_date"), MISSING_MONTH).alias("ym")
    ).count()


def rule_agreement(outcomes: DataFrame) -> DataFrame:
    """Count businesses per outcome in a `rule_outcomes` result."""
    return sum_by_label(outcomes, "outcome", RULE_OUTCOMES, business_count=F.lit(1))


def _inactivity_rates(inactivity: DataFrame, *group_cols: str) -> DataFrame:
    return churn_rates(
        inactivity, *group_cols, churned=F.col("churned") == 1, size="total_business"
    )
