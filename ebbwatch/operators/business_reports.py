"""Aggregate reports on the business profile. A business is churned if `churn_flag` is true.

Totals include closed and unreviewed businesses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide
from ebbwatch.functions.text import main_category
from ebbwatch.functions.times import month_index, month_start
from ebbwatch.operators.businesses import is_open
from ebbwatch.operators.ordering import Ordering, top_k
from ebbwatch.operators.shapes import churn_rates, sum_by_label


def flag_totals(profile: DataFrame) -> DataFrame:
    """Return one row with counts of total, open, quiet, declining and flagged businesses."""
    return profile.agg(
        F.count("*").alias("total_business"),
        F.count_if(is_open()).alias("open_business"),
        F.count_if("no_review_recent").alias("quiet"),
        F.count_if("rating_drop").alias("declining"),
        F.count_if("churn_flag").alias("flagged"),
    )


def churn_by_category(profile: DataFrame) -> DataFrame:
    """Return the business count, churned count and churn rate per main category."""
    return _flag_rates(profile, _main_cat())


def churn_by_state(profile: DataFrame) -> DataFrame:
    """Return the business count, churned count and churn rate per state."""
    return _flag_rates(profile, "state")


def churn_by_state_and_category(profile: DataFrame) -> DataFrame:
    """Return the business count, churned count and churn rate per state and main category."""
    return _flag_rates(profile, "state", _main_cat())


def churn_by_open_year(profile: DataFrame) -> DataFrame:
    """Return churn per opening-year cohort, using the year of a business's first dated review."""
    dated_df = profile.filter(F.col("date_first").isNotNull())
    return _flag_rates(dated_df, F.year("date_first").alias("open_year"), size="total")


def churn_timeline(profile: DataFrame) -> DataFrame:
    """Count churned businesses by month of last review, zero-filled to full calendar years."""
    counts = (
        profile.filter("churn_flag")
        .groupBy(month_index(F.col("date_last")).alias("own"))
        .count()
    )
    # There is at most one row per calendar month. Each is expanded to fill the gap that follows it.
    month_window = Window.orderBy("own")
    churn_month = F.col("own")
    year_start = churn_month - churn_month % 12
    spans = counts.withColumns(
        {
            "start": F.when(
                F.lag(churn_month).over(month_window).isNull(), year_start
            ).otherwise(churn_month),
            "end": F.coalesce(F.lead(churn_month).over(month_window), year_start + 12)
            - 1,
        }
    )
    month_idx = F.col("number")
    return spans.withColumn("number", F.explode(F.sequence("start", "end"))).select(
        F.year(month_start(month_idx)).alias("year"),
        F.month(month_start(month_idx)).alias("month"),
        F.when(month_idx == churn_month, F.col("count"))
        .otherwise(0)
        .alias("churned_count"),
    )


def top_states_by_churned(profile: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` states by churned business count, excluding states with none."""
    counts = (
        profile.filter("churn_flag").groupBy("state").agg(F.count("*").alias("churned"))
    )
    return top_k(counts, k, F.desc("churned"), "state")


def top_states_by_rate(profile: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` states by churn rate, with no minimum business count."""
    return top_k(churn_by_state(profile), k, F.desc("churn_rate"), "state")


def top_categories(profile: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` main categories by churned business count."""
    return top_k(churn_by_category(profile), k, F.desc("churned"), "main_cat")


def latest_cohorts(profile: DataFrame, k: int = 5) -> DataFrame:
    """Return churn for the `k` most recent cohorts."""
    return top_k(churn_by_open_year(profile), k, F.desc("open_year"))


def category_concentration(profile: DataFrame) -> DataFrame:
    """Rank main categories by descending churned count, with their share and cumulative share."""
    counts = (
        profile.filter("churn_flag")
        .groupBy(_main_cat())
        .agg(F.count("*").alias("churned"))
    )
    by_churned_desc = Ordering(F.desc("churned"), "main_cat")
    categories = counts.withColumn("categories", F.lit(1))
    return by_churned_desc.running_totals(categories, "categories", "churned").select(
        "main_cat",
        F.col("running_categories").cast("int").alias("rank"),
        "churned",
        safe_divide(F.col("churned"), F.col("total_churned")).alias("share"),
        safe_divide(F.col("running_churned"), F.col("total_churned")).alias(
            "cumulative_share"
        ),
    )


def compare_old_and_new_cohorts(
    profile: DataFrame, split_year: int = 2015
) -> DataFrame:
    """Compare churn for businesses opened before and since `split_year`, relative to the latter."""
    older_label = f"before_{split_year}"
    newer_label = f"from_{split_year}"
    year = F.year("date_first")
    cohort = F.when(year < split_year, older_label).when(
        year >= split_year, newer_label
    )
    cohort_rates = sum_by_label(
        profile.withColumn("cohort", cohort),
        "cohort",
        (older_label, newer_label),
        total=F.lit(1),
        churned=F.col("churn_flag"),
    ).withColumn("churn_rate", safe_divide(F.col("churned"), F.col("total")))
    rate = F.col("churn_rate")
    newer_rate = F.max(F.when(F.col("cohort") == newer_label, rate)).over(
        Window.partitionBy()
    )
    return cohort_rates.withColumn("rate_ratio", safe_divide(rate, newer_rate))


def _main_cat() -> Column:
    return main_category(F.col("categories")).alias("main_cat")


def _flag_rates(
    profile: DataFrame, *group_cols: Column | str, size: str = "total_business"
) -> DataFrame:
    return churn_rates(profile, *group_cols, churned=F.col("churn_flag"), size=size)
