"""Data quality checks for the raw tables. They scan every row and report failures without raising."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import is_valid_rating, zero_if_missing, total
from ebbwatch.functions.text import is_state_code
from ebbwatch.functions.times import month_end, parse_time
from ebbwatch.operators.fields import null_rates
from ebbwatch.operators.lookup import lookup_join
from ebbwatch.operators.shapes import union_by_name

# Preflight row count column for each table other than reviews.
_ROW_COUNT_COLUMNS = {
    "businesses": "business_rows",
    "user_accounts": "user_rows",
    "tips": "tip_rows",
    "checkins": "checkin_rows",
}


def review_quality_aggregates(review_time: Column) -> list[Column]:
    """Return aggregates for the review date range and the counts of invalid dates and ratings."""
    return [
        F.min(review_time).alias("first_date"),
        F.max(review_time).alias("last_date"),
        F.count_if(review_time.isNull()).alias("bad_dates"),
        F.count_if(~is_valid_rating(F.col("stars"))).alias("bad_stars"),
    ]


def audit(profile: DataFrame, reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each table's row count, field with the highest null rate, and check results.

    `profile` is the output of `profile_fields`; `reviews` and `businesses` are the full raw
    records. Only an out-of-range rating fails a table, since downstream stages handle invalid
    dates and state codes.
    """
    review_checks = review_quality_aggregates(parse_time(F.col("date")))
    invalid_state_count = F.count_if(~is_state_code(F.col("state"))).alias("bad_states")
    metrics = union_by_name(
        [
            profile.select("table_name", "records"),
            null_rates(profile, k=1),
            reviews.agg(F.lit("reviews").alias("table_name"), *review_checks),
            businesses.agg(
                F.lit("businesses").alias("table_name"), invalid_state_count
            ),
        ]
    )
    # Each union input populates different columns, so max() merges them into one row per table.
    max_exprs = (
        F.max(name).alias(name) for name in metrics.columns if name != "table_name"
    )
    return (
        metrics.groupBy("table_name")
        .agg(*max_exprs)
        .select(
            "table_name",
            F.col("records").alias("row_count"),
            F.col("column_name").alias("worst_column"),
            F.col("null_rate").alias("worst_null_rate"),
            "first_date",
            "last_date",
            "bad_dates",
            "bad_stars",
            "bad_states",
            (zero_if_missing(F.col("bad_stars")) == 0).alias("passed"),
        )
    )


def preflight(
    reviews: DataFrame, tables: Mapping[str, DataFrame], business_fields: DataFrame
) -> DataFrame:
    """Return one row with an export's row counts, date range, anchor date and orphan review count.

    Args:
        reviews: The reviews table.
        tables: The four other raw tables, keyed by name.
        business_fields: The field names (`field`) found in the business files. If the files have
            no records, the declared schema is reported instead.
    """
    review_stats = _summarize_reviews_by_business(reviews, tables["businesses"]).agg(
        total("review_rows").alias("review_rows"),
        F.min("date_first").alias("first_date"),
        F.max("date_last").alias("last_date"),
        total(F.when(~F.col("listed"), F.col("review_rows"))).alias("orphan_reviews"),
    )
    row_counts = (
        tables[table].agg(F.count("*").alias(name))
        for table, name in _ROW_COUNT_COLUMNS.items()
    )
    declared_fields = F.lit(tables["businesses"].columns)
    field_names = F.when(F.count("*") > 0, F.collect_list("field")).otherwise(
        declared_fields
    )
    business_columns = F.array_join(F.sort_array(field_names), ",").alias(
        "business_columns"
    )
    # Each union input is one row with different columns, so max() merges them into a single row.
    metrics = union_by_name(
        [review_stats, *row_counts, business_fields.agg(business_columns)]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns)).select(
        "business_rows",
        "user_rows",
        "review_rows",
        "tip_rows",
        "checkin_rows",
        "first_date",
        "last_date",
        month_end(F.col("last_date")).alias("anchor_date"),
        "orphan_reviews",
        (F.col("orphan_reviews") == 0).alias("linked"),
        "business_columns",
    )


def invalid_state_codes(businesses: DataFrame) -> DataFrame:
    """Return each non-standard `state` value, including null, with its `business_count`."""
    return (
        businesses.filter(~is_state_code(F.col("state")))
        .groupBy("state")
        .agg(F.count("*").alias("business_count"))
    )


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the review count and date range for each unmatched `business_id`, including null."""
    return (
        _summarize_reviews_by_business(reviews, businesses)
        .filter(~F.col("listed"))
        .drop("listed")
    )


def find_invalid_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each review with an invalid rating, an invalid date or an unknown business.

    `copies` is the number of invalid rows with that `review_id`.
    """
    flagged = reviews.select(
        "review_id",
        "business_id",
        (~is_valid_rating(F.col("stars"))).alias("bad_stars"),
        F.col("date").isNull().alias("bad_date"),
    )
    error_flags = ("bad_stars", "bad_date", "unknown_business")
    return (
        lookup_join(
            flagged,
            _listed_business_ids(businesses),
            "business_id",
            spread_by="review_id",
        )
        .withColumn("unknown_business", F.col("listed").isNull())
        .filter(F.greatest(*error_flags))
        .groupBy("review_id")
        .agg(
            F.count("*").alias("copies"),
            *(F.bool_or(flag).alias(flag) for flag in error_flags),
        )
    )


def with_listed_flag(summaries: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add `listed` to rows aggregated by `business_id`: whether the id exists in `businesses`."""
    joined = summaries.join(_listed_business_ids(businesses), "business_id", "left")
    return joined.withColumn("listed", F.col("listed").isNotNull())


def _listed_business_ids(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", F.lit(True).alias("listed"))


def _summarize_reviews_by_business(
    reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    review_stats = reviews.groupBy("business_id").agg(
        F.count("*").alias("review_rows"),
        F.min("date").alias("date_first"),
        F.max("date").alias("date_last"),
    )
    return with_listed_flag(review_stats, businesses)
