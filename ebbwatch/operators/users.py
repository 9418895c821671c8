"""Churn labels and feature tables with one row per user.

Each table needs one aggregation over the reviews. Spark partially aggregates before the shuffle,
so even a heavily skewed `user_id` contributes only one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import zero_if_missing, safe_divide, total
from ebbwatch.functions.text import count_parts, count_list_entries
from ebbwatch.functions.times import (
    calendar_years_since,
    timestamp_literal,
    parse_time,
    is_before,
)
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources import schemas

VOTE_COLUMNS = ("useful", "funny", "cool")
VOTE_SUM_COLUMNS = tuple(f"{vote}_sum" for vote in VOTE_COLUMNS)

# Delimiters for the `friends` and `elite` list columns of the accounts table.
FRIEND_SEPARATOR = ", "
ELITE_SEPARATOR = ","


def aggregate_by_user(
    reviews: DataFrame, *measures: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate reviews by `user_id` and any additional grouping columns in `within`.

    Reviews with a null `user_id` are excluded.
    """
    return (
        reviews.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", *within)
        .agg(*measures)
    )


def activity_aggregates() -> list[Column]:
    """Return aggregates for a group's first review date, last review date and review count."""
    return [
        F.min("date").alias("first_review_date"),
        F.max("date").alias("last_review_date"),
        F.count("*").alias("review_cnt"),
    ]


def churn_label(cutoff: Column) -> Column:
    """Return 1 if `last_review_date` is strictly before `cutoff`; 0 otherwise or if either is null."""
    return is_before(F.col("last_review_date"), cutoff).cast("int")


def with_churn_label(users: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Add `churn_label` to a DataFrame with a `last_review_date` column."""
    return users.withColumn("churn_label", churn_label(timestamp_literal(rules.cutoff)))


def user_labels(reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Return each user's first and last review timestamps, review count and churn label."""
    return with_churn_label(aggregate_by_user(reviews, *activity_aggregates()), rules)


def user_review_lengths(
    reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return `user_labels` plus `mean_length`, the user's mean review length in characters."""
    mean_length = F.avg(F.length("text")).alias("mean_length")
    return with_churn_label(
        aggregate_by_user(reviews, *activity_aggregates(), mean_length), rules
    )


def with_review_count(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the site-reported lifetime `review_count`, which is null for users without an account."""
    return users.join(accounts.select("user_id", "review_count"), "user_id", "left")


def user_totals(reviews: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute per-user totals that can be updated incrementally with `merge_user_totals`.

    `stars_scatter` is the sum of squared deviations from the mean rating.
    """
    return aggregate_by_user(
        reviews,
        *activity_aggregates(),
        *(
            total(F.col(vote).cast(schemas.WIDE_DECIMAL)).alias(f"{vote}_sum")
            for vote in VOTE_COLUMNS
        ),
        total(F.length("text")).alias("text_chars"),
        F.count("stars").alias("stars_count"),
        total("stars").alias("stars_sum"),
        zero_if_missing(F.var_pop("stars") * F.count("stars")).alias("stars_scatter"),
        within=within,
    )


def merge_user_totals(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge a few partial `user_totals` rows per user into overall totals, adding any `extra_aggs`.

    The merged `stars_scatter` is the sum of the within-group and between-group squared deviations.
    Unlike a raw sum of squares, this is numerically stable when ratings have low variance.
    """
    rating_count = F.col("stars_count")
    window = Window.partitionBy("user_id")
    overall_mean = safe_divide(
        F.sum("stars_sum").over(window), F.sum(rating_count).over(window)
    )
    mean_delta = zero_if_missing(
        safe_divide(F.col("stars_sum"), rating_count) - overall_mean
    )
    sum_cols = (
        "review_cnt",
        *VOTE_SUM_COLUMNS,
        "text_chars",
        "stars_count",
        "stars_sum",
        "stars_scatter",
    )
    return aggregate_by_user(
        partial_totals.withColumn(
            "stars_scatter", F.col("stars_scatter") + rating_count * mean_delta**2
        ),
        F.min("first_review_date").alias("first_review_date"),
        F.max("last_review_date").alias("last_review_date"),
        *(F.sum(name).alias(name) for name in sum_cols),
        *extra_aggs,
    )


def user_behaviour(totals: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Derive vote, rating and text length features from `user_totals`; undefined values are null.

    `avg_len` is the total text length divided by the number of rated reviews. `rating_std` is the
    standard error of the mean rating, so it decreases with more reviews. Vote sums that overflow
    64 bits are null. `extra_cols` are passed through from `totals`.
    """
    rating_count = F.col("stars_count")
    return totals.select(
        "user_id",
        "last_review_date",
        "review_cnt",
        *(F.col(name).try_cast("long") for name in VOTE_SUM_COLUMNS),
        "stars_count",
        safe_divide(F.col("stars_sum"), rating_count).alias("stars_mean"),
        safe_divide(F.col("text_chars"), rating_count).alias("avg_len"),
        F.sqrt(
            safe_divide(
                safe_divide(F.col("stars_scatter"), rating_count - 1), rating_count
            )
        ).alias("rating_std"),
        *extra_cols,
    )


def account_features(
    accounts: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute social, elite status and tenure features for each account.

    `friends_count` and `elite_years` count delimited tokens, so an empty list counts as 1.
    `friends_listed` and `elite_listed` count an empty list as 0.
    """
    friends, elite = F.col("friends"), F.col("elite")
    return accounts.select(
        "user_id",
        "review_count",
        "average_stars",
        "fans",
        *VOTE_COLUMNS,
        F.coalesce(count_parts(friends, FRIEND_SEPARATOR), F.lit(1)).alias(
            "friends_count"
        ),
        zero_if_missing(count_parts(elite, ELITE_SEPARATOR)).alias("elite_years"),
        count_list_entries(friends, FRIEND_SEPARATOR).alias("friends_listed"),
        count_list_entries(elite, ELITE_SEPARATOR).alias("elite_listed"),
        calendar_years_since(parse_time(F.col("member_since")), rules.anchor).alias(
            "member_years"
        ),
    )


def user_features(
    reviews: DataFrame, accounts: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Build the labelled table of fifteen features per user, filling missing numbers with 0.

    The features cover the full history, including the label window, so they describe churn
    rather than predict it. To forecast churn, use `ebbwatch.operators.snapshots`.
    """
    return (
        with_churn_label(user_behaviour(user_totals(reviews)), rules)
        .join(account_features(accounts, rules), "user_id", "left")
        .select(*schemas.USER_FEATURES.names)
        .fillna(0)
    )


def compact_features(
    reviews: DataFrame, accounts: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Build a labelled table of four features that do not depend on review text.

    Missing `review_count` and `average_stars` account values are left null.
    """
    return (
        with_churn_label(user_behaviour(user_totals(reviews)), rules)
        .withColumn("review_mean_stars", zero_if_missing(F.col("stars_mean")))
        .join(
            accounts.select("user_id", "review_count", "average_stars"),
            "user_id",
            "left",
        )
        .select(*schemas.COMPACT_FEATURES.names)
    )
