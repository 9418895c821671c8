"""Business-level tables and the rules that flag a business as churned.

There are two rules. The profile rule flags open businesses that are both inactive and declining.
The simpler inactivity rule checks only whether a business is inactive.

Reviews are always aggregated per business before they are joined to the listings, so popular
businesses do not skew the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide, total
from ebbwatch.functions.text import (
    clean_state,
    count_parts,
    main_category,
    state_or_unknown,
)
from ebbwatch.functions.times import (
    calendar_days_between,
    timestamp_literal,
    parse_time,
    is_before,
)
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources import schemas

# Delimiter between the timestamps in a check-in list.
CHECKIN_SEPARATOR = ", "

# Possible outcomes for a business under the two rules, in evaluation order.
RULE_OUTCOMES = (
    "unreviewed",
    "active",
    "inactive_unlisted",
    "inactive_not_open",
    "inactive_short_history",
    "flagged",
)


def aggregate_by_business(
    reviews: DataFrame, *agg_exprs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate reviews by non-null `business_id` and any extra grouping columns in `within`."""
    valid_reviews = reviews.filter(F.col("business_id").isNotNull())
    return valid_reviews.groupBy("business_id", *within).agg(*agg_exprs)


def business_totals(
    reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Compute per-business totals that `merge_business_totals` can merge incrementally.

    The all-time (`hist`) totals include recent and undated reviews. `reviews` may be a streaming
    DataFrame.
    """
    is_recent = F.col("date") >= timestamp_literal(rules.recent_cutoff)
    return aggregate_by_business(
        reviews,
        F.min("date").alias("date_first"),
        F.max("date").alias("date_last"),
        F.count("*").alias("cnt_hist"),
        F.count_if(is_recent).alias("cnt_recent"),
        total("stars").alias("sum_hist"),
        total(F.when(is_recent, F.col("stars"))).alias("sum_recent"),
        within=within,
    )


def merge_business_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial `business_totals` aggregates into one row per business."""
    additive_cols = ("cnt_hist", "cnt_recent", "sum_hist", "sum_recent")
    return aggregate_by_business(
        partial_totals,
        F.min("date_first").alias("date_first"),
        F.max("date_last").alias("date_last"),
        *(F.sum(name).alias(name) for name in additive_cols),
    )


def with_mean_ratings(totals: DataFrame) -> DataFrame:
    """Replace the star sums with mean ratings, counting a review without stars as 0."""
    return totals.withColumns(
        {
            "star_hist": safe_divide(F.col("sum_hist"), F.col("cnt_hist")),
            "star_recent": safe_divide(F.col("sum_recent"), F.col("cnt_recent")),
        }
    ).drop("sum_hist", "sum_recent")


def is_open() -> Column:
    """Return whether the business is listed as open, treating null as false."""
    return F.col("is_open").eqNullSafe(1)


def with_flags(
    stats: DataFrame, rules: ChurnRules, cutoff: Column | None = None
) -> DataFrame:
    """Add three non-null flags to a DataFrame with mean ratings and `is_open`.

    `no_review_recent` marks an inactive business. `rating_drop` marks one with enough history whose
    recent reviews are clearly worse, or absent. `churn_flag` marks an open business with both.
    `cutoff` overrides `rules.cutoff` when each row has its own anchor.
    """
    is_inactive = is_before(
        F.col("date_last"),
        timestamp_literal(rules.cutoff) if cutoff is None else cutoff,
    )
    has_history = F.coalesce(F.col("cnt_hist") >= rules.min_history, F.lit(False))
    rating_dropped = F.col("star_recent") + rules.rating_drop < F.col("star_hist")
    is_declining = has_history & F.coalesce(
        (F.col("cnt_recent") == 0) | rating_dropped, F.lit(False)
    )
    # If the recent window lies within the inactivity window, an inactive business has no recent
    # reviews. Its ratings are then irrelevant, so reports that need only `churn_flag` prune them.
    is_declining_if_inactive = (
        has_history if rules.recent_days <= rules.inactivity_days else is_declining
    )
    return stats.withColumns(
        {
            "no_review_recent": is_inactive,
            "rating_drop": is_declining,
            "churn_flag": is_open() & is_inactive & is_declining_if_inactive,
        }
    )


def flag_listings(
    businesses: DataFrame, totals: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return every listing with a normalized state code, review statistics and flags.

    Unreviewed listings have null statistics and false flags. Unlisted businesses are ignored.
    """
    listings = businesses.withColumn("state", clean_state(F.col("state")))
    return with_flags(
        listings.join(with_mean_ratings(totals), "business_id", "left"), rules
    )


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Count check-ins per business. The count is null if all its check-in lists are null."""
    checkin_count = count_parts(F.col("date"), CHECKIN_SEPARATOR)
    return checkins.groupBy("business_id").agg(
        F.sum(checkin_count).alias("checkins_total")
    )


def business_profile(
    businesses: DataFrame,
    reviews: DataFrame,
    checkins: DataFrame,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the profile of every listing: attributes, review statistics, check-ins and flags."""
    return (
        flag_listings(businesses, business_totals(reviews, rules), rules)
        .join(checkin_totals(checkins), "business_id", "left")
        .select(*schemas.BUSINESS_PROFILE.names)
    )


def flagged_businesses(
    profile: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return businesses with `churn_flag` set and their days of inactivity as of the anchor."""
    return profile.filter("churn_flag").select(
        "business_id",
        "name",
        "city",
        "state",
        main_category(F.col("categories")).alias("main_cat"),
        "date_last",
        calendar_days_between(
            F.col("date_last"), timestamp_literal(rules.anchor)
        ).alias("quiet_days"),
        "cnt_hist",
        "star_hist",
    )


def decline_watchlist(profile: DataFrame) -> DataFrame:
    """Return open businesses with a rating drop that still get reviews and so are not flagged."""
    return profile.filter(
        is_open() & F.col("rating_drop") & (F.col("cnt_recent") > 0)
    ).select(
        "business_id",
        "name",
        "state",
        "cnt_hist",
        "cnt_recent",
        "star_hist",
        "star_recent",
        (F.col("star_hist") - F.col("star_recent")).alias("star_drop"),
    )


def flag_decline_by_last_reviews(
    businesses: DataFrame,
    reviews: DataFrame,
    rules: ChurnRules = DEFAULT_RULES,
    last_n: int = 5,
) -> DataFrame:
    """Flag each listing's rating decline using its latest `last_n` reviews, regardless of age.

    Unlike the profile, this detects whether a business was declining before it became inactive.
    Only dated reviews with stars count, and a listing needs `rules.min_history` of them.
    """
    rated_reviews = reviews.filter(F.col("stars").isNotNull())
    mean_dated_stars = F.avg(F.when(F.col("date").isNotNull(), F.col("stars")))
    history = aggregate_by_business(
        rated_reviews,
        F.count("date").alias("rated_reviews"),
        F.max("date").alias("date_last"),
        mean_dated_stars.alias("star_hist"),
    ).filter(F.col("rated_reviews") >= rules.min_history)

    # Spark also applies this limit within each input partition, so at most `last_n` rows per
    # business and partition are shuffled.
    recency_window = Window.partitionBy("business_id").orderBy(
        F.desc("date"), F.desc("review_id")
    )
    recency_rank = F.row_number().over(recency_window)
    latest_reviews = rated_reviews.withColumn("age", recency_rank).filter(
        F.col("age") <= last_n
    )

    # Round so that floating-point error does not exclude a drop exactly at the threshold.
    rating_drop = F.round(F.col("star_hist") - F.col("star_last"), 9)
    return (
        history.join(
            aggregate_by_business(latest_reviews, mean_dated_stars.alias("star_last")),
            "business_id",
        )
        .join(businesses.select("business_id"), "business_id")
        .withColumn(
            "quiet", is_before(F.col("date_last"), timestamp_literal(rules.cutoff))
        )
        .withColumn("declining", rating_drop >= rules.rating_drop)
        .withColumn("flagged", F.col("quiet") & F.col("declining"))
    )


def business_inactivity(
    businesses: DataFrame, reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Return every reviewed business, listed or not, with `churned` set to 1 if it is inactive.

    State codes are not normalized. The `open_date` column of `businesses` is optional;
    `has_open_date` indicates whether the listing had a value, even an unparseable one.
    """
    if "open_date" not in businesses.columns:
        businesses = businesses.withColumn("open_date", F.lit(None).cast("string"))
    return (
        business_totals(reviews, rules)
        .join(businesses, "business_id", "left")
        .select(
            "business_id",
            F.col("date_first").alias("first_review_date"),
            F.col("date_last").alias("last_review_date"),
            is_before(F.col("date_last"), timestamp_literal(rules.cutoff))
            .cast("int")
            .alias("churned"),
            state_or_unknown(F.col("state")).alias("state"),
            main_category(F.col("categories")).alias("main_cat"),
            "is_open",
            "review_count",
            "stars",
            parse_time(F.col("open_date")).alias("open_date"),
            F.col("open_date").isNotNull().alias("has_open_date"),
        )
    )


def rule_outcomes(
    businesses: DataFrame, reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each listed or reviewed business the first matching outcome in `RULE_OUTCOMES`.

    The `inactive_` outcomes explain why the profile rule does not flag an inactive business.
    """
    if rules.recent_days > rules.inactivity_days:
        raise ValueError(
            "the rules can be reconciled only if recent_days <= inactivity_days"
        )
    conditions = (
        F.col("cnt_hist").isNull(),
        ~is_before(F.col("date_last"), timestamp_literal(rules.cutoff)),
        F.col("listed").isNull(),
        ~is_open(),
        F.col("cnt_hist") < rules.min_history,
        F.lit(True),
    )
    outcome = F.coalesce(
        *(F.when(condition, name) for condition, name in zip(conditions, RULE_OUTCOMES))
    )
    return (
        businesses.select("business_id", "is_open", F.lit(True).alias("listed"))
        .join(business_totals(reviews, rules), "business_id", "full")
        .select("business_id", outcome.alias("outcome"))
    )
