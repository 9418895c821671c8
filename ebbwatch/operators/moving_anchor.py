"""Incrementally update stored labels and flags to a later anchor using only new reviews.

When the anchor advances, a status can change without any new review. Each business row records
when its next refresh is due, so rows that are not due can be skipped. Only changed rows are
returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbwatch.functions.numbers import zero_if_missing, total
from ebbwatch.functions.times import day_start, subtract_days, timestamp_literal
from ebbwatch.operators.businesses import (
    aggregate_by_business,
    with_flags,
    with_mean_ratings,
)
from ebbwatch.operators.users import user_labels, with_churn_label
from ebbwatch.settings import ChurnRules
from ebbwatch.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)

# `first_label` is the label at the first anchor; it is null for users first seen later.
USER_STATUS = build_schema(
    user_id=STRING, last_review_date=TIMESTAMP_NTZ, first_label=INT, churn_label=INT
)

# `recent_days` holds daily review totals for the recent window, so expired days can be evicted.
# Without new reviews, the row is unchanged for every anchor up to `settled_until`.
BUSINESS_STATUS = build_schema(
    business_id=STRING,
    listed=BOOLEAN,
    is_open=INT,
    settled_until=TIMESTAMP_NTZ,
    date_last=TIMESTAMP_NTZ,
    cnt_hist=LONG,
    cnt_recent=LONG,
    review_total=LONG,
    star_total=DOUBLE,
    recent_days=ArrayType(build_schema(day=TIMESTAMP_NTZ, reviews=LONG, stars=DOUBLE)),
    star_hist=DOUBLE,
    star_recent=DOUBLE,
    no_review_recent=BOOLEAN,
    rating_drop=BOOLEAN,
    churn_flag=BOOLEAN,
)


def initial_user_status(reviews: DataFrame, rules: ChurnRules) -> DataFrame:
    """Build the `USER_STATUS` row of every user at the first anchor."""
    return user_labels(reviews, rules).withColumn("first_label", F.col("churn_label"))


def user_status_updates(
    stored: DataFrame, reviews: DataFrame, rules: ChurnRules
) -> DataFrame:
    """Return new or changed `USER_STATUS` rows after applying `reviews`, as of `rules.anchor`.

    Reapplying reviews is idempotent, since only the latest date is used.
    """
    tracked_cols = ("last_review_date", "churn_label")
    merged = _join_stored_and_new(
        stored, user_labels(reviews, rules), "user_id"
    ).select(
        "user_id",
        F.greatest("stored.last_review_date", "new.last_review_date").alias(
            "last_review_date"
        ),
        "first_label",
        _stored_values_struct(tracked_cols),
    )
    return with_churn_label(merged, rules).filter(_has_changed(tracked_cols))


def label_changes(status: DataFrame) -> DataFrame:
    """Return the users who are `new`, have `churned` or have `returned` since the first anchor."""
    old_label = F.col("first_label")
    new_label = F.col("churn_label")
    change_type = (
        F.when(old_label.isNull(), "new")
        .when(new_label == 1, "churned")
        .otherwise("returned")
    )
    return status.filter(~old_label.eqNullSafe(new_label)).select(
        "user_id",
        old_label.alias("old_label"),
        new_label.alias("new_label"),
        change_type.alias("change"),
        "last_review_date",
    )


def totals_with_recent_days(
    reviews: DataFrame, rules: ChurnRules, within: Sequence[str] = ()
) -> DataFrame:
    """Compute per-business totals that can be used at `rules.anchor` or any later anchor.

    Anchors must fall on midnight, because recent reviews are aggregated by day.
    """
    day = F.when(
        F.col("date") >= timestamp_literal(rules.recent_cutoff),
        day_start(F.col("date")),
    )
    daily_totals = aggregate_by_business(
        reviews.withColumn("day", day),
        F.max("date").alias("date"),
        F.count("*").alias("reviews"),
        total("stars").alias("stars"),
        within=[*within, "day"],
    )
    # The array is bounded to one entry per recent calendar day, regardless of review volume.
    daily_entry = F.when(F.col("day").isNotNull(), F.struct("day", "reviews", "stars"))
    return aggregate_by_business(
        daily_totals,
        F.max("date").alias("date_last"),
        F.sum("reviews").alias("review_total"),
        F.sum("stars").alias("star_total"),
        F.collect_list(daily_entry).alias("recent_days"),
        within=within,
    )


def is_status_refresh_due(previous_anchor: datetime, anchor: datetime) -> Column:
    """Return whether a `BUSINESS_STATUS` row changes between two anchors without new reviews."""
    return (F.col("settled_until") >= timestamp_literal(previous_anchor)) & (
        F.col("settled_until") < timestamp_literal(anchor)
    )


def changed_business_status(
    stored: DataFrame,
    new: DataFrame,
    rules: ChurnRules,
    businesses: DataFrame | None = None,
) -> DataFrame:
    """Return the `BUSINESS_STATUS` rows that change after merging `new`, as of `rules.anchor`.

    `new` comes from `totals_with_recent_days`, and the anchor must be no earlier than that of
    `stored`. Unlisted businesses are tracked too, so their history is available if listed later.
    If `businesses` is omitted, the stored listing attributes are reused.
    """
    tracked_cols = (
        "listed",
        "is_open",
        "cnt_hist",
        "cnt_recent",
        "no_review_recent",
        "churn_flag",
    )
    all_days = F.flatten(
        F.array_compact(F.array("stored.recent_days", "new.recent_days"))
    )
    window_start = timestamp_literal(rules.recent_cutoff)
    totals = _join_stored_and_new(stored, new, "business_id").select(
        "business_id",
        F.greatest("stored.date_last", "new.date_last").alias("date_last"),
        *(
            (
                zero_if_missing(F.col(f"stored.{name}"))
                + zero_if_missing(F.col(f"new.{name}"))
            ).alias(name)
            for name in ("review_total", "star_total")
        ),
        F.filter(all_days, lambda entry: entry["day"] >= window_start).alias(
            "recent_days"
        ),
        _stored_values_struct(tracked_cols),
    )
    is_reviewed = F.col("review_total") > 0
    if businesses is None:
        enriched_totals = totals.select("*", "before.listed", "before.is_open")
    else:
        listings = businesses.select(
            "business_id", "is_open", F.lit(True).alias("listed")
        )
        enriched_totals = totals.join(listings, "business_id", "full")
    stats = enriched_totals.withColumns(
        {
            "listed": F.coalesce("listed", F.lit(False)),
            "cnt_hist": F.when(is_reviewed, F.col("review_total")),
            "cnt_recent": F.when(is_reviewed, _sum_recent_days("reviews", "long")),
            "sum_hist": F.col("star_total"),
            "sum_recent": _sum_recent_days("stars", "double"),
        }
    )
    oldest_day_expires_at = subtract_days(
        F.array_min("recent_days.day"), -rules.recent_days
    )
    inactive_after = subtract_days(F.col("date_last"), -rules.inactivity_days)
    settled_until = F.least(
        oldest_day_expires_at, F.when(~F.col("no_review_recent"), inactive_after)
    )
    flagged = with_flags(with_mean_ratings(stats), rules)
    return flagged.filter(_has_changed(tracked_cols)).withColumn(
        "settled_until", settled_until
    )


def select_listed_business_flags(status: DataFrame) -> DataFrame:
    """Select review statistics and flags for the listed businesses in a `BUSINESS_STATUS` table."""
    internal_cols = (
        "listed",
        "is_open",
        "settled_until",
        "review_total",
        "star_total",
        "recent_days",
    )
    return status.filter("listed").drop(*internal_cols)


def _join_stored_and_new(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    return stored.alias("stored").join(new.alias("new"), key, "full")


def _stored_values_struct(tracked_cols: Sequence[str]) -> Column:
    return F.struct(*(f"stored.{name}" for name in tracked_cols)).alias("before")


def _has_changed(tracked_cols: Sequence[str]) -> Column:
    return ~F.struct(*tracked_cols).eqNullSafe(F.col("before"))


def _sum_recent_days(field: str, kind: str) -> Column:
    return F.aggregate(
        f"recent_days.{field}", F.lit(0).cast(kind), lambda acc, x: acc + x
    )
