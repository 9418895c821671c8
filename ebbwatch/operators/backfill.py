"""Backfill point-in-time churn metrics as of the start of each past month.

Cross joining users or businesses with months would multiply the row count by the number of months.
A status only changes when a review enters or leaves a time window, so each entity emits just its
deltas, and the monthly metrics are the cumulative sums of those deltas.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import zero_if_missing, safe_divide, total
from ebbwatch.functions.times import day_start, subtract_days, month_index, month_start
from ebbwatch.operators.businesses import with_flags, with_mean_ratings
from ebbwatch.operators.shapes import union_by_name
from ebbwatch.operators.users import aggregate_by_user
from ebbwatch.settings import DEFAULT_RULES, ChurnRules

DEFAULT_START = date(2006, 1, 1)


def monthly_user_churn(
    reviews: DataFrame, start: date = DEFAULT_START, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Count known and churned users as of the first day of each month from `start` to the anchor.

    Each month uses only reviews dated before it. A churned user is reactivated by a new review.
    """
    months = _MonthRange(start, rules.anchor)
    span = F.struct(
        months.first_after(0).alias("seen"),
        months.first_after(rules.inactivity_days).alias("lapses"),
    )
    # Spans are deduplicated month pairs, so even the most active user has only about two per month.
    spans = F.sort_array(F.collect_set(F.when(F.col("date").isNotNull(), span))).alias(
        "spans"
    )

    active_month = F.col("span.seen")
    expiry_month = F.col("span.lapses")
    pos = F.col("place")
    next_active_month = F.get("spans", pos + 1)["seen"]
    ends_in_churn = next_active_month.isNull() | (next_active_month > expiry_month)

    def build_delta(month: Column, users: int, churned: int) -> Column:
        return F.struct(
            month.alias("month"),
            F.lit(users).alias("users"),
            F.lit(churned).alias("churned"),
        )

    deltas = F.array(
        build_delta(F.when(pos == 0, active_month), users=1, churned=0),
        build_delta(F.when(ends_in_churn, expiry_month), users=0, churned=1),
        build_delta(F.when(ends_in_churn, next_active_month), users=0, churned=-1),
    )
    return months.accumulate(
        aggregate_by_user(reviews, spans)
        .select("spans", F.posexplode("spans").alias("place", "span"))
        .select(F.inline(deltas))
    ).withColumn("churn_rate", safe_divide(F.col("churned"), F.col("users")))


def monthly_business_flags(
    businesses: DataFrame,
    reviews: DataFrame,
    start: date = DEFAULT_START,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Count reviewed, quiet, declining and flagged businesses as of the first day of each month.

    Each month uses only reviews dated before it. Business records have no history, so the current
    `is_open` value applies to every month.
    """
    months = _MonthRange(start, rules.anchor)
    transitions = {
        "seen": months.first_after(0),
        "no_longer_recent": months.first_after(rules.recent_days),
        "lapses": months.first_after(rules.inactivity_days),
    }
    # Pre-aggregate reviews with the same transition months, as they are equivalent in every month.
    # This leaves at most about three groups per business per month.
    review_groups = (
        reviews.groupBy(
            "business_id", *(month.alias(name) for name, month in transitions.items())
        )
        .agg(
            F.max("date").alias("date"),
            F.count("*").alias("reviews"),
            total("stars").alias("stars"),
        )
        .filter(F.col("date").isNotNull())
        .withColumn("turns", F.array_distinct(F.array(*transitions)))
        .repartition("business_id")
        .join(businesses.select("business_id", "is_open"), "business_id")
    )
    cutoff = subtract_days(
        day_start(month_start(F.col("month"))), rules.inactivity_days
    )
    status = with_flags(
        with_mean_ratings(_totals_at_transitions(review_groups, rules)), rules, cutoff
    )

    flags = {
        "reviewed": F.col("cnt_hist") > 0,
        "quiet": F.col("no_review_recent"),
        "declining": F.col("rating_drop"),
        "flagged": F.col("churn_flag"),
    }
    business_window = Window.partitionBy("business_id").orderBy("day")
    deltas = (
        (
            flag.cast("int") - F.lag(flag.cast("int"), default=0).over(business_window)
        ).alias(name)
        for name, flag in flags.items()
    )
    return months.accumulate(status.select("month", *deltas))


def _totals_at_transitions(review_groups: DataFrame, rules: ChurnRules) -> DataFrame:
    """Compute each business's review totals as of the start of each transition `month`.

    Review groups and month starts share one timeline per business, so each month's totals are
    window aggregates over the preceding days.
    """
    is_review_group = F.col("month").isNull()
    null_month = F.lit(None).cast("int")
    day = F.coalesce(month_start(F.col("month")), F.col("date").cast("date"))
    timeline = review_groups.withColumn(
        "month", F.explode(F.array_append("turns", null_month))
    ).select(
        "business_id",
        "is_open",
        "month",
        F.unix_date(day).alias("day"),
        *(
            F.when(is_review_group, F.col(name)).alias(name)
            for name in ("date", "reviews", "stars")
        ),
    )
    business_window = Window.partitionBy("business_id").orderBy("day")
    history_window = business_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = business_window.rangeBetween(-rules.recent_days, -1)
    return timeline.withColumns(
        {
            "date_last": F.max("date").over(history_window),
            "cnt_hist": zero_if_missing(F.sum("reviews").over(history_window)),
            "cnt_recent": zero_if_missing(F.sum("reviews").over(recent_window)),
            "sum_hist": F.sum("stars").over(history_window),
            "sum_recent": F.sum("stars").over(recent_window),
        }
    ).filter(~is_review_group)


class _MonthRange:
    """The backfill range, represented as consecutive month indices."""

    def __init__(self, start: date, end: date) -> None:
        self.first, self.last = (day.year * 12 + day.month - 1 for day in (start, end))
        if self.first > self.last:
            raise ValueError("the backfill must not start after the anchor")

    def first_after(self, days: int) -> Column:
        """Return the first month starting more than `days` days after a review; null if undated.

        Months before the backfill range are clamped to its first month, and months after it are
        clamped to the month following its last.
        """
        month = month_index(F.date_add(F.col("date").cast("date"), days)) + 1
        clamped = F.least(F.greatest(month, F.lit(self.first)), F.lit(self.last + 1))
        return F.when(F.col("date").isNotNull(), clamped)

    def accumulate(self, deltas: DataFrame) -> DataFrame:
        """Return the cumulative sums of `deltas` up to and including each month (`as_of`)."""
        measures = [name for name in deltas.columns if name != "month"]
        calendar = deltas.sparkSession.range(self.first, self.last + 1, numPartitions=1)
        cumulative_window = Window.orderBy("month").rowsBetween(
            Window.unboundedPreceding, 0
        )
        return (
            union_by_name(
                [deltas, calendar.select(F.col("id").cast("int").alias("month"))]
            )
            .filter(F.col("month") <= self.last)
            .groupBy("month")
            .agg(*(total(name).alias(name) for name in measures))
            .select(
                month_start(F.col("month")).alias("as_of"),
                *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
            )
        )
