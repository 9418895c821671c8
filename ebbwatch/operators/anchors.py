"""Derive anchor dates from the data, so new exports need no manually configured date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide
from ebbwatch.functions.times import (
    day_start,
    subtract_days,
    timestamp_literal,
    month_end,
)
from ebbwatch.operators.users import activity_aggregates, churn_label
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources.scratch import materialize

# Strategies for deriving an anchor from the latest review timestamp.
DERIVED_ANCHORS: dict[str, Callable[[Column], Column]] = {
    "latest": lambda latest_ts: latest_ts,
    "day": day_start,
    "month_end": lambda latest_ts: day_start(month_end(latest_ts)),
}


def find_anchor(reviews: DataFrame, kind: str) -> datetime | None:
    """The anchor of one of the `DERIVED_ANCHORS` kinds; None if no review has a readable date."""
    return reviews.agg(DERIVED_ANCHORS[kind](F.max("date"))).first()[0]


def derive_anchor(reviews: DataFrame, kind: str) -> datetime:
    """Like `find_anchor`, but raise if there is no anchor, since `ChurnRules` requires one."""
    anchor = find_anchor(reviews, kind)
    if anchor is None:
        raise ValueError("no review has a readable date, so no anchor can be derived")
    return anchor


def label_at_latest_review(
    reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute churn labels anchored at the dataset's latest review instead of `rules.anchor`."""
    users, latest_ts = _get_activity_and_latest_review(reviews)
    cutoff = subtract_days(latest_ts, rules.inactivity_days)
    return users.select(
        "user_id",
        "first_review_date",
        "last_review_date",
        cutoff.alias("cutoff"),
        churn_label(cutoff).alias("churn_label"),
    )


def churn_by_anchor(reviews: DataFrame, rules: ChurnRules = DEFAULT_RULES) -> DataFrame:
    """Compute the user churn rate at the `fixed` anchor from `rules` and at each derived anchor."""
    users, latest_ts = _get_activity_and_latest_review(reviews)
    anchors = {"fixed": timestamp_literal(rules.anchor)}
    anchors.update(
        {kind: derive(latest_ts) for kind, derive in DERIVED_ANCHORS.items()}
    )
    counts = users.agg(
        F.count("*").alias("users"),
        *(
            F.count_if(
                churn_label(subtract_days(anchor, rules.inactivity_days)) == 1
            ).alias(kind)
            for kind, anchor in anchors.items()
        ),
    )
    anchor_structs = (
        F.struct(
            F.lit(kind).alias("anchor_kind"),
            anchor.alias("anchor"),
            F.col("users"),
            F.col(kind).alias("churned"),
            safe_divide(F.col(kind), F.col("users")).alias("churn_rate"),
        )
        for kind, anchor in anchors.items()
    )
    return counts.select(F.inline(F.array(*anchor_structs)))


def _get_activity_and_latest_review(reviews: DataFrame) -> tuple[DataFrame, Column]:
    """Return per-user activity and the latest timestamp of any review, even with null `user_id`."""
    activity = materialize(reviews.groupBy("user_id").agg(*activity_aggregates()))
    latest_ts = activity.agg(F.max("last_review_date").cast("string")).first()[0]
    return activity.filter(F.col("user_id").isNotNull()), F.lit(latest_ts).cast(
        "timestamp_ntz"
    )
