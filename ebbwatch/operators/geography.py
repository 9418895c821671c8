"""Infer user locations from the businesses they review, since accounts have no location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.text import clean_state, state_or_unknown
from ebbwatch.operators.lookup import fits_broadcast, lookup_join
from ebbwatch.operators.users import aggregate_by_user
from ebbwatch.sources.scratch import materialize


def latest_state(
    reviews: DataFrame, businesses: DataFrame, **agg_exprs: Column
) -> DataFrame:
    """Return the timestamp, business and normalized state code of each user's latest review.

    Undated reviews rank lowest, and ties go to the greatest `business_id`. An unlisted business
    or a malformed code maps to `XX`. Extra per-user `agg_exprs` are computed in the same pass.
    """
    latest_reviews = aggregate_by_user(
        reviews,
        F.max(F.struct(F.col("date").alias("last_review_date"), "business_id")).alias(
            "latest"
        ),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    ).select("user_id", "latest.*", *agg_exprs)
    business_states = businesses.select("business_id", "state")
    if not fits_broadcast(business_states):
        # A salted join reads the fact side twice. Materialize it to shuffle the reviews only once.
        latest_reviews = materialize(latest_reviews)
    return lookup_join(
        latest_reviews, business_states, "business_id", spread_by="user_id"
    ).select(
        "user_id",
        "last_review_date",
        "business_id",
        clean_state(F.col("state")).alias("state"),
        *agg_exprs,
    )


def modal_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each user's most reviewed state, its count (`state_reviews`) and last review time.

    Codes are not normalized, and ties go to the smallest code. A missing state or an unlisted
    business counts as `XX`; reviews with a null `business_id` do not count toward any state.
    """
    user_reviews = reviews.select("user_id", "business_id", "date")
    business_states = businesses.select("business_id", "state")
    user_state_counts = (
        lookup_join(user_reviews, business_states, "business_id", spread_by="user_id")
        .groupBy("user_id", state_or_unknown(F.col("state")).alias("state"))
        .agg(F.count("business_id").alias("reviews"), F.max("date").alias("date"))
    )
    return aggregate_by_user(
        user_state_counts,
        F.min(F.struct(-F.col("reviews"), "state"))["state"].alias("state"),
        F.max("reviews").alias("state_reviews"),
        F.max("date").alias("last_review_date"),
    )
