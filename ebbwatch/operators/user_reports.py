"""Retention and churn summaries for DataFrames with one row per user and a `churn_label`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.bins import (
    ACTIVITY_LEVELS,
    QUARTILE_LABELS,
    QUARTILES,
    activity_level,
    bin_label,
)
from ebbwatch.functions.numbers import safe_divide
from ebbwatch.operators.ordering import Ordering
from ebbwatch.operators.profiling import approx_quartiles
from ebbwatch.operators.shapes import churn_rates, sum_by_label
from ebbwatch.sources.scratch import materialize


def activity_retention(users: DataFrame) -> DataFrame:
    """Compute retention per `review_count` activity level, excluding users with no level."""
    return sum_by_label(
        _with_activity_level(users),
        "act_bin",
        ACTIVITY_LEVELS,
        users=F.lit(1),
        churned=_is_churned(),
    ).withColumn("retention", 1 - safe_divide(F.col("churned"), F.col("users")))


def activity_level_sort_key() -> Column:
    """Return a sort key that orders `act_bin` from least to most active."""
    return F.array_position(F.lit(list(ACTIVITY_LEVELS)), F.col("act_bin"))


def retention_by_state_and_activity(users: DataFrame) -> DataFrame:
    """Compute retention per `state` and activity level, to control for each region's user mix."""
    binned = _with_activity_level(users).filter(F.col("act_bin").isNotNull())
    return (
        churn_rates(binned, "state", "act_bin", churned=_is_churned(), size="users")
        .withColumn("retention", 1 - F.col("churn_rate"))
        .drop("churn_rate")
    )


def retention_by_quartile(users: DataFrame) -> DataFrame:
    """Compute retention per exact quartile of `review_count`.

    Ties share a quartile, so some quartiles may be empty. Users with a null count are excluded.
    """
    counts = (
        users.filter(F.col("review_count").isNotNull())
        .groupBy("review_count")
        .agg(F.count("*").alias("users"), F.count_if(~_is_churned()).alias("retained"))
    )
    cumulative = Ordering("review_count").running_totals(counts, "users")
    # A count is <= an interpolated bin edge if and only if its first sorted position is <= the
    # edge's position. Comparing positions avoids computing or rounding the edge values.
    first_position = F.col("running_users") - F.col("users")
    edge_positions = [quantile * (F.col("total_users") - 1) for quantile in QUARTILES]
    quartile = bin_label(first_position, edge_positions, QUARTILE_LABELS)
    return _quartile_retention(
        cumulative, "activity_bin", quartile, F.col("users"), F.col("retained")
    )


def retention_by_length_quartile(users: DataFrame) -> DataFrame:
    """Compute retention per approximate quartile of `mean_length`, with each bin's `upper_edge`.

    The edges are estimated once and reused as literals, so counts are exact for the reported edges.
    """
    length = F.col("mean_length")
    lengths = materialize(
        users.filter(length.isNotNull()).select(length, "churn_label")
    )
    estimates = lengths.agg(approx_quartiles(length)).first()[0] or [None] * len(
        QUARTILES
    )
    edges = [F.lit(estimate).cast("double") for estimate in estimates]
    quartile = bin_label(length, edges, QUARTILE_LABELS)
    upper_edge = F.coalesce(
        *(
            F.when(F.col("length_bin") == name, edge)
            for name, edge in zip(QUARTILE_LABELS, edges)
        )
    )
    return _quartile_retention(
        lengths, "length_bin", quartile, F.lit(1), ~_is_churned()
    ).select(
        "length_bin",
        upper_edge.alias("upper_edge"),
        "users",
        "retained",
        "retention_rate",
    )


def churn_by_latest_state(users: DataFrame) -> DataFrame:
    """Compute the user count, churned count and churn rate per `state` of the latest review."""
    return churn_rates(users, "state", churned=_is_churned(), size="total_users")


def churn_lift_by_state(users: DataFrame) -> DataFrame:
    """Return `churn_by_latest_state` with `lift`: the state churn rate divided by the overall rate."""
    # States are standard codes here, so this unpartitioned window has at most 26 * 26 rows.
    all_states = Window.partitionBy()
    total_churned = F.sum("churned").over(all_states)
    total_users = F.sum("total_users").over(all_states)
    return (
        churn_by_latest_state(users)
        .withColumn("overall_rate", safe_divide(total_churned, total_users))
        .withColumn("lift", safe_divide(F.col("churn_rate"), F.col("overall_rate")))
        .withColumn("above_average", F.col("churn_rate") > F.col("overall_rate"))
    )


def churn_by_modal_state(users: DataFrame) -> DataFrame:
    """Compute the user count, churned count and churn rate per most-reviewed `state`."""
    return churn_rates(users, "state", churned=_is_churned(), size="users")


def risk_by_state(scored_users: DataFrame) -> DataFrame:
    """Compare observed churn with the model's mean `score` and `prediction` counts per `state`."""
    predicted_churn = F.col("prediction") == 1
    return scored_users.groupBy("state").agg(
        F.count("*").alias("total_users"),
        F.count_if(_is_churned()).alias("churned"),
        F.avg("score").alias("mean_score"),
        F.count_if(predicted_churn).alias("predicted"),
        F.count_if(predicted_churn & _is_churned()).alias("caught"),
    )


def _is_churned() -> Column:
    return F.col("churn_label") == 1


def _with_activity_level(users: DataFrame) -> DataFrame:
    return users.withColumn("act_bin", activity_level(F.col("review_count")))


def _quartile_retention(
    df: DataFrame, bin_col: str, quartile: Column, user_count: Column, retained: Column
) -> DataFrame:
    return sum_by_label(
        df.withColumn(bin_col, quartile),
        bin_col,
        QUARTILE_LABELS,
        users=user_count,
        retained=retained,
    ).withColumn("retention_rate", safe_divide(F.col("retained"), F.col("users")))
