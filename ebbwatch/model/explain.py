"""Global feature importance and per-user feature attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide
from ebbwatch.model.classifier import ChurnModel
from ebbwatch.model.trees import leaf_sums, node_table


def feature_importance(
    spark: SparkSession, model: ChurnModel, k: int = 10
) -> DataFrame:
    """Return the top `k` features by number of `splits` and by share of the total split `gain`.

    Features that are never used in a split are excluded from both rankings.
    """
    importance_df = (
        node_table(spark, model)
        .filter(F.col("feature").isNotNull())
        .groupBy(F.lit(model.features)[F.col("feature")].alias("feature"))
        .agg(F.count("*").cast("double").alias("splits"), F.sum("gain").alias("gain"))
        .withColumn(
            "gain", safe_divide(F.col("gain"), F.sum("gain").over(Window.partitionBy()))
        )
    )
    rank_window = Window.partitionBy("kind").orderBy(F.desc("importance"), "feature")
    return (
        importance_df.unpivot("feature", ["splits", "gain"], "kind", "importance")
        .select(
            "kind",
            F.row_number().over(rank_window).alias("rank"),
            "feature",
            "importance",
        )
        .filter(F.col("rank") <= k)
    )


def score_attribution(model: ChurnModel, users: DataFrame) -> DataFrame:
    """Decompose each user's score into one `contribution` per `feature`.

    Contributions are in log-odds: `base_log_odds`, which is the same for all users, plus a user's
    contributions equals the log-odds of their `score`. At each split on the user's decision path,
    the change in the tree's expected output is attributed to the split feature.
    `impact_rank` is 1 for the feature with the largest absolute contribution.
    """
    feature_cols = [F.col(name).cast("double") for name in model.features]
    indices = range(len(feature_cols))
    user_totals_df = (
        leaf_sums(
            model, users, F.struct("user_id", F.array(*feature_cols).alias("values"))
        )
        .select("carried.*", "log_odds", "base", "effects")
        .groupBy("user_id")
        .agg(
            F.sum("base").alias("base_log_odds"),
            (1 / (1 + F.exp(-F.sum("log_odds")))).alias("score"),
            F.array(*(F.sum(F.col("effects")[index]) for index in indices)).alias(
                "effects"
            ),
            F.array(*(F.max(F.col("values")[index]) for index in indices)).alias(
                "values"
            ),
        )
    )
    contributions = (
        F.struct(
            (-F.abs(F.col("effects")[index])).alias("largest_first"),
            F.lit(model.features[index]).alias("feature"),
            F.col("values")[index].alias("feature_value"),
            F.col("effects")[index].alias("contribution"),
        )
        for index in indices
    )
    return user_totals_df.select(
        "*", F.posexplode(F.sort_array(F.array(*contributions)))
    ).select(
        "user_id",
        "col.feature",
        "col.feature_value",
        "col.contribution",
        (F.col("pos") + 1).alias("impact_rank"),
        "base_log_odds",
        "score",
    )


def attribution_summary(attribution: DataFrame) -> DataFrame:
    """Summarize the magnitude and direction of `score_attribution` contributions per feature.

    A positive `value_correlation` means that higher values of the feature raise the churn risk.
    `leading_users` counts the users for whom the feature has `impact_rank` 1.
    """
    contribution = F.col("contribution")
    value = F.col("feature_value")
    # Spark's built-in `corr` raises an error for a constant feature.
    stddev_product = F.stddev_pop(value) * F.stddev_pop(
        F.when(value.isNotNull(), contribution)
    )
    correlation = safe_divide(F.covar_pop(value, contribution), stddev_product)
    return attribution.groupBy("feature").agg(
        F.avg(F.abs(contribution)).alias("mean_impact"),
        F.min(contribution).alias("min_contribution"),
        F.max(contribution).alias("max_contribution"),
        correlation.alias("value_correlation"),
        F.count_if(F.col("impact_rank") == 1).alias("leading_users"),
    )
