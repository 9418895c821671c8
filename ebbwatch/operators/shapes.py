"""Union and aggregation helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide, total


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if `df` is empty."""
    return df.agg(F.array(*agg_structs).alias("summaries")).select(
        F.inline("summaries")
    )


def churn_rates(
    df: DataFrame, *groups: Column | str, churned: Column, size: str
) -> DataFrame:
    """Compute each group's row count (in the column named by `size`), `churned` and `churn_rate`."""
    return (
        df.groupBy(*groups)
        .agg(F.count("*").alias(size), F.count_if(churned).alias("churned"))
        .withColumn("churn_rate", safe_divide(F.col("churned"), F.col(size)))
    )


def sum_by_label(
    df: DataFrame, column: str, labels: Sequence[str | int], **measures: Column
) -> DataFrame:
    """Sum integer or boolean `measures` for a small, fixed set of `labels` in `column`.

    Returns one row per label in the given order, even if no input row has that label. Rows with
    other values are ignored.
    """

    def build_label_aggregate(label: str | int) -> Column:
        sums = (
            total(F.when(F.col(column) == label, measure.cast("long"))).alias(name)
            for name, measure in measures.items()
        )
        return F.struct(F.lit(label).alias(column), *sums)

    return aggregate_to_rows(df, map(build_label_aggregate, labels))
