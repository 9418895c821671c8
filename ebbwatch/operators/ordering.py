"""Distributed ranks and running totals over a whole table.

An ordered window without partitioning runs in a single task. To avoid that, rows are first
range-partitioned into slices, each a contiguous range of the sort order. Windows run within each
slice, and only one summary row per slice and group is processed across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import zero_if_missing
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import materialize

SLICE = "_slice"
_POSITION = "_position"


class Ordering:
    """A sort order, either over the whole table or within each of its `groups`.

    The order must have no ties, so aggregate equal values first or add a unique tiebreaker. Group
    keys must not be null. A large group spans multiple slices.
    """

    def __init__(self, *order: Column | str, groups: Sequence[str] = ()) -> None:
        self.order = order
        self.groups = tuple(groups)
        self.slice_key = [*groups, SLICE]

    def running_totals(self, df: DataFrame, *measures: str) -> DataFrame:
        """Add `running_<measure>`, which includes the current row, and `total_<measure>`."""
        sliced_df = self._stored_slices(df)
        group_window = Window.partitionBy(*self.groups)
        offsets = (
            sliced_df.groupBy(self.slice_key)
            .agg(*(F.sum(name).alias(name) for name in measures))
            .select(
                *self.slice_key,
                *(
                    self.sum_of_earlier_slices(name).alias(f"_before_{name}")
                    for name in measures
                ),
                *(
                    F.sum(name).over(group_window).alias(f"total_{name}")
                    for name in measures
                ),
            )
        )
        local_totals = _repartition_by_slice(sliced_df).withColumns(
            {f"_inside_{name}": self.sum_within_slice(name) for name in measures}
        )
        running_cols = (
            (F.col(f"_before_{name}") + F.col(f"_inside_{name}")).alias(
                f"running_{name}"
            )
            for name in measures
        )
        total_cols = (f"total_{name}" for name in measures)
        return self._attach(local_totals, offsets).select(
            *df.columns, *running_cols, *total_cols
        )

    def ranked(self, df: DataFrame, rank_col: str) -> DataFrame:
        """Add each row's 1-based rank as the column `rank_col`."""
        sliced_df = self._stored_slices(df)
        offset = self.sum_of_earlier_slices("rows") - F.col("start") + 1
        offsets = (
            sliced_df.groupBy(self.slice_key)
            .agg(F.count("*").alias("rows"), F.min(_POSITION).alias("start"))
            .select(*self.slice_key, offset.alias("_shift"))
        )
        rank = F.col(_POSITION) + F.col("_shift")
        return self._attach(sliced_df, offsets).select(
            *df.columns, rank.alias(rank_col)
        )

    def neighbours(self, df: DataFrame, value: Column) -> DataFrame:
        """Add the lag (`previous`) and lead (`next`) of `value`; null where there is no such row.

        `value` itself must never be null.
        """
        sliced_df = self._stored_slices(df)
        boundary_values = (
            sliced_df.groupBy(self.slice_key)
            .agg(
                F.min_by(value, _POSITION).alias("head"),
                F.max_by(value, _POSITION).alias("tail"),
            )
            .select(
                *self.slice_key,
                F.lag("tail").over(self._across()).alias("_before_slice"),
                F.lead("head").over(self._across()).alias("_after_slice"),
            )
        )
        local_lag_lead = _repartition_by_slice(sliced_df).withColumns(
            {
                "_lag": F.lag(value).over(self._inside()),
                "_lead": F.lead(value).over(self._inside()),
            }
        )
        return self._attach(local_lag_lead, boundary_values).select(
            *df.columns,
            F.coalesce("_lag", "_before_slice").alias("previous"),
            F.coalesce("_lead", "_after_slice").alias("next"),
        )

    def slices(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, for computations that read the result only once.

        Spark resamples the range boundaries on every evaluation, so IDs can differ between reads.
        """
        return _repartition_by_slice(self._cut(df))

    def sum_within_slice(self, measure: str) -> Column:
        """Return the running sum of `measure` within each slice of a `slices` result."""
        return F.sum(measure).over(
            self._inside().rowsBetween(Window.unboundedPreceding, 0)
        )

    def sum_of_earlier_slices(self, measure: str) -> Column:
        """Return the sum of `measure` over all preceding slices, for each slice summary row."""
        preceding_window = self._across().rowsBetween(Window.unboundedPreceding, -1)
        return zero_if_missing(F.sum(measure).over(preceding_window))

    def _cut(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionByRange(*self.groups, *self.order)
        return partitioned_df.withColumn(SLICE, F.spark_partition_id())

    def _stored_slices(self, df: DataFrame) -> DataFrame:
        """Materialize `df` with stable slice IDs and consecutive positions within each slice."""
        sorted_df = self._cut(df).sortWithinPartitions(*self.groups, *self.order)
        return materialize(
            sorted_df.withColumn(_POSITION, F.monotonically_increasing_id())
        )

    def _attach(self, sliced_df: DataFrame, summaries: DataFrame) -> DataFrame:
        # Without groups, there is at most one summary row per shuffle partition, so broadcast them.
        return sliced_df.join(
            summaries if self.groups else F.broadcast(summaries), self.slice_key
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(self.slice_key).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(SLICE)


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the first `k` rows by `order`, with `rank` first. Each task keeps only its top `k`."""
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return df.orderBy(*order).limit(k).select(rank, "*")


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Partition directly by slice ID, since a window's hash partitioning would skew the tasks."""
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), SLICE
    )
