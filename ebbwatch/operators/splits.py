"""Reproducible random splits with exact stratification by label.

Each user id is hashed with the seed, and the lowest hashes within each label go to the first
split. Only the hashes at the split boundaries need to be found. A histogram identifies the hash
bucket containing each boundary, and only those buckets are sorted. Assignment is then a per-row
comparison, so the users table is never shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide
from ebbwatch.settings import DEFAULT_SHARES, SplitShares

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)
LABELS = (0, 1)

# Each label's hashes are counted in 2 ** 13 equal-width buckets.
_BUCKET_BITS = 13


class _SplitBoundary(NamedTuple):
    """The hash bucket (`draw_range`) and rank within it (`place`) of the last user in a split."""

    part: str
    label: int
    draw_range: int
    place: int


def assign_splits(users: DataFrame, shares: SplitShares = DEFAULT_SHARES) -> DataFrame:
    """Add `split`: sample test first, then validation from the remainder; the rest is train."""
    return stratified_split(
        users, {TEST: shares.test, VALIDATION: shares.validation}, shares.seed
    )


def stratified_split(
    users: DataFrame, shares: Mapping[str, float], seed: int
) -> DataFrame:
    """Add `split` to a DataFrame with one row per `user_id` and a `churn_label` of 0 or 1.

    Within each label, each split in `shares` is assigned its fraction of the remaining users in
    order, rounded half up. The remainder is `train`. Assignment depends only on the ids, labels
    and seed, and is the same whether the splits are made in one call or several.

    The ids and labels are scanned twice before this returns, so pass a materialized DataFrame.
    """
    user_hash = F.xxhash64(F.lit(seed), "user_id")
    sort_key = F.struct(user_hash.alias("draw"), F.col("user_id"))
    label = F.col("churn_label")
    hashed_users = users.select(
        F.when(label.isin(*LABELS), label).alias("label"),
        F.shiftright(user_hash, 64 - _BUCKET_BITS).alias("draw_range"),
        sort_key.alias("ticket"),
    )
    histogram = hashed_users.groupBy("label", "draw_range").count().collect()
    if any(row.label is None for row in histogram):
        raise ValueError("churn_label must be 0 or 1 in every row")

    boundaries = [
        boundary
        for value in LABELS
        for boundary in _find_split_boundaries(histogram, value, shares)
    ]
    split_exprs = [
        F.when((label == boundary.label) & (sort_key <= boundary_key), boundary.part)
        for boundary, boundary_key in zip(
            boundaries, _get_boundary_sort_keys(hashed_users, boundaries)
        )
    ]
    return users.withColumn("split", F.coalesce(*split_exprs, F.lit(TRAIN)))


def compute_split_size(count: int, share: float) -> int:
    """Return `share` of `count`, rounded half up.

    `share` is treated as an exact decimal, so 15% of 10 is 2.
    """
    return math.floor(Fraction(str(share)) * count + Fraction(1, 2))


def _find_split_boundaries(
    histogram: list[Row], label: int, shares: Mapping[str, float]
) -> list[_SplitBoundary]:
    buckets = sorted(
        (row.draw_range, row["count"]) for row in histogram if row.label == label
    )
    offsets = list(accumulate((count for _, count in buckets), initial=0))
    boundaries, assigned_count = [], 0
    for split, share in shares.items():
        size = compute_split_size(offsets[-1] - assigned_count, share)
        if size > 0:
            assigned_count += size
            index = bisect_left(offsets, assigned_count) - 1
            boundaries.append(
                _SplitBoundary(
                    split, label, buckets[index][0], assigned_count - offsets[index]
                )
            )
    return boundaries


def _get_boundary_sort_keys(
    hashed_users: DataFrame, boundaries: list[_SplitBoundary]
) -> list[Column]:
    """Return the sort key of the user at each boundary, as a literal column."""
    bucket_window = Window.partitionBy("label", "draw_range").orderBy("ticket")
    candidates = (
        hashed_users.filter(
            F.col("draw_range").isin([boundary.draw_range for boundary in boundaries])
        )
        .withColumn("place", F.row_number().over(bucket_window))
        .filter(F.col("place").isin([boundary.place for boundary in boundaries]))
        .collect()
    )
    sort_keys = {
        (row.label, row.draw_range, row.place): row.ticket for row in candidates
    }
    return [
        F.struct(
            F.lit(user_hash).cast("long").alias("draw"), F.lit(user_id).alias("user_id")
        )
        for user_hash, user_id in (
            sort_keys[b.label, b.draw_range, b.place] for b in boundaries
        )
    ]


def assign_splits_from_ids(
    users: DataFrame, train_ids: DataFrame, test_ids: DataFrame
) -> DataFrame:
    """Return the users in either id list, with the corresponding `split`.

    Ids are deduplicated. An id in both lists is assigned to test to avoid leakage into training.
    """
    all_ids = train_ids.select("user_id", F.lit(False).alias("held_out")).unionByName(
        test_ids.select("user_id", F.lit(True).alias("held_out"))
    )
    split = F.when(F.bool_or("held_out"), TEST).otherwise(TRAIN).alias("split")
    return users.join(all_ids.groupBy("user_id").agg(split), "user_id")


def label_counts_by_split(assignments: DataFrame) -> DataFrame:
    """Count `users` per `churn_label` for each non-empty `split` and overall (`all`)."""
    split = F.explode(F.array("split", F.lit("all"))).alias("split")
    return (
        assignments.select(split, "churn_label")
        .groupBy("split", "churn_label")
        .agg(F.count("*").alias("users"))
    )


def split_balance(assignments: DataFrame) -> DataFrame:
    """Return each split's size and label distribution, with the class weights used for training.

    Active users have weight 1, and churned users are weighted to balance the two classes. Weights
    are null outside `train`, or if `train` is missing a class.
    """
    in_split = F.col("split").eqNullSafe
    has_label = F.col("churn_label").eqNullSafe
    counts = assignments.agg(
        *(
            F.count_if(in_split(split) & has_label(label)).alias(f"{split}_{label}")
            for split, label in product(SPLITS, LABELS)
        )
    )

    def build_row(split: str, label: int) -> Column:
        user_count, active, churned = (
            F.col(f"{split}_{value}") for value in (label, *LABELS)
        )
        is_weighted = F.lit(split == TRAIN) & (active > 0) & (churned > 0)
        return F.struct(
            F.lit(split).alias("split"),
            F.lit(label).alias("churn_label"),
            user_count.alias("users"),
            (active + churned).alias("split_users"),
            safe_divide(user_count, active + churned).alias("share"),
            F.when(is_weighted, safe_divide(active, user_count)).alias("class_weight"),
        )

    return counts.select(
        F.inline(F.array(*(build_row(*key) for key in product(SPLITS, LABELS))))
    )
