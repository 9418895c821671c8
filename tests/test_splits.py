from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbwatch import SplitShares
from ebbwatch.operators import splits
from ebbwatch.queries.users import stratified_user_split
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import STRING, build_schema
from tests.support import collect_by_key


def create_labelled_users_df(spark, num_active, num_churned):
    return spark.range(num_active + num_churned).select(
        F.format_string("u%06d", "id").alias("user_id"),
        (F.col("id") >= num_active).cast("int").alias("churn_label"),
    )


def get_split_assignments(users_df, shares=SplitShares()):
    return collect_by_key(splits.assign_splits(users_df, shares), "user_id", "split")


@pytest.mark.parametrize(
    "count, share, size",
    [(10, 0.15, 2), (30, 0.15, 5), (3, 0.15, 0), (5, 0.1, 1), (0, 0.2, 0)],
)
def test_split_size_rounds_half_up(count, share, size):
    assert splits.compute_split_size(count, share) == size


def test_splits_match_full_sort_by_seeded_hash(spark):
    users_df = create_labelled_users_df(spark, 60_000, 20_010)
    hash_window = Window.partitionBy("churn_label").orderBy(
        F.xxhash64(F.lit(42), "user_id")
    )
    rank_ranges_df = (
        splits.assign_splits(users_df)
        .withColumn("place", F.row_number().over(hash_window))
        .groupBy(F.struct("churn_label", "split").alias("part"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    assert collect_by_key(rank_ranges_df, "part", "first", "last") == {
        (0, "test"): (1, 9_000),
        (0, "validation"): (9_001, 14_100),
        (0, "train"): (14_101, 60_000),
        (1, "test"): (1, 3_002),
        (1, "validation"): (3_003, 4_703),
        (1, "train"): (4_704, 20_010),
    }


def test_assignments_depend_on_seed_but_not_row_order_or_partitioning(spark):
    users_df = create_labelled_users_df(spark, 800, 200)
    baseline = get_split_assignments(users_df)
    assert baseline == get_split_assignments(
        users_df.orderBy(F.desc("user_id")).repartition(3)
    )
    assert baseline != get_split_assignments(users_df, SplitShares(seed=7))
    test_counts_by_prefix = Counter(
        user_id[:5] for user_id, split in baseline.items() if split == "test"
    )
    assert len(test_counts_by_prefix) == 10 and max(test_counts_by_prefix.values()) < 30


def test_split_sizes_are_exact_for_edge_case_ids(spark, odd_parquet):
    rows = stratified_user_split(spark, odd_parquet).collect()
    for label in splits.LABELS:
        sizes = Counter(row.split for row in rows if row.churn_label == label)
        assert sizes["test"] == (15 * sizes.total() + 50) // 100
        assert sizes["validation"] == (sizes.total() - sizes["test"] + 5) // 10


def test_class_weights_balance_training_rows(spark):
    shares = SplitShares(validation=0)
    balance_df = splits.split_balance(
        splits.assign_splits(create_labelled_users_df(spark, 80, 20), shares)
    )
    assert balance_df.collect() == [
        ("train", 0, 68, 85, 0.8, 1.0),
        ("train", 1, 17, 85, 0.2, 4.0),
        ("validation", 0, 0, 0, None, None),
        ("validation", 1, 0, 0, None, None),
        ("test", 0, 12, 15, 0.8, None),
        ("test", 1, 3, 15, 0.2, None),
    ]
    single_class_df = splits.split_balance(
        splits.assign_splits(create_labelled_users_df(spark, 20, 0))
    )
    assert {row.class_weight for row in single_class_df.collect()} == {None}


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        splits.assign_splits(
            create_labelled_users_df(spark, 3, 3).withColumn("churn_label", F.lit(2))
        )


def test_id_lists_select_each_user_once(spark):
    def create_ids_df(*numbers):
        rows = [(f"u{number:06d}",) for number in numbers]
        return create_literal_df(spark, rows, build_schema(user_id=STRING))

    assigned_df = splits.assign_splits_from_ids(
        create_labelled_users_df(spark, 2, 2),
        create_ids_df(0, 0, 1, 99),
        create_ids_df(1, 2, 2),
    )
    expected = {"u000000": "train", "u000001": "test", "u000002": "test"}
    assert collect_by_key(assigned_df, "user_id", "split") == expected
