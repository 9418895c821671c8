"""Tests for the query plan properties needed to scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbwatch import Export
from ebbwatch.operators import users
from ebbwatch.operators.lookup import lookup_join
from ebbwatch.operators.ordering import Ordering
from ebbwatch.queries.catalog import all_queries
from ebbwatch.sources import feed
from tests.support import assert_same_rows, get_physical_plan, get_sample_export_dir

NUM_ROWS = 24_000


def get_max_partition_fraction(df, partition_col):
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0] / df.count()


def get_scanned_review_columns(df):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", get_physical_plan(df))
    )
    return [scan.split(",") for scan in scans if "date" in scan.split(",")]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "hot_key, spread", [("0", "id"), ("NULL", "id"), ("0", "0"), ("-1", "id")]
)
def test_skewed_join_key_is_distributed_across_partitions(spark, hot_key, spread):
    fact_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 500) AS key",
        f"if(id % 2 = 0, {spread}, id) AS fact",
    )
    dimension_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(fact_df, dimension_df, "key", spread_by="fact")
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", "left"))
    assert (
        get_max_partition_fraction(joined_df.checkpoint(), F.spark_partition_id()) < 0.4
    )


def test_dimension_is_broadcast_only_within_size_threshold(spark):
    fact_df = spark.range(10).selectExpr("id AS key", "id AS fact")
    small_df, large_df = (
        spark.range(size).selectExpr("id AS key") for size in (10, 10**9)
    )
    assert "_salt" not in get_physical_plan(
        lookup_join(fact_df, small_df, "key", spread_by="fact")
    )
    assert "_salt" in get_physical_plan(
        lookup_join(fact_df, large_df, "key", spread_by="fact")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["user_modal_state"])
def test_salted_join_materializes_hot_keys_but_not_reviews(spark, name):
    result_df = all_queries()[name](spark, get_sample_export_dir("sf0.001"))
    materialized_paths = [
        path for path in result_df.inputFiles() if "sf0.001" not in path
    ]
    assert (
        "_salt" in get_physical_plan(result_df)
        and spark.read.parquet(*materialized_paths).count() < 8
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_group_is_sorted_across_multiple_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "if(id % 10 = 0, id % 7, 0) AS team", "id", "id % 5 AS points"
    )
    ordering = Ordering(F.desc("id"), groups=["team"])
    assert (
        get_max_partition_fraction(
            ordering.slices(df).checkpoint(), F.spark_partition_id()
        )
        < 0.25
    )

    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(F.desc("id"))
    points_sum = F.sum("points")
    totals_df = df.select(
        "*", points_sum.over(ordered_window), points_sum.over(team_window)
    )
    assert_same_rows(ordering.running_totals(df, "points"), totals_df)
    lag_lead_df = df.select(
        "*", F.lag("id").over(ordered_window), F.lead("id").over(ordered_window)
    )
    assert_same_rows(ordering.neighbours(df, F.col("id")), lag_lead_df)
    ranked_df = df.select("*", F.row_number().over(ordered_window))
    assert_same_rows(ordering.ranked(df, "place"), ranked_df)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("user_activity_retention", ["user_id", "date"]),
        ("monthly_user_churn_backfill", ["user_id", "date"]),
        ("business_churn_by_category", ["business_id", "date"]),
        ("inactivity_by_open_year", ["business_id", "date"]),
        ("monthly_business_flag_backfill", ["business_id", "stars", "date"]),
        ("user_churn_by_modal_state", ["user_id", "business_id", "date"]),
        ("roc_auc_by_state", ["user_id", "business_id", "date"]),
        ("time_based_split", ["user_id", "stars", "useful", "text", "date"]),
    ],
)
def test_reviews_are_scanned_once_with_column_pruning(spark, name, columns):
    result_df = all_queries()[name](spark, get_sample_export_dir("sf0.001"))
    assert get_scanned_review_columns(result_df) == [columns]
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(result_df))


def test_compact_features_do_not_scan_text_column(spark):
    export = Export(spark, get_sample_export_dir("sf0.001"))
    features_df = users.compact_features(export.reviews(), export.accounts())
    assert get_scanned_review_columns(features_df) == [["user_id", "stars", "date"]]


def test_latest_reviews_per_business_are_limited_before_shuffle(spark):
    result_df = all_queries()["quiet_and_declining_last_reviews"](
        spark, get_sample_export_dir("sf0.001")
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(result_df))


def test_filtering_feed_does_not_reparse_json(spark):
    parsed_df = feed.parse_lines(Export(spark, get_sample_export_dir("sf0.001")).feed())
    filtered_df = feed.select_valid_reviews(parsed_df).filter(
        "date IS NOT NULL AND user_id IS NOT NULL"
    )
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")


def test_schema_discovery_parses_each_line_once(spark):
    field_types_df = feed.profile_field_types(
        Export(spark, get_sample_export_dir("sf0.001")).feed()
    )
    assert get_physical_plan(field_types_df).count("from_json") == 1
