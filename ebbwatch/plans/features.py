"""Jobs that write a labelled user feature table and the train and test user ID lists."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import splits, users
from ebbwatch.plans import common
from ebbwatch.settings import (
    COMPACT_SHARES,
    DEFAULT_RULES,
    DEFAULT_SHARES,
    ChurnRules,
    SplitShares,
)
from ebbwatch.sources import files, schemas
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.scratch import materialize


class FeaturesResult(NamedTuple):
    """The stored feature table, and its label counts per split and for `all` users."""

    table: DataFrame
    label_counts: DataFrame


def run_features(
    spark: SparkSession,
    raw: str | Export,
    processed_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
    shares: SplitShares = DEFAULT_SHARES,
) -> FeaturesResult:
    """Write the full feature table as CSV, along with the train and test ID lists."""
    export = Export.of(spark, raw)
    features = materialize(
        users.user_features(export.reviews(), export.accounts(), rules)
    )
    stored_features, label_counts = common.run_concurrently(
        spark,
        partial(
            common.export_csv, features, child(processed_dir, common.USER_FEATURES)
        ),
        partial(_hold_out_test_users, features, processed_dir, shares),
    )
    return FeaturesResult(
        files.restore_empty_keys(stored_features, "user_id"), label_counts
    )


def run_compact_features(
    spark: SparkSession,
    raw: str | Export,
    processed_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
    shares: SplitShares = COMPACT_SHARES,
) -> FeaturesResult:
    """Write the compact feature table as Parquet, along with the train and test ID lists."""
    export = Export.of(spark, raw)
    path = child(processed_dir, common.COMPACT_FEATURES)
    files.write_parquet(
        users.compact_features(export.reviews(), export.accounts(), rules), path
    )
    stored_features = files.read_parquet(spark, path, schemas.COMPACT_FEATURES)
    return FeaturesResult(
        stored_features, _hold_out_test_users(stored_features, processed_dir, shares)
    )


def write_id_lists(assignments: DataFrame, processed_dir: str) -> None:
    """Write test user IDs to the test list and all other user IDs to the train list."""
    is_test = F.col("split") == splits.TEST
    users_by_file = {
        common.TRAIN_IDS: assignments.filter(~is_test),
        common.TEST_IDS: assignments.filter(is_test),
    }
    write_tasks = (
        partial(files.write_id_list, split_users, child(processed_dir, name))
        for name, split_users in users_by_file.items()
    )
    common.run_concurrently(assignments.sparkSession, *write_tasks)


def _hold_out_test_users(
    features: DataFrame, processed_dir: str, shares: SplitShares
) -> DataFrame:
    assignments = splits.stratified_split(
        features, {splits.TEST: shares.test}, shares.seed
    )
    _, label_counts = common.run_concurrently(
        features.sparkSession,
        partial(write_id_lists, assignments, processed_dir),
        partial(common.report, "labels", splits.label_counts_by_split(assignments)),
    )
    return label_counts
