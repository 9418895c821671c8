"""Tests for packed boosting, using a small synthetic dataset forced onto the large-table path."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch import Boosting
from ebbwatch.model import histograms, packed_boosting, training
from ebbwatch.model.trees import StagedScores, node_table
from tests.support import collect_by_key

FEATURES = ["level", "flag", "amount", "constant"]
FAST_BOOSTING = Boosting(max_depth=3, max_rounds=5, patience=2)


@pytest.fixture(scope="module")
def users(spark):
    def hash_bucket(seed, num_buckets):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), num_buckets)

    level = F.when(hash_bucket(1, 9) > 0, hash_bucket(2, 12))
    flag = hash_bucket(3, 2)
    amount = hash_bucket(4, 40) / 7
    risk = F.coalesce(level, F.lit(9)) + 3 * flag + amount + hash_bucket(5, 30)
    return spark.range(3000, numPartitions=2).select(
        F.format_string("u%d", "id").alias("user_id"),
        (risk > 28).cast("int").alias("churn_label"),
        F.when(F.col("id") % 5 == 0, "validation").otherwise("train").alias("split"),
        level.alias("level"),
        (flag == 1).alias("flag"),
        amount.alias("amount"),
        F.lit(7).alias("constant"),
    )


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(training, "PACKED_USERS", 1)


def scores(model, users):
    return collect_by_key(model.score(users), "user_id", "score")


def test_trees_match_mllib_without_subsampling(users, monkeypatch):
    params = Boosting(max_depth=4, row_sample=1.0, feature_sample=1.0)
    packed_model = training.TrainingSet(users, FEATURES, params).packed.fit(7)
    monkeypatch.setattr(training, "PACKED_USERS", 3001)
    mllib_model = training.TrainingSet(users, FEATURES, params).fit(7)
    assert scores(packed_model, users) == pytest.approx(
        scores(mllib_model, users), abs=1e-9
    )
    importances = [
        list(model.trees.featureImportances.toArray())
        for model in (packed_model, mllib_model)
    ]
    assert importances[0] == pytest.approx(importances[1])


def test_trees_are_unaffected_by_partitioning_resuming_and_cache_eviction(
    spark, users, monkeypatch
):
    expected = scores(
        training.TrainingSet(users, FEATURES, FAST_BOOSTING).fit(5), users
    )
    original_grow = packed_boosting.PackedBooster._grow_tree
    rdd_ids = []
    java_context = spark._jsc

    def grow_and_evict_blocks(booster, blocks, pending):
        original_grow(booster, blocks, pending)
        rdd_ids.append(blocks.id())
        java_context.sc().env().blockManager().master().removeRdd(blocks.id(), True)

    monkeypatch.setattr(
        packed_boosting.PackedBooster, "_grow_tree", grow_and_evict_blocks
    )
    monkeypatch.setattr(packed_boosting, "_MOST_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(packed_boosting, "_MOST_SUMS_AT_DRIVER", 2)
    monkeypatch.setattr(packed_boosting, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(packed_boosting, "_CACHES_PER_LINEAGE", 2)
    monkeypatch.setattr(histograms, "_ROWS_PER_BLOCK", 100)
    training_set = training.TrainingSet(users.repartition(5), FEATURES, FAST_BOOSTING)
    assert training_set.fit(2).rounds == 2
    assert scores(training_set.fit(5), users) == expected
    assert len(rdd_ids) == 5 and not set(rdd_ids) & set(
        java_context.getPersistentRDDs()
    )


def test_samples_rows_per_tree_and_features_per_split(spark, users):
    training_set = training.TrainingSet(
        users, FEATURES, replace(FAST_BOOSTING, max_depth=1, feature_sample=0.25)
    )
    roots = node_table(spark, training_set.fit(16)).filter("node = 0").collect()
    assert {root.feature for root in roots} == {0, 1, 2, None}
    sample_sizes = [root.rows for root, *_ in training_set.packed._fits]
    assert (
        sample_sizes == pytest.approx([2400] * 16, rel=0.04)
        and len(set(sample_sizes)) > 8
    )


def test_frequent_value_occupies_only_one_bin():
    values = np.append(np.zeros(900), np.arange(1, 101))
    assert list(histograms.compute_bin_edges(values, np.ones(1000), 4)) == [
        0.5,
        1.5,
        2.5,
    ]
    assert list(histograms.compute_bin_edges(np.arange(100), np.ones(100), 4)) == [
        24.5,
        49.5,
        74.5,
    ]


@pytest.mark.parametrize(
    "change", [{"max_bins": 257}, {"max_depth": 20}, {"row_sample": 0}]
)
def test_unsupported_params_fall_back_to_mllib(change):
    assert packed_boosting.supports_packed_boosting(15, Boosting())
    assert not packed_boosting.supports_packed_boosting(15, Boosting(**change))


def test_training_ends_after_block_that_triggers_early_stopping(users, monkeypatch):
    aucs = [0.5, 0.6, 0.6, 0.7, 0.7, 0.6, *[0.9] * 24]
    blocks = []

    def fake_rate_rounds(staged, after, last):
        blocks.append((after, last, staged.model.rounds))
        return [training.RoundMetrics(auc) for auc in aucs[after:last]]

    monkeypatch.setattr(training, "rate_rounds", fake_rate_rounds)
    monkeypatch.setattr(training, "_ROUNDS_AT_ONCE", 4)
    run = training.train(
        users, FEATURES, Boosting(max_depth=1, max_rounds=30, patience=2)
    )
    assert blocks == [(0, 4, 4), (4, 8, 8)]
    assert (
        run.model.rounds == 4
        and [metrics.auc for metrics in run.validation] == aucs[:6]
    )


def test_tree_levels_use_truncated_lineage_and_omit_empty_cells(users, monkeypatch):
    original_grow = packed_boosting.PackedBooster._grow_tree
    original_merge = packed_boosting.in_all_cells
    lineages, results = [], []

    def spy_grow(booster, blocks, pending):
        lineages.append(blocks.toDebugString().decode())
        original_grow(booster, blocks, pending)

    def spy_merge(n_cells, parts):
        results.extend(parts)
        return original_merge(n_cells, parts)

    monkeypatch.setattr(packed_boosting.PackedBooster, "_grow_tree", spy_grow)
    monkeypatch.setattr(packed_boosting, "in_all_cells", spy_merge)
    training.TrainingSet(users, FEATURES, FAST_BOOSTING).fit(1)
    assert "ReliableCheckpointRDD" in lineages[0] and "Shuffled" not in lineages[0]
    assert len(results) == FAST_BOOSTING.max_depth
    assert all(counts.any(0).all() for _, counts, _ in results)


def test_blocks_are_evaluated_without_building_intermediate_mllib_models(
    users, monkeypatch
):
    original_as_model = packed_boosting.as_model
    tree_counts = []

    def spy_as_model(spark, inputs, trees, fits):
        tree_counts.append(len(trees))
        return original_as_model(spark, inputs, trees, fits)

    monkeypatch.setattr(packed_boosting, "as_model", spy_as_model)
    monkeypatch.setattr(training, "_ROUNDS_AT_ONCE", 2)
    run = training.train(users, FEATURES, replace(FAST_BOOSTING, patience=5))
    assert tree_counts == [5]
    staged = StagedScores(run.grown, users.filter("split = 'validation'"))
    assert run.validation == training.rate_rounds(staged, 0, 5)


def test_all_blocks_reuse_one_materialized_validation_set(spark, users, monkeypatch):
    input_files = []

    def spy_staged_scores(model, validation_df):
        input_files.append(validation_df.inputFiles())
        return StagedScores(model, validation_df)

    monkeypatch.setattr(training, "StagedScores", spy_staged_scores)
    monkeypatch.setattr(training, "_ROUNDS_AT_ONCE", 1)
    training.train(users, FEATURES, replace(FAST_BOOSTING, max_rounds=2))
    first_files, second_files = input_files
    assert first_files and sorted(first_files) == sorted(second_files)
    assert spark.read.parquet(*first_files).count() == 600


@pytest.mark.parametrize(
    "seventh, ends, best", [(0.1, [6, 8], 4), (0.9, [6, 8, 14], 7)]
)
def test_metric_plateau_shortens_next_block(users, monkeypatch, seventh, ends, best):
    aucs = [0.5, 0.6, 0.6, 0.7, 0.7, 0.6, seventh, *[0.1] * 23]
    trained_rounds = []

    def fake_rate_rounds(staged, after, last):
        trained_rounds.append(staged.model.rounds)
        return [training.RoundMetrics(auc) for auc in aucs[after:last]]

    monkeypatch.setattr(training, "rate_rounds", fake_rate_rounds)
    monkeypatch.setattr(training, "_ROUNDS_AT_ONCE", 6)
    run = training.train(
        users, FEATURES, Boosting(max_depth=1, max_rounds=30, patience=4)
    )
    assert trained_rounds == ends and run.model.rounds == best
    assert [metrics.auc for metrics in run.validation] == aucs[: best + 4]
