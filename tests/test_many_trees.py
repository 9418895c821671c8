"""Test large-ensemble inference using a small model, synthetic users and lowered thresholds."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ebbwatch import Boosting
from ebbwatch.model import classifier, explain, training, trees
from ebbwatch.session import session_settings
from tests.support import collect_by_key, get_physical_plan

FEATURES = ["level", "flag", "amount"]
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}


@pytest.fixture(scope="module")
def users(spark):
    def hash_mod(seed, modulus):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), modulus)

    edge_values = F.array(
        *(F.lit(value).cast("double") for value in (None, "NaN", "Inf", "-Inf", 1e300))
    )
    return spark.range(600, numPartitions=2).select(
        F.format_string("u%d", "id").alias("user_id"),
        (hash_mod(1, 12) + 3 * hash_mod(2, 2) + hash_mod(3, 9) + hash_mod(4, 9) > 16)
        .cast("int")
        .alias("label"),
        hash_mod(1, 12).alias("level"),
        (hash_mod(2, 2) == 1).alias("flag"),
        F.when(hash_mod(3, 9) < 5, F.get(edge_values, hash_mod(3, 9)))
        .otherwise(hash_mod(3, 9) / 7)
        .alias("amount"),
    )


@pytest.fixture(scope="module")
def model(users):
    labelled_df = users.withColumnRenamed("label", "churn_label")
    return training.TrainingSet(labelled_df, FEATURES, Boosting(max_depth=3)).fit(5)


def test_large_ensemble_scores_in_arrow_batches_and_matches_mllib(
    spark, model, users, monkeypatch
):
    mllib_df = model.score(users)
    monkeypatch.setattr(classifier, "MANY_TREES", model.rounds)
    arrow_df = replace(model).score(users)
    plan = get_physical_plan(arrow_df)
    scores = collect_by_key(arrow_df, "user_id", "score")
    assert "ArrowEvalPython" in plan and "Exchange" not in plan
    assert arrow_df.dtypes == mllib_df.dtypes
    assert scores == pytest.approx(
        collect_by_key(mllib_df, "user_id", "score"), abs=1e-14
    )
    assert collect_by_key(arrow_df, "user_id", "prediction") == collect_by_key(
        mllib_df, "user_id", "prediction"
    )
    assert model.score(users.filter("level > 99")).collect() == []
    with pytest.raises(ValueError, match="absent: flag"):
        model.score(users.drop("flag"))

    monkeypatch.setattr(trees, "_USERS_SCORED_AT_ONCE", 40)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        reordered_df = users.repartition(3).select(users.columns[::-1])
        assert collect_by_key(model.score(reordered_df), "user_id", "score") == scores


def test_contributions_are_independent_of_batch_sizes(spark, model, users, monkeypatch):
    def collect_contributions():
        attribution_df = explain.score_attribution(model, users).drop("feature_value")
        return sorted(attribution_df.collect())

    expected_rows = collect_contributions()
    monkeypatch.setattr(trees, "_USERS_AT_ONCE", 40)
    monkeypatch.setattr(trees, "_USERS_SUMMED_AT_ONCE", 7)
    monkeypatch.setattr(trees, "_TREES_AT_ONCE", 2)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert collect_contributions() == expected_rows and len(
            expected_rows
        ) == 600 * len(FEATURES)
