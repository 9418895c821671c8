"""Test that results are unchanged when Spark recomputes data after simulated executor loss."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from ebbwatch import Boosting, Export
from ebbwatch.model.training import train
from ebbwatch.operators.splits import assign_splits
from ebbwatch.operators.users import compact_features
from ebbwatch.queries.catalog import all_queries
from ebbwatch.sources.scratch import materialize
from tests.support import assert_same_rows, get_sample_export_dir


def drop_alternate_map_outputs(sc, shuffle_ids: range) -> int:
    tracker = sc.env().mapOutputTracker()
    block_manager = sc.env().blockManager()
    outputs_to_drop = [
        (shuffle_id, map_index)
        for shuffle_id in shuffle_ids
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2)
    ]
    for shuffle_id, map_index in outputs_to_drop:
        tracker.unregisterMapOutput(
            shuffle_id, map_index, block_manager.blockManagerId()
        )
    return len(outputs_to_drop)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["roc_auc_by_state", "roc_curve", "user_modal_state"])
def test_partitioned_and_salted_queries_recover_from_shuffle_file_loss(
    spark, odd_parquet, name
):
    sc = spark._jsc.sc()
    first_shuffle_id = sc.newShuffleId()
    result_df = all_queries()[name](spark, odd_parquet)
    expected_rows = result_df.collect()
    assert (
        drop_alternate_map_outputs(sc, range(first_shuffle_id, sc.newShuffleId())) > 0
    )
    assert_same_rows(result_df, expected_rows)


def test_training_recovers_from_cached_block_loss(spark):
    export = Export(spark, get_sample_export_dir("sf0.01"))
    jsc = spark._jsc
    users_df = assign_splits(
        materialize(compact_features(export.reviews(), export.accounts()))
    )
    train_args = (
        users_df,
        ["review_count", "review_cnt"],
        Boosting(max_depth=2, max_rounds=14),
    )
    baseline_result = train(*train_args)

    block_manager_master = jsc.sc().env().blockManager().master()
    with ThreadPoolExecutor(1) as pool:
        training_future = pool.submit(train, *train_args)
        while wait([training_future], timeout=0.3).not_done:
            for rdd_id in list(jsc.getPersistentRDDs()):
                block_manager_master.removeRdd(rdd_id, True)
    assert training_future.result().validation == baseline_result.validation
