from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ebbwatch.sources import stored as stored_tables
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import LONG, STRING, build_schema
from ebbwatch.sources.stored import AppendTable, KeyedTable
from tests.support import Stopped, assert_same_rows, collect_by_key, stop_at_commit

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


def test_append_is_idempotent_and_matches_columns_by_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().count() == 0
    batch_df = create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    table.append(batch_df, "first")
    table.append(batch_df, "first")
    table.append(batch_df.select("value", "key", F.lit("ignored")), "second.part")
    assert_same_rows(table.read(), [("a", 1), ("a", 1)])
    assert table.batches() == {"first", "second.part"}


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    expected = {}
    rng = random.Random(1)
    for batch in range(6):
        updates = dict.fromkeys(rng.sample(["", *"abcdef"], rng.randrange(4)), batch)
        table.upsert(
            create_literal_df(spark, updates.items(), KEY_VALUE_SCHEMA),
            f"batch-{batch}",
            number=batch,
        )
        expected.update(updates)
        assert collect_by_key(table.read(), "key", "value") == expected
        assert table.last_notes() == {"number": batch}
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_batches_are_aggregated_exactly_once_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        combine=sum_by_key,
        compact_after=2,
    )
    for batch in (1, 2, 2, 3, 4, 1):
        batch_df = create_literal_df(
            spark, [("all", batch), (f"only {batch}", 1)], KEY_VALUE_SCHEMA
        )
        table.upsert(batch_df, f"batch-{batch}")
    single_batch_totals = {f"only {batch}": 1 for batch in range(1, 5)}
    assert collect_by_key(table.read(), "key", "value") == {
        "all": 10,
        **single_batch_totals,
    }


def test_uncommitted_rows_are_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
    with stop_at_commit("second"), pytest.raises(Stopped):
        table.upsert(
            create_literal_df(spark, [("a", 2), ("lost", 2)], KEY_VALUE_SCHEMA),
            "second",
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(create_literal_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), "second")
    assert_same_rows(table.read(), [("a", 3)])


def test_replace_drops_keys_missing_from_new_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
    table.replace(create_literal_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), "second")
    assert_same_rows(table.read(), [("b", 2)])


def test_reopening_table_with_different_settings_raises(spark, tmp_path):
    for _ in range(2):
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], "a 360-day window")
    with pytest.raises(ValueError, match="built with a 360-day window"):
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], "a 30-day window")


def test_commit_listing_and_data_directories_stay_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "_GRACE_COMMITS", 3)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    for batch in range(11):
        table.upsert(
            create_literal_df(spark, [("a", batch)], KEY_VALUE_SCHEMA),
            f"batch-{batch}",
            number=batch,
        )
        assert len(list(tmp_path.glob("_commits/0*"))) <= 2
        assert len(list(tmp_path.glob("0*"))) <= 4
    assert table.has("batch-0") and not table.has("batch-11")
    assert table.notes("batch-1") == {"number": 1}
    assert table.batches() == {f"batch-{batch}" for batch in range(11)}
    assert_same_rows(table.read(), [("a", 10)])


def test_append_table_auto_compacts_small_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.compact_after = 3
    for batch in [*range(8), 1]:
        table.append(
            create_literal_df(spark, [("a", batch)], KEY_VALUE_SCHEMA), f"batch-{batch}"
        )
    assert_same_rows(table.read(), [("a", batch) for batch in range(8)])
    assert len(table.read().inputFiles()) == 4 and len(table.leftovers()) == 3
