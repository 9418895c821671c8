from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from ebbwatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def check_slots_and_sum_bytes(sharded_rows, n_shards):
    rows_by_shard = [
        [row for row in sharded_rows if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(sharded_rows)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard
    )
    return [sum(row.size for row in rows) for rows in rows_by_shard]


def test_shards_are_balanced_despite_skewed_key(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.choice([3, 10, 60])) + str(n) for n in range(3000)]
    rows = [
        *((n, text, "a") for n, text in enumerate(texts * 2)),
        *[(None, "é" * 90, "a")] * 3000,
    ]
    sharded_rows = assign_shards(documents(spark, rows), 8, ["text"]).collect()
    shard_sizes = check_slots_and_sum_bytes(sharded_rows, 8)
    assert shard_sizes == pytest.approx(
        [sum(len(text.encode()) + 8 for _, text, _ in rows) / 8] * 8, rel=0.03
    )
    assert len({(row.text, row.shard) for row in sharded_rows}) <= len(texts) + 4


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    sharded_df = assign_shards(docs_df, 24)
    check_slots_and_sum_bytes(sharded_df.collect(), 24)
    assert all(
        row.size == len((row.text or "").encode()) + 8 for row in sharded_df.collect()
    )
    assert_same_rows(
        sharded_df.drop("size", "shard", "slot"), docs_df.drop("size", "shard", "slot")
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    rows = [(n, f"text {n}", "a") for n in range(300)]
    write_shards(documents(spark, rows, clashing=False), str(tmp_path / "out"), 3)
    shards = [
        pq.read_table(tmp_path / "out" / f"shard={n}").to_pydict() for n in range(3)
    ]
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
    assert sorted(doc_id for shard in shards for doc_id in shard["doc_id"]) == list(
        range(300)
    )
