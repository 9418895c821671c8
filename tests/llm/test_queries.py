"""Test the built-in queries and the pipeline on the sample corpus, edge cases and empty input."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ebbwatch.llm import queries, queries_sql
from ebbwatch.sources import scratch
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support import assert_same_rows, get_physical_plan, get_sample_export_dir
from tests.test_lost_work import drop_alternate_map_outputs

TABLES = ("documents", "labels", "benchmark", "embeddings")
JVM_ONLY_QUERIES = [
    queries.source_mix,
    queries.benchmark_contamination,
    queries.balanced_shards,
    queries.texts_without_boilerplate,
]
PYTHON_WORKER_QUERIES = [
    queries.quality_scores,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.nearest_neighbours,
    queries.packed_tokens,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "near_duplicate_components",
        "texts_without_boilerplate",
    ],
)
def test_queries_match_reference_sql(spark, name):
    data_dir = get_sample_export_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).fetchall()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, query, label, least
):
    data_dir = get_sample_export_dir("sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[1] >= least and positive_rates[0] <= 0.02


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + PYTHON_WORKER_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for name in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_table(Path(get_sample_export_dir("sf0.001"), name))[:0],
            tmp_path / name,
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_physical_plans_have_no_python_operators_or_cross_joins(
    spark, monkeypatch, query
):
    plans = []
    original_write = scratch._write_and_reopen

    def write_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write_and_reopen", write_spy)
    plans.append(get_physical_plan(query(spark, get_sample_export_dir("sf0.001"))))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.balanced_shards, queries.nearest_neighbours]
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, query):
    result_df = query(spark, get_sample_export_dir("sf0.001"))
    spark_context = spark._jsc.sc()
    first_shuffle_id = spark_context.newShuffleId()
    expected = result_df.collect()
    assert (
        drop_alternate_map_outputs(
            spark_context, range(first_shuffle_id, spark_context.newShuffleId())
        )
        > 0
    )
    assert_same_rows(result_df, expected)


def test_each_pipeline_stage_takes_effect_and_handles_edge_cases(spark):
    data_dir = get_sample_export_dir("sf0.01")
    sample_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    docs_df = documents(spark, sample_df.collect() + make_edge_case_rows()).selectExpr(
        "*", "0L AS n_chars"
    )
    expected_dtypes = docs_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = scratch.materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = docs_df.collect()

    filtered, deduplicated, decontaminated, mixed, encoded = stage_outputs.values()
    quality_labels = dict(
        queries.read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    retained_ids = {row.doc_id for row in filtered}
    assert (
        sum(
            label != (doc_id in retained_ids)
            for doc_id, label in quality_labels.items()
        )
        <= 4
    )
    assert len(filtered) > len({row.text for row in filtered}) > len(deduplicated)
    assert len(deduplicated) > len(decontaminated) > 0.9 * len(deduplicated)
    benchmark_items = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    assert not any(
        item in (row.text or "") for row in decontaminated for item in benchmark_items
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=12)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_same_rows([row[:1] for row in encoded], [row[:1] for row in mixed])
