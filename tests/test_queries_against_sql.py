"""Check that every query with reference SQL returns the same columns and rows as DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from ebbwatch.queries import jobs
from ebbwatch.queries.catalog import all_queries
from tests.support import assert_matches_sql, get_sample_export_dir

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_export(spark, name):
    data_dir = get_sample_export_dir("sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(spark, odd_parquet, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_parquet), get_reference_sql(name), odd_parquet
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_parquet, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_parquet), get_reference_sql(name), empty_parquet
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if hasattr(jobs, name)]
)
def test_json_lines_results_match_parquet(spark, odd_json, odd_parquet, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_json), get_reference_sql(name), odd_parquet
    )
