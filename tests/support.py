"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.plans.common import run_concurrently
from ebbwatch.queries.catalog import all_queries
from ebbwatch.sources import filesystem, schemas
from ebbwatch.sources.export import parse_review_timestamps
from ebbwatch.sources.literals import create_literal_df

RAW_SCHEMAS = {
    "reviews": schemas.REVIEWS,
    "user_accounts": schemas.USER_ACCOUNTS,
    "businesses": schemas.BUSINESSES,
    "checkins": schemas.CHECKINS,
    "tips": schemas.TIPS,
    "review_feed": schemas.REVIEW_FEED,
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_export_dir(scale_factor: str) -> str:
    """Return the sample directory for a scale factor, or exit pytest if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_queries(
    spark: SparkSession, data_dir: str, query_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Run slow queries concurrently and return their results by name."""
    queries = all_queries()
    results = run_concurrently(
        spark, *(partial(queries[name], spark, data_dir) for name in query_names)
    )
    return dict(zip(query_names, results))


def table(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from partial records, filling missing columns with null."""
    rows = [[record.get(column) for column in schema.names] for record in records]
    return create_literal_df(spark, rows, schema)


def create_reviews_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Create a reviews DataFrame, parsing `date` strings into the timestamps operators expect."""
    return parse_review_timestamps(table(spark, schemas.REVIEWS, records))


def create_businesses_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return table(spark, schemas.BUSINESSES, records)


def create_accounts_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return table(spark, schemas.USER_ACCOUNTS, records)


def write_json_lines(path: Path, records: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        json.dumps(record, default=lambda ts: ts.isoformat()) for record in records
    )
    path.write_text("".join(f"{line}\n" for line in lines))


def fill_missing_fields(schema: StructType, *records: Mapping) -> list[dict]:
    """Fill each record's missing schema fields with explicit nulls, as in an export."""
    return [{**dict.fromkeys(schema.names), **record} for record in records]


def collect_by_key(df: DataFrame, key_column: str, *columns: str) -> dict:
    """Collect rows into a dict mapping a unique key to one column value or a tuple of several."""
    rows = df.select(key_column, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} repeats"
    return values_by_key


def assert_same_rows(
    actual: DataFrame | Sequence, expected: DataFrame | Sequence
) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in an export."""
    connection = duckdb.connect()
    for table_name in RAW_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table_name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows match a DuckDB query's result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df, expected.fetchall())


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(pattern: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash once a matching batch is written, just before or after its commit."""
    original_publish = filesystem.publish_text

    def publish_with_failure(spark: SparkSession, path: str, text: str) -> None:
        path_match = re.search(f"{pattern}$", path)
        if after or not path_match:
            original_publish(spark, path, text)
        if path_match:
            raise Stopped(path)

    with mock.patch.object(filesystem, "publish_text", publish_with_failure):
        yield


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines of a text output in part-file order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def compute_pairwise_auc(pairs: Sequence[tuple[int, float]]) -> float:
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    positive_scores = [score for label, score in pairs if label == 1]
    negative_scores = np.array([score for label, score in pairs if label == 0])
    u_statistic = sum(
        (score > negative_scores).sum() + (score == negative_scores).sum() / 2
        for score in positive_scores
    )
    return float(u_statistic / len(positive_scores) / len(negative_scores))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _collect_sorted_rows(data: DataFrame | Sequence) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], rounded_floats

    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(map(tuple, rows), key=get_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
