from __future__ import annotations

import csv
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.session import session_settings
from ebbwatch.sources import files, filesystem, scratch
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tests.support import assert_same_rows, read_output_lines

SPECIAL_CHARS = " \t\r\n,\"\\#'aé😀\0\ufeff"
SPECIAL_TEXT_STRATEGY = st.text(alphabet=SPECIAL_CHARS, min_size=1, max_size=6)
MIXED_TYPES_SCHEMA = build_schema(
    first=STRING,
    count=LONG,
    value=DOUBLE,
    time=TIMESTAMP_NTZ,
    flag=BOOLEAN,
    last=STRING,
)
MIXED_ROW_STRATEGY = st.tuples(
    st.none() | SPECIAL_TEXT_STRATEGY,
    st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(allow_nan=False),
    st.none() | st.datetimes().map(lambda ts: ts.replace(microsecond=0)),
    st.none() | st.booleans(),
    SPECIAL_TEXT_STRATEGY | st.sampled_from(["None", "NA", "null"]),
)


@given(rows=st.lists(MIXED_ROW_STRATEGY, min_size=60, max_size=60))
@example(rows=[("a\r\nb", 1, 0.1 + 0.2, datetime(2018, 11, 4, 0, 30), True, "c\r")])
def test_csv_round_trip(spark, tmp_path, rows):
    path = str(tmp_path / "rows.csv")
    files.write_csv(create_literal_df(spark, rows, MIXED_TYPES_SCHEMA), path)
    actual_rows = [
        tuple(row) for row in files.read_csv(spark, path, MIXED_TYPES_SCHEMA).collect()
    ]
    assert sorted(actual_rows, key=repr) == sorted(rows, key=repr)
    assert files.count_csv_records(spark, path) == len(rows)


def test_id_list_round_trip(spark, tmp_path):
    ids = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    path = str(tmp_path / "ids.txt")
    rows = [(user_id,) for user_id in ids]
    files.write_id_list(
        create_literal_df(spark, rows, build_schema(user_id=STRING)), path
    )
    assert_same_rows(files.read_id_list(spark, path), rows)
    assert files.count_csv_records(spark, path, header=False) == len(ids)


def test_csv_doubles_quotes_and_writes_nulls_as_empty_fields(spark, tmp_path):
    df = create_literal_df(
        spark, [('say "hi"', None, "")], build_schema(a=STRING, b=LONG, c=STRING)
    )
    files.write_csv(df, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == ["a,b,c", '"say ""hi""",,']


@pytest.mark.parametrize(
    "write", [files.write_csv, files.write_parquet, files.write_id_list]
)
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            write(spark.range(1).toDF("user_id"), str(path))
    assert notes_path.read_text() == "keep me"


@pytest.mark.parametrize("read", [files.read_csv, files.read_parquet])
def test_read_rejects_partially_written_output(spark, tmp_path, read):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="is unfinished"):
        read(spark, str(tmp_path), MIXED_TYPES_SCHEMA)


def test_external_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(b"note,b,a\r\nx,2,1\r\n")
    schema = build_schema(a=LONG, b=DOUBLE)
    assert files.CsvInput(spark, str(path)).read(schema).first() == ("x", 2.0, 1)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(
            spark, str(path), build_schema(note=STRING, a=LONG, b=LONG)
        ).collect()


@pytest.mark.parametrize(
    "note, is_split", [('a, "b" ', True), ("a\nb", False), ("a\rb", False)]
)
def test_large_csv_is_splittable_unless_values_are_multiline(
    spark, tmp_path, note, is_split
):
    rows = [(i, note) for i in range(2000)]
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("number", "note"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = files.CsvInput(spark, str(tmp_path / "in.csv")).read(
            build_schema(number=LONG)
        )
        assert_same_rows(df, rows)
        assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split


@pytest.mark.parametrize(
    "odd_id, is_split", [('a, "b" ', True), (" ", True), ("", True), ("a\nb", False)]
)
def test_large_id_list_is_splittable_unless_an_id_is_multiline(
    spark, tmp_path, odd_id, is_split
):
    ids = [(odd_id,), *((f"user{i}",) for i in range(2000))]
    path = str(tmp_path / "ids")
    files.write_id_list(
        create_literal_df(spark, ids, build_schema(user_id=STRING)).coalesce(1), path
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ids_df = files.read_id_list(spark, path)
        assert_same_rows(ids_df, ids)
        assert (
            ids_df.select(F.spark_partition_id()).distinct().count() > 1
        ) == is_split


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with scratch.short_lived_tables(spark) as materialize:
        materialized_df = materialize(spark.range(50).repartition(3))
        data_files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
        assert materialized_df.count() == 50 and all(
            path.exists() for path in data_files
        )
    assert not any(path.exists() for path in data_files)


def test_unmanaged_directory_is_never_removed(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.create_managed_folder(spark, str(tmp_path))
    with pytest.raises(PermissionError):
        filesystem.remove_managed_folder(spark, str(tmp_path))
    assert tmp_path.is_dir()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    checkpoint_dir = Path(urlparse(scratch.ensure_checkpoint_dir(spark)).path)
    assert materialized_df.count() == 5
    assert all(
        Path(urlparse(uri).path).is_relative_to(checkpoint_dir)
        for uri in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_read_from_session_config():
    context = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.ensure_checkpoint_dir(session) == "hdfs:///shared"
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
