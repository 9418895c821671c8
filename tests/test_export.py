from __future__ import annotations

import gzip
import json
from datetime import datetime

import pytest

from ebbwatch import Export
from ebbwatch.plans.audit import run_audit, run_preflight
from ebbwatch.sources import schemas
from ebbwatch.sources.feed import parse_lines
from tests.support import fill_missing_fields, collect_by_key, write_json_lines


@pytest.mark.parametrize("job", [run_audit, run_preflight])
def test_missing_directory_error_includes_path(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="raw folder .*nowhere does not exist"):
        job(spark, str(tmp_path / "nowhere"))


def test_missing_table_raises_except_for_checkins(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no reviews.json"):
        export.reviews()
    assert export.checkins().schema == schemas.CHECKINS
    assert export.checkins().count() == 0


def test_rejects_multiple_files_for_same_table(spark, tmp_path):
    for filename in ("new_review.json", "old_review.json"):
        write_json_lines(tmp_path / filename, [])
    with pytest.raises(ValueError, match="more than once"):
        Export(spark, str(tmp_path)).reviews()


def test_reads_compressed_files_with_source_system_names(spark, tmp_path):
    line = b'{"user_id":"u","joined":"2019-05-05","shoe_size":9}\n'
    (tmp_path / "site_2024_user.json.gz").write_bytes(gzip.compress(line))
    optional_fields = schemas.USER_ACCOUNTS.names[1:]
    accounts_df = Export(
        spark, str(tmp_path), {"member_since": "joined"}, optional_fields
    ).accounts()
    assert accounts_df.columns == schemas.USER_ACCOUNTS.names
    assert collect_by_key(accounts_df, "user_id", "member_since", "fans") == {
        "u": ("2019-05-05", None)
    }


def test_invalid_dates_and_nan_become_null_without_dropping_rows(spark, tmp_path):
    records = [
        {"review_id": "a", "date": "2020-01-02", "stars": 4},
        {"review_id": "b", "date": "yesterday", "stars": float("nan")},
    ]
    write_json_lines(
        tmp_path / "reviews.jsonl", fill_missing_fields(schemas.REVIEWS, *records)
    )
    reviews_by_id = collect_by_key(
        Export(spark, str(tmp_path)).reviews(), "review_id", "date", "stars"
    )
    assert reviews_by_id == {"a": (datetime(2020, 1, 2), 4.0), "b": (None, None)}


def test_fields_come_from_source_files_not_declared_schema(spark, tmp_path):
    records = [{"business_id": "a", "hours": {"monday": None}}, {"wifi": None}]
    write_json_lines(tmp_path / "businesses.json", records)
    fields_df = Export(spark, str(tmp_path)).fields("businesses")
    assert sorted(row.field for row in fields_df.collect()) == [
        "business_id",
        "hours",
        "wifi",
    ]


def test_reads_very_long_strings_without_truncation(spark, tmp_path):
    text = "2020-01-01 10:00:00, " * 1_000_000
    write_json_lines(
        tmp_path / "review_feed.json", [{"line": json.dumps({"text": text})}]
    )
    parsed_df = parse_lines(Export(spark, str(tmp_path)).feed())
    assert parsed_df.selectExpr("length(text)").collect() == [(len(text),)]
