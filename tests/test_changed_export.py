"""Tests for a synthetic export with extra, renamed and missing fields and malformed lines."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from ebbwatch import Export
from ebbwatch.plans import audit, common, export_load, features
from ebbwatch.sources.export import ALL_TABLES
from tests import odd_export
from tests.support import assert_same_rows, collect_by_key

TABLES = {name: odd_export.tables()[name] for name in ALL_TABLES}
MALFORMED_LINES = [
    '{"user_id":"cut off","only_here":{"a":1}',
    "",
    "[1]",
    '{"user_id":"x"} {}',
]
COLUMN_MAPPING = {"member_since": "joined"}


def rename_field(records, old_name, new_name):
    return [
        {new_name if key == old_name else key: value for key, value in row.items()}
        for row in records
    ]


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("changed")
    drifted_tables = {
        **TABLES,
        "user_accounts": rename_field(
            TABLES["user_accounts"], "member_since", "joined"
        ),
        "businesses": rename_field(TABLES["businesses"], "open_date", "attributes"),
        "tips": [
            *[{"Text": None}] * 300,
            {"date": "2020-01-02", "a.b": [1]},
            {"a.b": True},
        ],
    }
    odd_export.write_json(raw_dir, drifted_tables)
    with (raw_dir / "user_accounts.json").open("a") as file:
        file.writelines(f"{line}\n" for line in MALFORMED_LINES)
    return str(raw_dir)


def test_audit_reports_schema_drift_and_counts_malformed_lines_separately(spark, raw):
    audit_result = audit.run_audit(spark, raw)
    fields = {(row.table_name, row.field): row for row in audit_result.fields.collect()}
    assert fields["user_accounts", "member_since"].status == "missing"
    assert (
        fields["user_accounts", "joined"].status
        == fields["tips", "Text"].status
        == "unexpected"
    )
    assert ("user_accounts", "only_here") not in fields
    assert fields["tips", "a.b"].kinds == "array,boolean"
    assert fields["tips", "date"].null_rate == pytest.approx(301 / 302)
    assert fields["user_accounts", "fans"].broken_lines == len(MALFORMED_LINES)

    summary = collect_by_key(
        audit_result.summary, "table_name", "row_count", "worst_column"
    )
    assert summary["user_accounts"][0] == len(TABLES["user_accounts"])
    assert summary["tips"] == (302, "Text")
    preview_records = [
        json.loads(row.record) for row in audit_result.previews.collect()
    ]
    assert sum("attributes" in record for record in preview_records) == 3


def test_features_raise_on_missing_field_instead_of_writing_zeros(
    spark, raw, odd_json, tmp_path
):
    with pytest.raises(
        ValueError, match="user_accounts.json has member_since; .* --field member_since"
    ):
        features.run_features(spark, raw, str(tmp_path))
    assert not (tmp_path / common.USER_FEATURES).exists()
    mapped_result = features.run_features(
        spark, Export(spark, raw, COLUMN_MAPPING), str(tmp_path / "mapped")
    )
    assert_same_rows(
        mapped_result.table, features.run_features(spark, odd_json, str(tmp_path)).table
    )


def test_load_maps_fields_quarantines_malformed_lines_and_preserves_output_on_rejection(
    spark, raw, odd_json, tmp_path
):
    summary_df = export_load.run_export_load(
        spark, Export(spark, raw, COLUMN_MAPPING), str(tmp_path)
    )
    summary = {row.table_name: row for row in summary_df.collect()}
    tip_date = datetime(2020, 1, 2)
    assert summary["tips"][1:] == (
        302,
        0,
        "business_id,compliment_count,text,user_id",
        1,
        tip_date,
        tip_date,
    )
    assert summary["businesses"].absent_fields == "open_date"
    assert summary["user_accounts"][1:4] == (
        len(TABLES["user_accounts"]),
        len(MALFORMED_LINES),
        "",
    )
    assert_same_rows(
        Export(spark, str(tmp_path)).accounts(), Export(spark, odd_json).accounts()
    )
    quarantine_df = spark.read.parquet(str(tmp_path / export_load.BROKEN_LINES))
    assert_same_rows(
        quarantine_df, [("user_accounts", line) for line in MALFORMED_LINES]
    )

    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="user_accounts.json has member_since"):
        export_load.run_export_load(spark, raw, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before
