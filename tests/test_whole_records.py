"""Tests for reading well-formed records from a synthetic review file with some malformed lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from ebbwatch import Export
from ebbwatch.sources import json_lines
from ebbwatch.sources.schemas import REVIEWS
from tests.support import get_physical_plan

LINES = [
    '{"review_id":"plain","stars":4,"useful":2,"date":"2020-01-02"}',
    '{"review_id":"mistyped","stars":"four","useful":1.5,"date":"2020-01-03"}',
    '{"review_id":"repeated","stars":1,"stars":5,"text":1.50,"date":{"day":[1]}}',
    '{"review_id":"extra","malformed":"yes","values":[]}',
    "{}",
    '{"review_id":"first"},{"review_id":"second"}',
    '{"review_id":"cut","stars":',
    '[{"review_id":"listed"}]',
    "null",
    "",
]


def test_filters_malformed_review_lines_without_extra_json_parse(spark, tmp_path):
    (tmp_path / "reviews.json").write_text("\n".join(LINES) + "\n")
    export = Export(spark, str(tmp_path))
    records_df = export.records("reviews")
    lines_df = export.lines("reviews")
    filter_nodes = [
        node for node in get_physical_plan(records_df).splitlines() if "Filter " in node
    ]
    assert filter_nodes and not any("from_json" in node for node in filter_nodes)

    parsed_df = lines_df.filter(json_lines.is_single_json_object()).select(
        F.from_json("line", REVIEWS)
    )
    expected = [record for (record,) in parsed_df.collect()]
    assert records_df.collect() == expected and len(expected) == 5
