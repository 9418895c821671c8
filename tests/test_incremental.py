"""Test that delivery jobs and streams recover from interruptions without reprocessing input."""

from __future__ import annotations

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from ebbwatch import ChurnRules
from ebbwatch.operators import moving_anchor
from ebbwatch.plans import deliveries
from ebbwatch.queries import streams_sql
from ebbwatch.sources import filesystem, schemas
from ebbwatch.streaming.activity import (
    BusinessActivityStream,
    ChurnDashboardStream,
    UserLabelStream,
)
from ebbwatch.streaming.ingest import FeedIngestStream
from tests import odd_export
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    fill_missing_fields,
    collect_by_key,
    stop_at_commit,
    write_json_lines,
)

TABLES = odd_export.tables()


def test_stream_rejects_totals_built_with_different_recent_window(
    spark, odd_json, tmp_path
):
    BusinessActivityStream(spark, odd_json, str(tmp_path)).catch_up()
    with pytest.raises(
        ValueError, match="was built with recent reviews from 2021-01-24"
    ):
        BusinessActivityStream(
            spark, odd_json, str(tmp_path), ChurnRules(recent_days=30)
        )


@pytest.mark.parametrize(
    "stream, sql",
    [
        pytest.param(
            BusinessActivityStream, streams_sql.BUSINESS_ACTIVITY_STREAM, id="business"
        ),
        pytest.param(UserLabelStream, streams_sql.USER_CHURN_LABEL_STREAM, id="user"),
        pytest.param(
            ChurnDashboardStream, streams_sql.CHURN_DASHBOARD_STREAM, id="dashboard"
        ),
        pytest.param(FeedIngestStream, streams_sql.REVIEW_FEED_STREAM_LOAD, id="feed"),
    ],
)
def test_restarted_stream_matches_batch_query(
    spark, odd_parquet, tmp_path, stream, sql
):
    raw_dir = odd_export.write_json(
        tmp_path / "raw", {"businesses": TABLES["businesses"]}
    )
    records = TABLES[stream.source_table]

    def write_and_process(*parts):
        for part in parts:
            path = tmp_path / "raw" / f"{stream.source_table}.json" / f"{part}.json"
            write_json_lines(path, records[part::3])
        return stream(spark, raw_dir, str(tmp_path / "store")).catch_up(
            files_per_batch=1
        )

    write_and_process(0)
    # For multi-table streams, the other tables have already committed when this failure occurs.
    last_table = {
        ChurnDashboardStream: "churn_dashboard",
        FeedIngestStream: "quarantine",
    }
    with stop_at_commit(f"{last_table.get(stream, '')}/_commits/.*micro-batch-1"):
        with pytest.raises(Exception, match="Stopped"):
            write_and_process(1, 2)
    with stop_at_commit("micro-batch-2", after=True), pytest.raises(
        Exception, match="Stopped"
    ):
        write_and_process()
    assert_matches_sql(write_and_process(), sql, odd_parquet)


def test_feed_stream_writes_valid_and_quarantined_lines_exactly_once(
    spark, odd_parquet, tmp_path
):
    stream = FeedIngestStream(spark, odd_parquet, str(tmp_path))
    ingest_log = stream.catch_up(files_per_batch=2).collect()
    assert stream.reviews.read().count() == sum(row.good_lines for row in ingest_log)
    lines_by_id = {line["line_id"]: line["line"] for line in TABLES["review_feed"]}
    quarantined = stream.quarantine.read().collect()
    assert len(quarantined) == sum(row.bad_lines for row in ingest_log) > 0
    assert all(row.line == lines_by_id[row.line_id] for row in quarantined)


def test_new_review_clears_churn_flag_in_running_stream(spark, tmp_path):
    listing = {"business_id": "b", "state": "PA", "categories": "Food", "is_open": 1}
    write_json_lines(
        tmp_path / "businesses.json", fill_missing_fields(schemas.BUSINESSES, listing)
    )
    old_reviews = (
        fill_missing_fields(schemas.REVIEWS, {"business_id": "b", "date": "2019-01-01"})
        * 10
    )
    write_json_lines(tmp_path / "reviews.json" / "old", old_reviews)
    write_json_lines(tmp_path / "new", [{"business_id": "b", "date": "2021-12-01"}])
    stream = ChurnDashboardStream(spark, str(tmp_path), str(tmp_path / "store"))
    query = stream.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert stream.read().collect() == [("PA", "Food", 1, 1, 1.0)]
        (tmp_path / "new").rename(tmp_path / "reviews.json" / "new")
        query.processAllAvailable()
        assert stream.read().collect() == [("PA", "Food", 1, 0, 0.0)]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


JOBS = [
    deliveries.run_history_append,
    deliveries.run_business_merge,
    deliveries.run_user_merge,
    deliveries.run_relabel,
    deliveries.run_flag_refresh,
]


def write_small_export(
    export_dir, reviews, *lines, listings=({"business_id": "b", "is_open": 1},)
):
    """Write an export with one feed line per (batch_no, review). Delivery n arrives in month n."""
    feed = [
        {
            "line_id": line_id,
            "batch_no": batch_no,
            "arrived_at": datetime(2022, batch_no, 20),
            "line": json.dumps(review),
        }
        for line_id, (batch_no, review) in enumerate(lines)
    ]
    tables = {
        "reviews": fill_missing_fields(schemas.REVIEWS, *reviews),
        "businesses": fill_missing_fields(schemas.BUSINESSES, *listings),
        "review_feed": feed,
    }
    return odd_export.write_json(export_dir, tables)


@pytest.mark.parametrize("job", JOBS)
def test_rejects_applied_delivery_with_added_lines(spark, tmp_path, job):
    line = (1, {"user_id": "u", "business_id": "b"})
    store_dir = str(tmp_path / "store")
    job(spark, write_small_export(tmp_path / "arriving", [], line), store_dir)
    with pytest.raises(
        ValueError, match="delivery 1 had 1 lines when it was applied and has 2"
    ):
        job(spark, write_small_export(tmp_path / "arrived", [], line, line), store_dir)


def test_vote_overflow_nulls_only_the_affected_sum(spark, tmp_path):
    raw_dir = write_small_export(
        tmp_path / "raw",
        [{"user_id": "other", "useful": 5}],
        (1, {"user_id": "u", "useful": 2**63 - 1, "funny": 1}),
        (2, {"user_id": "u", "useful": 1, "funny": 1}),
    )
    merged_df = deliveries.run_user_merge(spark, raw_dir, str(tmp_path / "store"))
    assert collect_by_key(merged_df, "user_id", "useful_sum", "funny_sum") == {
        "u": (None, 2),
        "other": (5, 0),
    }


def test_flag_refresh_evaluates_only_updated_and_due_businesses(
    spark, tmp_path, monkeypatch
):
    review_dates = {
        "delivered": "2015-01-01",
        "due": "2021-02-01",
        "fresh": "2022-01-01",
        "old": "2015-01-01",
    }
    reviews = [
        {"business_id": business_id, "date": date}
        for business_id, date in review_dates.items()
    ] * 10
    listings = [
        {"business_id": business_id, "is_open": 1} for business_id in review_dates
    ]
    line = (3, {"business_id": "delivered", "date": "2022-03-01"})
    evaluated_ids = []
    original_refresh = moving_anchor.changed_business_status

    def refresh_spy(stored_df, *args):
        evaluated_ids.append({row.business_id for row in stored_df.collect()})
        return original_refresh(stored_df, *args)

    def refresh_and_get_flagged_ids(raw_dir):
        flags_df = deliveries.run_flag_refresh(spark, raw_dir, str(tmp_path / "store"))
        return {row.business_id for row in flags_df.filter("churn_flag").collect()}

    monkeypatch.setattr(moving_anchor, "changed_business_status", refresh_spy)
    raw_dir = write_small_export(tmp_path / "raw", reviews, line, listings=listings)
    assert refresh_and_get_flagged_ids(raw_dir) == {"due", "old"}
    assert evaluated_ids == [set(), {"delivered", "due"}]

    listings[-1] = {"business_id": "old", "is_open": None}
    assert refresh_and_get_flagged_ids(
        write_small_export(
            tmp_path / "closed", reviews, line, (4, {}), listings=listings
        )
    ) == {"due"}


def test_compaction_preserves_rows_and_recovers_from_interruption(
    spark, odd_parquet, tmp_path
):
    store_dir = str(tmp_path)
    expected_rows = deliveries.run_history_append(
        spark, odd_parquet, store_dir
    ).collect()
    for after in (False, True):
        with stop_at_commit("compaction-5", after), pytest.raises(Stopped):
            deliveries.run_history_compaction(spark, store_dir)
        assert_same_rows(
            deliveries.run_history_append(spark, odd_parquet, store_dir), expected_rows
        )
    file_counts_df, orphaned_dirs_df = deliveries.run_history_compaction(
        spark, store_dir
    )
    before, after = file_counts_df.collect()
    assert before.files_stored > after.files_stored == after.files_read
    assert orphaned_dirs_df.isEmpty() and not list(tmp_path.glob("*/*.part.*"))
    assert_same_rows(
        deliveries.run_history_append(spark, odd_parquet, store_dir), expected_rows
    )


def test_compaction_reports_but_retains_orphaned_dirs_from_previous_runs(
    spark, odd_parquet, tmp_path, monkeypatch
):
    deliveries.run_history_append(spark, odd_parquet, str(tmp_path))
    monkeypatch.setattr(filesystem, "_OWN_FOLDERS", set())
    file_counts_df, orphaned_dirs_df = deliveries.run_history_compaction(
        spark, str(tmp_path)
    )
    before, after = file_counts_df.collect()
    assert after.files_read < before.files_read
    assert [Path(row.unused_folder).is_dir() for row in orphaned_dirs_df.collect()] == [
        True
    ] * 3


@pytest.mark.parametrize(
    "restored, message",
    [
        (["first/business_activity"], "ahead of its checkpoint"),
        (["first/_checkpoint"], "behind its checkpoint"),
        (
            ["first/business_activity", "second/_checkpoint"],
            "was built with checkpoint",
        ),
    ],
)
def test_stream_rejects_mismatched_table_and_checkpoint(
    spark, odd_json, tmp_path, restored, message
):
    for subdir in restored:
        BusinessActivityStream(
            spark, odd_json, str((tmp_path / subdir).parent)
        ).catch_up()
        shutil.copytree(tmp_path / subdir, tmp_path / "mixed" / Path(subdir).name)
    with pytest.raises(ValueError, match=message):
        BusinessActivityStream(spark, odd_json, str(tmp_path / "mixed")).catch_up()


def test_dashboard_reflects_updated_listings(spark, tmp_path):
    def write_and_process(state, category):
        listing = {
            "business_id": "b",
            "state": state,
            "categories": category,
            "is_open": 1,
        }
        write_json_lines(
            tmp_path / "businesses.json",
            fill_missing_fields(schemas.BUSINESSES, listing),
        )
        old_reviews = fill_missing_fields(
            schemas.REVIEWS, {"business_id": "b", "date": "2019-01-01"}
        )
        write_json_lines(tmp_path / "reviews.json" / category, old_reviews * 5)
        stream = ChurnDashboardStream(spark, str(tmp_path), str(tmp_path / "store"))
        return stream.catch_up().collect()

    assert write_and_process("PA", "Food") == [("PA", "Food", 1, 0, 0.0)]
    assert write_and_process("NJ", "Bakeries") == [("NJ", "Bakeries", 1, 1, 1.0)]
