"""Test the outputs written by the batch jobs."""

from __future__ import annotations

import csv
import json
import logging
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from ebbwatch import Boosting, ChurnRules, Export
from ebbwatch.model.classifier import ChurnModel
from ebbwatch.plans import (
    audit,
    business_health,
    common,
    dashboards,
    features,
    training,
)
from ebbwatch.session import session_settings
from ebbwatch.sources import files, schemas
from tests import odd_export
from tests.support import collect_by_key, get_sample_export_dir, read_output_lines

FAST_BOOSTING = Boosting(max_depth=2, max_rounds=4, patience=2)


def read_csv_records(output_path):
    return list(csv.DictReader(read_output_lines(output_path)))


def test_audit_writes_failed_checks_previews_and_invalid_states(
    spark, odd_json, tmp_path
):
    findings = audit.run_audit(spark, odd_json, str(tmp_path))
    passed = {
        row["table_name"]: row["passed"]
        for row in read_csv_records(tmp_path / common.AUDIT)
    }
    assert len(passed) == 5 and [
        name for name in passed if passed[name] == "false"
    ] == ["reviews"]
    previews = read_csv_records(tmp_path / common.PREVIEWS)
    review_previews = [
        json.loads(row["record"]) for row in previews if row["table_name"] == "reviews"
    ]
    assert [record["review_id"] for record in review_previews] == ["r0", "r1", "r2"]
    assert {None, "", "pa"} <= set(
        collect_by_key(findings.invalid_states, "state", "business_count")
    )


def test_split_ids_are_stratified_by_label_and_overwritten_on_rerun(spark, tmp_path):
    raw_dir = get_sample_export_dir("sf0.001")
    processed_dir = str(tmp_path)
    features.run_features(
        spark, raw_dir, processed_dir, ChurnRules(anchor=datetime(2020, 1, 1))
    )
    outputs = features.run_features(spark, raw_dir, processed_dir)
    labels = collect_by_key(outputs.table, "user_id", "churn_label")
    ids_by_split = {
        "train": read_output_lines(tmp_path / common.TRAIN_IDS),
        "test": read_output_lines(tmp_path / common.TEST_IDS),
        "all": sorted(labels),
    }
    assert sorted(ids_by_split["train"] + ids_by_split["test"]) == ids_by_split["all"]
    counts = {
        (split, label): count for split, label, count in outputs.label_counts.collect()
    }
    for label in (0, 1):
        assert counts["test", label] == (15 * counts["all", label] + 50) // 100
        for split, ids in ids_by_split.items():
            assert counts[split, label] == sum(
                labels[user_id] == label for user_id in ids
            )


def test_profile_allows_missing_checkins_and_preserves_empty_strings(spark, tmp_path):
    tables = {name: odd_export.tables()[name] for name in ("businesses", "reviews")}
    raw_dir = odd_export.write_json(tmp_path / "raw", tables)
    profile_df, totals_df = business_health.run_business_health(
        spark, raw_dir, str(tmp_path)
    )
    rows = profile_df.collect()
    assert {row.checkins_total for row in rows} == {None}
    assert {"", None} <= {row.categories for row in rows}
    assert totals_df.first().flagged == sum(row.churn_flag for row in rows) > 0
    for name in (
        common.PROFILE_CSV,
        "state_business_churn.csv",
        "business_churn_by_category.csv",
    ):
        assert files.is_complete(spark, str(tmp_path / name))


def test_dashboard_job_writes_sorted_files_and_is_idempotent(spark, tmp_path):
    raw_dir = get_sample_export_dir("sf0.01")
    processed_dir = str(tmp_path)
    features.run_features(spark, raw_dir, processed_dir)
    business_health.run_business_health(spark, raw_dir, processed_dir)
    run_outputs = []
    for _ in range(2):
        dashboards.run_dashboards(spark, raw_dir, processed_dir)
        run_outputs.append(
            [
                read_output_lines(tmp_path / f"{name}.csv")
                for name in dashboards.SHEET_NAMES
            ]
        )
    assert run_outputs[0] == run_outputs[1]
    assert [lines[0] for lines in run_outputs[0]] == [
        "main_cat,total_business,churned,churn_rate",
        "state,total_business,churned,churn_rate",
        "open_year,total,churned,churn_rate",
        "year,month,churned_count",
        "act_bin,users,churned,retention",
        "state,total_users,churned,churn_rate",
    ]
    category_rows, _, year_rows, *_ = (
        list(csv.DictReader(lines)) for lines in run_outputs[0]
    )
    assert category_rows == sorted(category_rows, key=lambda row: -int(row["churned"]))
    assert year_rows == sorted(year_rows, key=lambda row: row["open_year"])


def test_dashboards_read_large_feature_file_in_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    raw_dir = get_sample_export_dir("sf0.001")
    processed_dir = str(tmp_path)
    features_df = features.run_features(spark, raw_dir, processed_dir).table
    files.write_csv(
        features_df.checkpoint().coalesce(1), str(tmp_path / common.USER_FEATURES)
    )
    business_health.run_business_health(spark, raw_dir, processed_dir)
    partition_counts = []
    original_materialize = dashboards.materialize

    def materialize_spy(df):
        partition_counts.append(df.select(F.spark_partition_id()).distinct().count())
        return original_materialize(df)

    monkeypatch.setattr(dashboards, "materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        dashboards.run_dashboards(spark, raw_dir, processed_dir)
    assert len(partition_counts) == 1 and partition_counts[0] > 1


def test_user_reports_are_skipped_without_the_compact_table(
    spark, odd_json, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        overview_df = dashboards.run_inactivity_dashboards(
            spark, odd_json, str(tmp_path)
        )
    assert {row.report for row in overview_df.collect()} == set(
        dashboards.SHEET_NAMES[:4]
    )
    assert "the two user reports are skipped" in caplog.text


def test_compact_training_scores_users_with_null_features_and_edge_case_ids(
    spark, odd_json, tmp_path
):
    processed_dir = str(tmp_path / "processed")
    models_dir = str(tmp_path / "models")
    features_df = features.run_compact_features(spark, odd_json, processed_dir).table
    assert features_df.filter("review_count IS NULL").count() > 0
    outputs = training.run_compact_training(
        spark, processed_dir, models_dir, params=FAST_BOOSTING, refit=True
    )
    scores = collect_by_key(outputs.scores, "user_id", "score")
    loaded_model = ChurnModel.load(spark, f"{models_dir}/{common.MODEL}")
    assert loaded_model.features == [
        "review_count",
        "average_stars",
        "review_mean_stars",
        "review_cnt",
    ]
    assert collect_by_key(loaded_model.score(features_df), "user_id", "score") == scores

    assert (
        json.loads(Path(models_dir, common.MODEL, "settings.json").read_text())[
            "max_rounds"
        ]
        == 4
    )
    history = read_csv_records(Path(models_dir, common.TRAINING_HISTORY))
    assert history[loaded_model.rounds - 1]["is_best"] == "true"
    assert all(0 <= float(row["validation_auc"]) <= 1 for row in history)

    holdout_counts = collect_by_key(
        outputs.split_balance.filter("split = 'test'"), "churn_label", "users"
    )
    for row in outputs.holdout_report.collect():
        assert (row.negatives, row.positives) == (holdout_counts[0], holdout_counts[1])
    assert outputs.roc_curve.tail(1)[0][-2:] == (1.0, 1.0)
    assert outputs.precision_recall_curve.tail(1)[0].predicted == sum(
        holdout_counts.values()
    )


def test_training_includes_extra_features_but_drops_leaky_columns(
    spark, odd_json, tmp_path
):
    processed_dir = str(tmp_path)
    features_df = features.run_features(
        spark, Export(spark, odd_json), processed_dir
    ).table
    extended_df = features_df.selectExpr(
        "fans > 5 AS popular", "*", "churn_label AS days_since_last_review"
    )
    files.write_csv(extended_df.checkpoint(), str(tmp_path / common.USER_FEATURES))
    schema = schemas.build_schema(
        **schemas.get_column_types(schemas.USER_FEATURES), popular=schemas.BOOLEAN
    )
    outputs = training.run_training(
        spark, processed_dir, processed_dir, params=FAST_BOOSTING, schema=schema
    )
    assert outputs.model.features == ["popular", *schemas.USER_FEATURES.names[3:]]
