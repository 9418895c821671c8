"""Resumable end-to-end pipeline, from raw files to the model and dashboards.

Each stage writes a completion marker once all its outputs are complete. The marker records the
stage's inputs: its settings, raw file fingerprints and upstream run IDs. A later run skips a
stage only if its marker still matches and its outputs still exist.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.classifier import ChurnModel
from ebbwatch.plans import (
    audit,
    business_health,
    common,
    dashboards,
    features,
    training,
)
from ebbwatch.settings import (
    DEFAULT_BOOSTING,
    DEFAULT_RULES,
    DEFAULT_SHARES,
    Boosting,
    ChurnRules,
    SplitShares,
)
from ebbwatch.sources import files, filesystem
from ebbwatch.sources.export import ALL_TABLES, Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.schemas import DOUBLE, INT, LONG, STRING, build_schema

logger = logging.getLogger(__name__)

COMPLETION_MARKERS_DIR = "_receipts"
LAST_STAGE = 5

_MANIFEST_SCHEMA = build_schema(
    output=STRING, stage=INT, row_count=LONG, test_auc=DOUBLE
)
_MODEL = "model"


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage: its job, dependencies and named outputs.

    `extras` are additional outputs that must be complete but are not listed in the manifest.
    """

    number: int
    job: Callable[[], object]
    outputs: Mapping[str, str]
    extras: Sequence[str] = ()
    tables: Sequence[str] = ()
    settings: Sequence[object] = ()
    after: Sequence[int] = ()


def run_study(
    spark: SparkSession,
    raw: str | Export,
    processed_dir: str,
    model_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
    shares: SplitShares = DEFAULT_SHARES,
    params: Boosting = DEFAULT_BOOSTING,
    last_stage: int = LAST_STAGE,
) -> DataFrame:
    """Run audit (1), features (2), training (3), business health (4) and dashboards (5).

    Failed audit checks are recorded and do not stop the pipeline. Returns the manifest of the
    stages up to `last_stage`: each `output` with its `stage` and its stored `row_count`, or
    `test_auc` for the model.
    """
    export = Export.of(spark, raw)
    stages = _build_stages(export, processed_dir, model_dir, rules, shares, params)[
        :last_stage
    ]
    run_ids: dict[int, str] = {}
    for stage in stages:
        signature_parts = [
            *map(repr, stage.settings),
            *(
                f"{export.path(table)}: {export.fingerprint(table)}"
                for table in stage.tables
            ),
            *(f"stage {number}: run {run_ids[number]}" for number in stage.after),
        ]
        marker_path = child(
            processed_dir, COMPLETION_MARKERS_DIR, f"stage-{stage.number}.txt"
        )
        run_ids[stage.number] = _run_stage_if_stale(
            spark, stage, "\n".join(signature_parts), marker_path
        )

    def build_manifest_row(stage: _Stage, name: str) -> tuple:
        if name == _MODEL:
            return (
                name,
                stage.number,
                None,
                training.read_test_metric(spark, model_dir, "auc"),
            )
        path = stage.outputs[name]
        if path.endswith(".csv"):
            return name, stage.number, files.count_csv_records(spark, path), None
        return name, stage.number, files.read_id_list(spark, path).count(), None

    tasks = (
        partial(build_manifest_row, stage, name)
        for stage in stages
        for name in stage.outputs
    )
    return create_literal_df(
        spark, common.run_concurrently(spark, *tasks), _MANIFEST_SCHEMA
    )


def _build_stages(
    export: Export,
    processed_dir: str,
    model_dir: str,
    rules: ChurnRules,
    shares: SplitShares,
    params: Boosting,
) -> list[_Stage]:
    spark = export.spark
    get_processed_path = partial(child, processed_dir)
    return [
        _Stage(
            1,
            partial(audit.run_audit, spark, export, processed_dir),
            {"audit": get_processed_path(common.AUDIT)},
            tables=ALL_TABLES,
        ),
        _Stage(
            2,
            partial(features.run_features, spark, export, processed_dir, rules, shares),
            {
                "user_churn_features": get_processed_path(common.USER_FEATURES),
                "train_user_ids": get_processed_path(common.TRAIN_IDS),
                "test_user_ids": get_processed_path(common.TEST_IDS),
            },
            tables=("reviews", "user_accounts"),
            settings=(rules.anchor, rules.inactivity_days, shares.test, shares.seed),
        ),
        _Stage(
            3,
            partial(
                training.run_training, spark, processed_dir, model_dir, shares, params
            ),
            {_MODEL: child(model_dir, common.MODEL)},
            extras=[
                child(model_dir, name)
                for name in (common.HOLDOUT_REPORT, common.TRAINING_HISTORY)
            ],
            settings=(shares, params, model_dir),
            after=[2],
        ),
        _Stage(
            4,
            partial(
                business_health.run_business_health, spark, export, processed_dir, rules
            ),
            {"business_churn_profile": get_processed_path(common.PROFILE_CSV)},
            extras=[get_processed_path(common.PROFILE_TABLE)],
            tables=("businesses", "reviews", "checkins"),
            settings=[rules],
        ),
        _Stage(
            5,
            partial(dashboards.run_dashboards, spark, export, processed_dir),
            {
                name: dashboards.get_dashboard_path(processed_dir, name)
                for name in dashboards.SHEET_NAMES
            },
            tables=["reviews"],
            after=(2, 4),
        ),
    ]


def _run_stage_if_stale(
    spark: SparkSession, stage: _Stage, input_signature: str, marker_path: str
) -> str:
    """Run the stage unless its outputs are complete and its marker matches `input_signature`.

    Returns the ID of the run that produced the outputs.
    """
    if filesystem.exists(spark, marker_path):
        run_id, _, stored_signature = filesystem.read_text(
            spark, marker_path
        ).partition("\n")
        if stored_signature == input_signature and _outputs_are_complete(spark, stage):
            logger.info("stage %d is finished and is skipped", stage.number)
            return run_id
    # Invalidate the old marker first: an interrupted run leaves a mix of old and new outputs.
    filesystem.write_text(spark, marker_path, "")
    logger.info("stage %d starts", stage.number)
    stage.job()
    run_id = uuid.uuid4().hex
    filesystem.write_text(spark, marker_path, f"{run_id}\n{input_signature}")
    return run_id


def _outputs_are_complete(spark: SparkSession, stage: _Stage) -> bool:
    output_checks = (
        (
            ChurnModel.is_saved(spark, path)
            if name == _MODEL
            else files.is_complete(spark, path)
        )
        for name, path in stage.outputs.items()
    )
    return all(output_checks) and all(
        files.is_complete(spark, path) for path in stage.extras
    )
