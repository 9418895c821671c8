from __future__ import annotations

import logging
import re

import pytest

from ebbwatch import Boosting, ChurnRules
from ebbwatch.plans import business_health, common
from ebbwatch.plans.study import run_study
from tests import odd_export
from tests.support import Stopped, write_json_lines

FAST_BOOSTING = Boosting(max_depth=2, max_rounds=4, patience=2)


@pytest.fixture(scope="module")
def unbroken(spark, odd_json, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("unbroken")
    return run_study(
        spark,
        odd_json,
        str(output_dir),
        str(output_dir / "models"),
        params=FAST_BOOSTING,
    ).collect()


@pytest.fixture
def study(spark, tmp_path, caplog):
    """Provide a study runner that reuses its directories and returns (executed stages, manifest)."""
    raw_dir = odd_export.write_json(tmp_path / "raw", odd_export.tables())

    def run(**options):
        caplog.clear()
        with caplog.at_level(logging.INFO, "ebbwatch"):
            output_dirs = str(tmp_path), str(tmp_path / "models")
            manifest = run_study(
                spark, raw_dir, *output_dirs, params=FAST_BOOSTING, **options
            ).collect()
        return list(map(int, re.findall(r"stage (\d) starts", caplog.text))), manifest

    return run


def test_manifest_counts_records_not_lines(unbroken):
    tables = odd_export.tables()
    counts = {row.output: row.row_count for row in unbroken}
    user_ids = {review["user_id"] for review in tables["reviews"]} - {None}
    assert [row.stage for row in unbroken] == [1, 2, 2, 2, 3, 4, 5, 5, 5, 5, 5, 5]
    assert counts["user_churn_features"] == len(user_ids)
    assert counts["train_user_ids"] + counts["test_user_ids"] == len(user_ids)
    assert counts["business_churn_profile"] == len(tables["businesses"])
    assert (counts["audit"], counts["user_activity_retention"], counts["model"]) == (
        5,
        4,
        None,
    )
    assert [row.output for row in unbroken if row.test_auc is not None] == ["model"]


def test_reruns_only_incomplete_or_stale_stages(study, unbroken, tmp_path, monkeypatch):
    assert study(last_stage=2) == ([1, 2], unbroken[:4])
    assert study() == ([3, 4, 5], unbroken)
    assert study() == ([], unbroken)

    def simulate_failure(*args):
        raise Stopped

    # A run with different churn rules fails after partially overwriting the stage 4 output.
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(business_health, "hand_off_profile", simulate_failure)
        study(rules=ChurnRules(min_history=500))
    assert study() == ([4, 5], unbroken)

    (tmp_path / common.AUDIT / "_SUCCESS").unlink()
    assert study() == ([1], unbroken)

    write_json_lines(tmp_path / "raw" / "checkins.json", [])
    assert study() == ([1, 4, 5], unbroken)
