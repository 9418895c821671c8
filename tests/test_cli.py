from __future__ import annotations

import pytest

from ebbwatch.cli import main
from ebbwatch.sources import schemas
from tests import odd_export
from tests.support import fill_missing_fields, read_output_lines

FAST_BOOSTING_ARGS = "--max-depth 2 --max-rounds 3 --patience 1"


@pytest.fixture
def run(spark, odd_json, tmp_path, capsys):
    """Provide a CLI runner that expands `{raw}` and `{out}` to directories and returns stdout."""

    def run_command(command):
        argv = [arg.format(raw=odd_json, out=tmp_path) for arg in command.split()]
        assert main(argv) == 0, capsys.readouterr().err
        return capsys.readouterr().out

    return run_command


def test_scoring_pipeline_end_to_end(run, tmp_path):
    run("features --raw {raw} --processed {out} --anchor 2021-06-01 --test 0.5")
    test_ids = read_output_lines(tmp_path / "test_user_ids.txt")
    train_ids = read_output_lines(tmp_path / "train_user_ids.txt")
    assert abs(len(test_ids) - len(train_ids)) <= 3
    assert "average_precision" in run(
        "train --processed {out} --models {out} " + FAST_BOOSTING_ARGS
    )
    path_args = (
        "--model {out}/churn_model --input {out}/user_churn_features.csv --output {out}"
    )
    run("score " + path_args)
    assert (
        read_output_lines(tmp_path / "user_scores.csv")[0] == "user_id,score,prediction"
    )
    assert "mean_impact" in run("explain " + path_args)
    assert len(read_output_lines(tmp_path / "feature_impact_summary.csv")) == 1 + 15
    assert "old_score" in run(
        "rescore --raw {raw} --model {out}/churn_model --store {out}/store"
    )


def test_anchor_date_can_be_derived_from_data(run):
    command = "business-health --raw {raw} --processed {out} --anchor "
    assert (
        run(command + "month_end")
        == run(command + "2031-05-31")
        != run(command + "2022-01-19")
    )


def test_query_handles_shifted_dates_and_renamed_field(run, tmp_path):
    businesses = [
        {"business_id": state, "state": state, "is_open": 1} for state in ("PA", "FL")
    ]

    def query_top_states(year, options=""):
        dates = {"PA": f"{year - 2}-01-10", "FL": f"{year}-01-10"}
        reviews = [
            {"business_id": state, "written": date} for state, date in dates.items()
        ]
        tables = {
            "businesses": fill_missing_fields(schemas.BUSINESSES, *businesses),
            "reviews": fill_missing_fields(schemas.REVIEWS, *reviews) * 10,
        }
        raw_dir = odd_export.write_json(tmp_path / str(year), tables)
        return run(
            f"query top_states_by_churned --raw {raw_dir} --field date written {options}"
        )

    expected = query_top_states(2022)
    assert "PA" in expected and "FL" not in expected
    assert (
        query_top_states(2030, "--anchor latest") == expected != query_top_states(2030)
    )
    assert "PA" not in query_top_states(2030, "--anchor latest --inactivity-days 800")


def test_history_can_be_compacted(run):
    run("append-history --raw {raw} --store {out} --before-batch 7")
    assert "files_stored" in run("compact-history --store {out}")


@pytest.mark.parametrize(
    "command, column",
    [
        ("preflight --raw {raw}", "anchor_date"),
        ("audit --raw {raw}", "worst_column"),
        ("drift --raw {raw}", "broken_lines"),
        ("load-export --raw {raw} --output {out}", "stored_rows"),
        (
            "reports --raw {raw} --output {out} --anchor day --min-history 5",
            "group_key",
        ),
        ("forecast --raw {raw} --processed {out} " + FAST_BOOSTING_ARGS, "risk_rank"),
        (
            "inactivity-dashboards --raw {raw} --processed {out} --inactivity-days 90",
            "group_key",
        ),
        ("load-feed --raw {raw} --store {out}", "line_id"),
        ("append-history --raw {raw} --store {out}", "from_feed"),
        ("merge-businesses --raw {raw} --store {out}", "star_recent"),
        ("merge-users --raw {raw} --store {out}", "rating_std"),
        ("relabel --raw {raw} --store {out}", "new_label"),
        ("refresh-flags --raw {raw} --store {out}", "churn_flag"),
        ("stream users --raw {raw} --store {out}", "churn_label"),
        ("query top_states_by_churned --raw {raw} --output {out}", "churned"),
    ],
)
def test_commands_print_results(run, command, column):
    assert f"|{column}" in run(command)


@pytest.mark.usefixtures("spark")
def test_missing_directory_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert main(["audit", "--raw", str(tmp_path / "nowhere")]) == 1
    assert "nowhere does not exist" in capsys.readouterr().err
