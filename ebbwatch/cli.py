"""Churn and activity analytics for review sites: run a job, a stream or a predefined query."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.anchors import DERIVED_ANCHORS, derive_anchor
from ebbwatch.operators.profiling import history_by_month
from ebbwatch.plans import (
    audit,
    business_health,
    common,
    dashboards,
    deliveries,
    export_load,
    features,
    reports,
    rescoring,
    scoring,
    study,
    training,
)
from ebbwatch.queries.catalog import all_queries
from ebbwatch.queries.study import Study
from ebbwatch.session import build_session
from ebbwatch.settings import (
    COMPACT_SHARES,
    DEFAULT_BOOSTING,
    DEFAULT_RULES,
    DEFAULT_SHARES,
    DEFAULT_THRESHOLD,
    Boosting,
    ChurnRules,
    SplitShares,
)
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.streaming import activity, ingest

Settings = TypeVar("Settings", ChurnRules, SplitShares, Boosting)
Command = Callable[[SparkSession, Namespace], Sequence[DataFrame]]

FOLDER_HELP = {
    "raw": "the folder of the raw export",
    "processed": "the folder of feature tables, profiles and dashboard files",
    "models": "the folder of the model and its test results",
    "store": "the folder of the tables that are kept up to date",
    "output": "the folder for the results",
}

STREAMS = {
    "businesses": activity.BusinessActivityStream,
    "users": activity.UserLabelStream,
    "dashboard": activity.ChurnDashboardStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of each result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    try:
        for result_df in args.run(build_session(args.master), args):
            result_df.show(args.show, truncate=False)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"ebbwatch: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="ebbwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, folders: Sequence[str], *settings: Settings
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _add_common_options(subparser, folders)
        _add_settings(subparser, settings)
        return subparser

    rules = DEFAULT_RULES
    shares = DEFAULT_SHARES
    boosting = DEFAULT_BOOSTING
    compact_kwargs = {
        "action": "store_true",
        "help": "use the four-feature table; its test share is 0.2",
    }

    add_command(
        "study", _run_study, ["raw", "processed", "models"], rules, shares, boosting
    )
    add_command("preflight", _run_preflight, ["raw"])
    for subparser in (
        add_command("audit", _audit, ["raw"]),
        add_command("drift", _detect_schema_drift, ["raw"]),
    ):
        subparser.add_argument("--processed", help="store the findings here")
    add_command("load-export", _load_export, ["raw", "output"])

    features_parser = add_command(
        "features", _features, ["raw", "processed"], rules, shares
    )
    features_parser.add_argument("--compact", **compact_kwargs)

    train_parser = add_command(
        "train", _train, ["processed", "models"], shares, boosting
    )
    train_parser.add_argument("--compact", **compact_kwargs)
    train_parser.add_argument(
        "--refit", action="store_true", help="learn from the validation users too"
    )
    train_parser.add_argument(
        "--rate-train", action="store_true", help="rate each round on train users too"
    )

    score_parser = add_command("score", _score, ["output"])
    explain_parser = add_command("explain", _explain, ["output"])
    rescore_parser = add_command("rescore", _rescore, ["raw", "store"], rules)
    for subparser in (score_parser, explain_parser, rescore_parser):
        subparser.add_argument("--model", required=True, help="a saved model")
    for subparser in (score_parser, explain_parser):
        subparser.add_argument(
            "--input", required=True, help="a CSV file of user features"
        )
    for subparser in (score_parser, rescore_parser):
        subparser.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)

    add_command("forecast", _forecast, ["raw", "processed"], rules, shares, boosting)
    add_command("business-health", _build_business_profile, ["raw", "processed"], rules)
    add_command("dashboards", _export_dashboards, ["raw", "processed"])
    add_command(
        "inactivity-dashboards",
        _export_inactivity_dashboards,
        ["raw", "processed"],
        rules,
    )
    reports_parser = add_command("reports", _write_reports, ["raw", "output"], rules)
    reports_parser.add_argument(
        "--with-deliveries", action="store_true", help="count delivered reviews too"
    )

    add_command("load-feed", _load_feed, ["raw", "store"])
    append_parser = add_command("append-history", _append_history, ["raw", "store"])
    append_parser.add_argument(
        "--before-batch", type=int, help="leave this delivery and later ones"
    )
    add_command("compact-history", _compact_history, ["store"])
    add_command("merge-businesses", _merge_businesses, ["raw", "store"], rules)
    add_command("merge-users", _merge_users, ["raw", "store"])
    add_command("relabel", _relabel, ["raw", "store"], rules)
    add_command("refresh-flags", _refresh_flags, ["raw", "store"], rules)

    stream_parser = add_command("stream", _run_stream, ["raw", "store"], rules)
    stream_parser.add_argument("name", choices=[*STREAMS, "feed"])
    stream_parser.add_argument(
        "--every", help='keep looking for files this often, e.g. "5 minutes"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command("query", _run_query, ["raw"], rules)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query_parser.add_argument(
        "--output", help="a folder in which to store the result as <name>.csv"
    )
    return parser


def _add_common_options(parser: ArgumentParser, folders: Sequence[str]) -> None:
    for folder in folders:
        parser.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
    if "raw" in folders:
        parser.add_argument(
            "--field",
            nargs=2,
            action="append",
            default=[],
            metavar=("DECLARED", "IN_FILE"),
            help="the export's own name for a declared field",
        )
        optional_help = "a declared field that the export may lack"
        parser.add_argument(
            "--optional",
            action="append",
            default=[],
            metavar="FIELD",
            help=optional_help,
        )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows to show (default 20)"
    )


def _add_settings(parser: ArgumentParser, settings: Sequence[Settings]) -> None:
    """Add an option for each settings field. Fields with the same name share one option."""
    defaults = {
        name: value for config in settings for name, value in asdict(config).items()
    }
    for name, default in defaults.items():
        if name == "anchor":
            anchor_names = ", ".join(DERIVED_ANCHORS)
            help_text = f"a date, or from the newest review: {anchor_names} (default {default.date()})"
            parser.add_argument(
                "--anchor", dest="anchor_choice", metavar="ANCHOR", help=help_text
            )
        else:
            option = f"--{name.replace('_', '-')}"
            option_type = float if default is None else type(default)
            parser.add_argument(option, type=option_type, help=f"default {default}")


def _apply_overrides(defaults: Settings, args: Namespace) -> Settings:
    overrides = {name: getattr(args, name, None) for name in asdict(defaults)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_export(spark: SparkSession, args: Namespace) -> Export:
    return Export(spark, args.raw, dict(args.field), args.optional)


def _build_churn_rules(spark: SparkSession, args: Namespace) -> ChurnRules:
    rules = _apply_overrides(DEFAULT_RULES, args)
    anchor_choice = args.anchor_choice
    if anchor_choice in DERIVED_ANCHORS:
        return rules.at(
            derive_anchor(_build_export(spark, args).reviews(), anchor_choice)
        )
    return rules.at(datetime.fromisoformat(anchor_choice)) if anchor_choice else rules


def _build_training_settings(args: Namespace) -> tuple[SplitShares, Boosting]:
    return _apply_overrides(DEFAULT_SHARES, args), _apply_overrides(
        DEFAULT_BOOSTING, args
    )


def _run_study(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Run or resume the five-stage pipeline from raw files to model and dashboards."""
    locations = _build_export(spark, args), args.processed, args.models
    return [
        study.run_study(
            spark,
            *locations,
            _build_churn_rules(spark, args),
            *_build_training_settings(args),
        )
    ]


def _run_preflight(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Check that every review has a matching business, and derive the anchor date."""
    return [audit.run_preflight(spark, _build_export(spark, args))]


def _audit(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Audit volumes, dates, missing values, state codes and ratings."""
    return audit.run_audit(spark, _build_export(spark, args), args.processed)


def _detect_schema_drift(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """List the fields in the raw files and report unexpected or missing ones."""
    return audit.run_schema_drift_check(
        spark, _build_export(spark, args), args.processed
    )


def _load_export(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Write the raw tables as typed Parquet and quarantine malformed records."""
    return [export_load.run_export_load(spark, _build_export(spark, args), args.output)]


def _features(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Write the labelled user features and the train and test id lists."""
    run_job = features.run_compact_features if args.compact else features.run_features
    shares = _apply_overrides(COMPACT_SHARES if args.compact else DEFAULT_SHARES, args)
    result = run_job(
        spark,
        _build_export(spark, args),
        args.processed,
        _build_churn_rules(spark, args),
        shares,
    )
    return [result.label_counts]


def _train(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Train, evaluate and save the churn model."""
    run_job = training.run_compact_training if args.compact else training.run_training
    options = {"refit": args.refit, "rate_train": args.rate_train}
    result = run_job(
        spark, args.processed, args.models, *_build_training_settings(args), **options
    )
    return [result.split_balance, result.holdout_report, result.feature_importance]


def _score(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Score a file of users with a saved model."""
    return [
        scoring.run_scoring(spark, args.model, args.input, args.output, args.threshold)
    ]


def _explain(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Explain a saved model's scores with per-user feature contributions."""
    return [scoring.run_explanation(spark, args.model, args.input, args.output)]


def _rescore(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Rescore the users in each new delivery with a saved model."""
    export = _build_export(spark, args)
    rules = _build_churn_rules(spark, args)
    return [
        rescoring.run_rescoring(
            spark, export, args.model, args.store, rules, args.threshold
        )
    ]


def _forecast(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Write the active users, ranked by churn risk."""
    export = _build_export(spark, args)
    rules = _build_churn_rules(spark, args)
    return [
        scoring.run_forecast(
            spark, export, args.processed, rules, *_build_training_settings(args)
        )
    ]


def _build_business_profile(
    spark: SparkSession, args: Namespace
) -> Sequence[DataFrame]:
    """Write the profile and churn flags for each business."""
    export = _build_export(spark, args)
    rules = _build_churn_rules(spark, args)
    return [
        business_health.run_business_health(spark, export, args.processed, rules).totals
    ]


def _export_dashboards(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Export the six dashboard files from the stored profile and features."""
    return [
        dashboards.run_dashboards(spark, _build_export(spark, args), args.processed)
    ]


def _export_inactivity_dashboards(
    spark: SparkSession, args: Namespace
) -> Sequence[DataFrame]:
    """Export the six dashboard files, counting every inactive business as churned."""
    export = _build_export(spark, args)
    rules = _build_churn_rules(spark, args)
    return [dashboards.run_inactivity_dashboards(spark, export, args.processed, rules)]


def _write_reports(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Write the top-N reports, the watchlist and both backfills using the same churn rules."""
    derived_anchor = (
        args.anchor_choice if args.anchor_choice in DERIVED_ANCHORS else None
    )
    rules = (
        _apply_overrides(DEFAULT_RULES, args)
        if derived_anchor
        else _build_churn_rules(spark, args)
    )
    export = _build_export(spark, args)
    return [
        reports.run_reports(
            spark, export, args.output, rules, derived_anchor, args.with_deliveries
        )
    ]


def _load_feed(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Write valid feed records as typed reviews and show the quarantined records."""
    return [
        deliveries.run_feed_load(
            spark, _build_export(spark, args), args.store
        ).quarantine
    ]


def _append_history(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Append new deliveries to the stored review history."""
    export = _build_export(spark, args)
    history_df = deliveries.run_history_append(
        spark, export, args.store, args.before_batch
    )
    return [history_by_month(history_df).orderBy("ym", ascending=False)]


def _compact_history(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Compact small files in the stored review history and list the unused directories."""
    return deliveries.run_history_compaction(spark, args.store)


def _merge_businesses(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Merge new deliveries into the stored per-business totals."""
    export = _build_export(spark, args)
    rules = _build_churn_rules(spark, args)
    return [deliveries.run_business_merge(spark, export, args.store, rules)]


def _merge_users(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Merge new deliveries into the stored per-user totals."""
    return [deliveries.run_user_merge(spark, _build_export(spark, args), args.store)]


def _relabel(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Relabel users as of the latest delivery and show those whose label changed."""
    return [
        deliveries.run_relabel(
            spark,
            _build_export(spark, args),
            args.store,
            _build_churn_rules(spark, args),
        )
    ]


def _refresh_flags(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Refresh the stored business flags after each new delivery."""
    export = _build_export(spark, args)
    rules = _build_churn_rules(spark, args)
    return [deliveries.run_flag_refresh(spark, export, args.store, rules)]


def _run_stream(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Run a streaming job that updates a stored table as files arrive."""
    export = _build_export(spark, args)
    if args.name == "feed":
        stream = ingest.FeedIngestStream(spark, export, args.store)
    else:
        stream = STREAMS[args.name](
            spark, export, args.store, _build_churn_rules(spark, args)
        )
    stream.start(args.every, args.files_per_batch).awaitTermination()
    return [stream.read()]


def _run_query(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    """Run a predefined query."""
    result_df = all_queries()[args.name](
        spark, Study(_build_export(spark, args), _build_churn_rules(spark, args))
    )
    if args.output:
        result_df = common.export_csv(result_df, child(args.output, f"{args.name}.csv"))
    return [result_df]
