"""Jobs that incrementally update stored tables from delivered review files.

The first run loads the export. Later runs read only deliveries that are not yet in the table, so
the jobs are idempotent and safe to rerun after an interruption. A delivery is identified by its
`batch_no`. Its line count is committed with it, so a delivery whose line count has since changed
is rejected instead of being silently left partially applied.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators import businesses, moving_anchor, users
from ebbwatch.plans import common
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources import feed, files, filesystem, schemas
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.literals import create_literal_df
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.stored import AppendTable, KeyedTable

# Batch name for the initial load of the export's reviews.
EXPORT_BATCH = "export"

# Outputs in the store directory.
DELIVERED_REVIEWS = "delivered_reviews.parquet"
QUARANTINE = "quarantine.parquet"
REVIEW_HISTORY = "review_history"
BUSINESS_TOTALS = "business_totals"
USER_TOTALS = "user_totals"
USER_LABELS = "user_labels"
BUSINESS_FLAGS = "business_flags"


class FeedLoadResult(NamedTuple):
    """All parsed lines with their status, the stored valid reviews and the quarantined lines."""

    lines: DataFrame
    reviews: DataFrame
    quarantine: DataFrame


class CompactionResult(NamedTuple):
    """Data file counts before and after compaction, and orphaned directories from earlier runs."""

    files: DataFrame
    leftovers: DataFrame


def run_feed_load(
    spark: SparkSession, raw: str | Export, store_dir: str
) -> FeedLoadResult:
    """Write all valid feed lines to a typed review table, and quarantine the invalid ones."""
    parsed = feed.parse_lines(Export.of(spark, raw).feed())
    invalid_line_text = F.when(F.col("status") == feed.BAD, F.col("line"))
    lines = materialize(parsed.withColumn("line", invalid_line_text))
    reviews_path = child(store_dir, DELIVERED_REVIEWS)
    quarantine_path = child(store_dir, QUARANTINE)
    common.run_concurrently(
        spark,
        partial(files.write_parquet, feed.select_valid_reviews(lines), reviews_path),
        partial(files.write_parquet, feed.bad_lines(lines), quarantine_path),
    )
    return FeedLoadResult(
        lines.select("line_id", "status", *schemas.REVIEWS.names),
        files.read_parquet(spark, reviews_path, schemas.TYPED_REVIEWS),
        files.read_parquet(spark, quarantine_path, schemas.QUARANTINE),
    )


def run_history_append(
    spark: SparkSession,
    raw: str | Export,
    store_dir: str,
    before_batch: int | None = None,
) -> DataFrame:
    """Append each new delivery to the typed review history table, and return the full history.

    Deliveries with `batch_no >= before_batch` may still be arriving and are left for a later run.
    """
    export = Export.of(spark, raw)
    history = _get_history_table(spark, store_dir)
    if history.is_new():
        null_lineage_columns = dict.fromkeys(("line_id", "batch_no"), F.lit(None))
        history.append(export.reviews().withColumns(null_lineage_columns), EXPORT_BATCH)
    lines = export.feed()
    if before_batch is not None:
        lines = lines.filter(F.col("batch_no") < before_batch)
    pending = feed.get_pending_deliveries(lines, history)
    reviews = feed.stage(lines, pending)
    for delivery in pending:
        history.append(delivery.rows_of(reviews), delivery.name, lines=delivery.lines)
    return history.read()


def run_history_compaction(spark: SparkSession, store_dir: str) -> CompactionResult:
    """Compact the small files from appended deliveries into a few large files.

    Rows are unchanged, the history stays readable if the job is interrupted, and deliveries remain
    marked as applied. Superseded files written by this run are deleted once their replacement is
    committed. Those from earlier runs are only listed: a run never deletes files it did not create.
    """
    history = _get_history_table(spark, store_dir)
    if history.is_new():
        raise FileNotFoundError(f"{store_dir} holds no stored review history")

    def count_files(phase: str) -> tuple[str, int, int]:
        files_read = len(history.read().inputFiles())
        return phase, files_read, filesystem.count_data_files(spark, history.path)

    counts_before = count_files("before")
    history.compact()
    counts_schema = schemas.build_schema(
        moment=schemas.STRING, files_read=schemas.INT, files_stored=schemas.INT
    )
    return CompactionResult(
        common.report(
            "compaction",
            create_literal_df(
                spark, [counts_before, count_files("after")], counts_schema
            ),
        ),
        create_literal_df(
            spark,
            zip(history.leftovers()),
            schemas.build_schema(unused_folder=schemas.STRING),
        ),
    )


def run_business_merge(
    spark: SparkSession,
    raw: str | Export,
    store_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge each new delivery into the per-business totals, and return them with mean ratings."""
    table = KeyedTable(
        spark,
        child(store_dir, BUSINESS_TOTALS),
        schemas.BUSINESS_TOTALS,
        ["business_id"],
        settings=f"recent reviews from {rules.recent_cutoff}",
        combine=businesses.merge_business_totals,
    )
    compute_totals = partial(businesses.business_totals, rules=rules)
    _upsert_pending_deliveries(Export.of(spark, raw), table, compute_totals)
    return businesses.with_mean_ratings(table.read())


def run_user_merge(spark: SparkSession, raw: str | Export, store_dir: str) -> DataFrame:
    """Merge each new delivery into the per-user totals, and return user behaviour metrics."""
    table = KeyedTable(
        spark,
        child(store_dir, USER_TOTALS),
        schemas.USER_TOTALS,
        ["user_id"],
        combine=users.merge_user_totals,
    )
    _upsert_pending_deliveries(Export.of(spark, raw), table, users.user_totals)
    return users.user_behaviour(table.read())


def run_relabel(
    spark: SparkSession,
    raw: str | Export,
    store_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Update user churn labels as of the latest delivery date.

    Returns the users whose label differs from their label at `rules.anchor`.
    """
    export = Export.of(spark, raw)
    path = child(store_dir, USER_LABELS)
    table = KeyedTable(spark, path, moving_anchor.USER_STATUS, ["user_id"], repr(rules))
    if table.is_new():
        table.replace(
            moving_anchor.initial_user_status(export.reviews(), rules), EXPORT_BATCH
        )
    applied = table.last_notes().get("deliveries", {})
    pending = [
        delivery
        for delivery in feed.deliveries(export.feed())
        if delivery.is_pending(applied.get(delivery.name))
    ]
    if pending:
        # Only the labels at the latest anchor are needed, so apply all new deliveries in one batch.
        anchor = _get_next_anchor(table, max(delivery.day for delivery in pending))
        reviews = feed.delivered_reviews(export.feed(), pending)
        updates = moving_anchor.user_status_updates(
            table.read(), reviews, rules.at(anchor)
        )
        applied.update({delivery.name: delivery.lines for delivery in pending})
        batch_name = f"deliveries-from-{pending[0].batch_no}"
        table.upsert(updates, batch_name, anchor=anchor.isoformat(), deliveries=applied)
    return moving_anchor.label_changes(table.read())


def run_flag_refresh(
    spark: SparkSession,
    raw: str | Export,
    store_dir: str,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the business flags after each new delivery, using its date as the anchor.

    The anchor starts at the date of `rules.anchor` or the first delivery, whichever is earlier,
    and never moves backwards. A refresh processes only businesses that appear in the delivery or
    are due for a status update, unless the listings themselves have changed. Returns the metrics
    and flags for every listing.
    """
    export = Export.of(spark, raw)
    path = child(store_dir, BUSINESS_FLAGS)
    table = KeyedTable(
        spark, path, moving_anchor.BUSINESS_STATUS, ["business_id"], repr(rules)
    )
    lines = export.feed()
    listings_fingerprint = export.fingerprint("businesses")
    pending = feed.get_pending_deliveries(lines, table)

    def refresh_flags(
        batch_name: str, day: datetime, batch_totals: DataFrame, **metadata: int
    ) -> None:
        current_rules = rules.at(_get_next_anchor(table, day))
        last_metadata = table.last_notes()
        if last_metadata.get("listings") == listings_fingerprint:
            is_due = moving_anchor.is_status_refresh_due(
                datetime.fromisoformat(last_metadata["anchor"]), current_rules.anchor
            )
            stored_status = table.read(
                table.keys_where(is_due).union(batch_totals.select(table.key))
            )
            listings = None
        else:
            stored_status = table.read()
            listings = export.businesses()
        updates = moving_anchor.changed_business_status(
            stored_status, batch_totals, current_rules, listings
        )
        table.upsert(
            updates,
            batch_name,
            anchor=current_rules.anchor.isoformat(),
            listings=listings_fingerprint,
            **metadata,
        )

    initial_anchor = min(
        [
            datetime.combine(rules.anchor, time.min),
            *(delivery.day for delivery in pending),
        ]
    )
    compute_totals = partial(
        moving_anchor.totals_with_recent_days, rules=rules.at(initial_anchor)
    )
    if table.is_new():
        refresh_flags(EXPORT_BATCH, initial_anchor, compute_totals(export.reviews()))
    totals = feed.stage(lines, pending, partial(compute_totals, within=["batch_no"]))
    for delivery in pending:
        refresh_flags(
            delivery.name, delivery.day, delivery.rows_of(totals), lines=delivery.lines
        )
    return moving_anchor.select_listed_business_flags(table.read())


def _get_history_table(spark: SparkSession, store_dir: str) -> AppendTable:
    return AppendTable(spark, child(store_dir, REVIEW_HISTORY), schemas.TYPED_REVIEWS)


def _upsert_pending_deliveries(
    export: Export, table: KeyedTable, compute_totals: Callable[..., DataFrame]
) -> None:
    if table.is_new():
        table.replace(compute_totals(export.reviews()), EXPORT_BATCH)
    pending = feed.get_pending_deliveries(export.feed(), table)
    totals = feed.stage(
        export.feed(), pending, partial(compute_totals, within=["batch_no"])
    )
    for delivery in pending:
        table.upsert(delivery.rows_of(totals), delivery.name, lines=delivery.lines)


def _get_next_anchor(table: KeyedTable, day: datetime) -> datetime:
    """Return the later of `day` and the table's last committed anchor."""
    last_anchor = table.last_notes().get("anchor")
    return max(day, datetime.fromisoformat(last_anchor)) if last_anchor else day
