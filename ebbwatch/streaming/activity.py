"""Streams that update per-business and per-user aggregates as review files arrive.

Running totals are kept in Spark's streaming state, so each micro-batch reads only new files and
writes only changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import safe_divide
from ebbwatch.operators import business_reports, businesses, users
from ebbwatch.settings import DEFAULT_RULES, ChurnRules
from ebbwatch.sources.export import Export, parse_review_timestamps
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.schemas import (
    BUSINESS_TOTALS,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ebbwatch.sources.stored import KeyedTable, StoredTable
from ebbwatch.streaming.base import StoredStream

_USER_ACTIVITY_SCHEMA = build_schema(
    user_id=STRING,
    first_review_date=TIMESTAMP_NTZ,
    last_review_date=TIMESTAMP_NTZ,
    review_cnt=LONG,
    churn_label=INT,
)
_DASHBOARD_SCHEMA = build_schema(
    state=STRING, main_cat=STRING, total_business=LONG, churned=LONG
)
_DASHBOARD_KEY = ["state", "main_cat"]


class BusinessActivityStream(StoredStream):
    """Maintains each business's review dates, counts and mean ratings."""

    def __init__(
        self,
        spark: SparkSession,
        raw: str | Export,
        store_dir: str,
        rules: ChurnRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, raw, store_dir)
        self.rules = rules
        path = child(store_dir, "business_activity")
        settings = f"recent reviews from {rules.recent_cutoff}"
        self.totals = KeyedTable(
            spark, path, BUSINESS_TOTALS, ["business_id"], settings
        )

    def tables(self) -> list[StoredTable]:
        return [self.totals]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return businesses.business_totals(
            parse_review_timestamps(stream_df), self.rules
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        _upsert_state_changes(self.totals, batch_df, batch)

    def read(self) -> DataFrame:
        return businesses.with_mean_ratings(self.totals.read())


class ChurnDashboardStream(BusinessActivityStream):
    """Maintains business churn counts by state and main category.

    Each micro-batch applies the net change in its businesses' churn flags to the stored report.
    A newer review can clear a flag, so counts can decrease. The report is fully recomputed only
    when the listings change.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str | Export,
        store_dir: str,
        rules: ChurnRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, raw, store_dir, rules)
        path = child(store_dir, "churn_dashboard")
        self.dashboard = KeyedTable(
            spark,
            path,
            _DASHBOARD_SCHEMA,
            _DASHBOARD_KEY,
            repr(rules),
            _sum_dashboard_counts,
        )

    def tables(self) -> list[StoredTable]:
        return [self.totals, self.dashboard]

    def store(self, batch_df: DataFrame, batch: str) -> None:
        batch_df.persist()
        try:
            # Update the report first, as it needs the totals from before this micro-batch.
            if not self.dashboard.has(batch):
                self._update_report(batch_df, batch)
            super().store(batch_df, batch)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        counts = (
            self._whole_report() if self.dashboard.is_new() else self.dashboard.read()
        )
        return counts.withColumn(
            "churn_rate", safe_divide(F.col("churned"), F.col("total_business"))
        )

    def _update_report(self, updated_totals: DataFrame, batch: str) -> None:
        affected_listings = self.export.businesses().join(
            updated_totals, "business_id", "left_semi"
        )
        previous_counts = self._report(
            affected_listings, self.totals.read(keys=updated_totals)
        )
        retractions = previous_counts.withColumns(
            {name: -F.col(name) for name in ("total_business", "churned")}
        )
        deltas = self._report(affected_listings, updated_totals).union(retractions)
        fingerprint = self.export.fingerprint("businesses")
        if self.dashboard.last_notes().get("listings") == fingerprint:
            self.dashboard.upsert(
                _sum_dashboard_counts(deltas).filter("churned <> 0"),
                batch,
                listings=fingerprint,
            )
        else:
            self.dashboard.replace(
                _sum_dashboard_counts(self._whole_report().union(deltas)),
                batch,
                listings=fingerprint,
            )

    def _whole_report(self) -> DataFrame:
        return self._report(self.export.businesses(), self.totals.read())

    def _report(self, listings: DataFrame, totals: DataFrame) -> DataFrame:
        profile = businesses.flag_listings(listings, totals, self.rules)
        return business_reports.churn_by_state_and_category(profile).select(
            _DASHBOARD_SCHEMA.names
        )


class UserLabelStream(StoredStream):
    """Maintains each user's first and last review timestamps, review count and churn label."""

    def __init__(
        self,
        spark: SparkSession,
        raw: str | Export,
        store_dir: str,
        rules: ChurnRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, raw, store_dir)
        self.rules = rules
        path = child(store_dir, "user_activity")
        settings = f"churned before {rules.cutoff}"
        self.labels = KeyedTable(
            spark, path, _USER_ACTIVITY_SCHEMA, ["user_id"], settings
        )

    def tables(self) -> list[StoredTable]:
        return [self.labels]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return users.user_labels(parse_review_timestamps(stream_df), self.rules)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        _upsert_state_changes(self.labels, batch_df, batch)

    def read(self) -> DataFrame:
        return self.labels.read()


def _sum_dashboard_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("total_business", "churned"))
    return counts.groupBy(_DASHBOARD_KEY).agg(*sums)


def _upsert_state_changes(table: KeyedTable, batch_df: DataFrame, batch: str) -> None:
    if table.has(batch):
        # Spark only updates state when the batch is evaluated, so force evaluation on replay.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, batch)
