"""Streaming ingestion that validates review feed lines and logs data quality per delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import feed_quality
from ebbwatch.plans.common import run_concurrently
from ebbwatch.sources import feed, schemas
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.stored import AppendTable, KeyedTable, StoredTable
from ebbwatch.streaming.base import StoredStream


class FeedIngestStream(StoredStream):
    """Appends valid lines to `reviews` and invalid ones to `quarantine`, and updates `quality_log`.

    A delivery may span several micro-batches; its metrics are aggregated into one log row.
    """

    source_table = "review_feed"

    def __init__(self, spark: SparkSession, raw: str | Export, store_dir: str) -> None:
        super().__init__(spark, raw, store_dir)
        self.reviews = AppendTable(
            spark, child(store_dir, "reviews"), schemas.TYPED_REVIEWS
        )
        self.quarantine = AppendTable(
            spark, child(store_dir, "quarantine"), schemas.QUARANTINE
        )
        self.quality_log = KeyedTable(
            spark,
            child(store_dir, "quality_log"),
            feed_quality.QUALITY_LOG_SCHEMA,
            ["batch_no"],
            combine=feed_quality.merge_quality,
        )

    def tables(self) -> list[StoredTable]:
        return [self.reviews, self.quarantine, self.quality_log]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feed.parse_lines(stream_df)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        batch_df.persist()
        try:
            quality_metrics = feed_quality.delivery_quality(
                batch_df, self.export.businesses()
            )
            run_concurrently(
                self.spark,
                partial(
                    self.reviews.append, feed.select_valid_reviews(batch_df), batch
                ),
                partial(self.quarantine.append, feed.bad_lines(batch_df), batch),
                partial(self.quality_log.upsert, quality_metrics, batch),
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self.quality_log.read()
