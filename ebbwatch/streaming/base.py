"""Base class for streams with exactly-once writes and a checkpoint stored beside their tables."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.session import session_settings
from ebbwatch.sources import filesystem
from ebbwatch.sources.export import Export
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.stored import StoredTable

# Totals cover all history, so state never expires and has a row per user or business. Use RocksDB
# because the default state store would outgrow the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StoredStream(ABC):
    """A stream that reads one export table and writes its results to `store_dir`.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Tables apply each
    ID once, so no rows are lost or double-counted. There is no watermark, so late reviews are
    never dropped. Each stream needs its own `store_dir`.

    Batch IDs are scoped to a checkpoint, so the stream fails to start if its tables were written
    under a different checkpoint, or are behind or ahead of the current one.
    """

    source_table = "reviews"

    def __init__(self, spark: SparkSession, raw: str | Export, store_dir: str) -> None:
        self.spark = spark
        self.export = Export.of(spark, raw)
        self.store_dir = store_dir
        self._checkpoint = child(store_dir, "_checkpoint")

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the stream.

        Args:
            every: The trigger interval, such as `"5 minutes"`. If omitted, the stream processes
                all available files and then stops.
            files_per_batch: The maximum number of files per micro-batch.
        """
        self._require_tables_in_step()
        stream_df = self.export.read_stream(self.source_table, files_per_batch)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._take_in)
        )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        # Explicit session settings take precedence. The query copies the config at startup.
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        with session_settings(self.spark, conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run and return the stored result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    @abstractmethod
    def tables(self) -> list[StoredTable]:
        """Return the sink tables that every micro-batch is written to."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the raw input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Write the new or updated rows of one micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            for table in self.tables():
                table.pin("stream", self._identity())
        self.store(batch_df, _format_batch_name(batch_id))

    def _identity(self) -> str:
        metadata = filesystem.read_text(self.spark, child(self._checkpoint, "metadata"))
        return f"checkpoint {json.loads(metadata)['id']}"

    def _require_tables_in_step(self) -> None:
        """Raise unless each table has the last committed batch and none beyond the offset log."""
        last_committed = self._last_number("commits")
        last_planned = self._last_number("offsets")
        for table in self.tables():
            is_behind = last_committed >= 0 and not table.has(
                _format_batch_name(last_committed)
            )
            if is_behind or table.has(_format_batch_name(last_planned + 1)):
                raise ValueError(
                    f"{table.path} is {'behind' if is_behind else 'ahead of'} its checkpoint; "
                    "restore both from the same moment, or use a new store"
                )
            if not table.is_new():
                table.pin("stream", self._identity())

    def _last_number(self, log_name: str) -> int:
        names = filesystem.list_names(self.spark, child(self._checkpoint, log_name))
        return max((int(name) for name in names if name.isdigit()), default=-1)


def _format_batch_name(batch_id: int) -> str:
    return f"micro-batch-{batch_id}"
