"""Parquet tables with exactly-once writes of named batches.

Each batch is written to a new folder and then committed with a small marker file. Readers only
see committed folders, so partial writes are never visible, and batches that already have a marker
are skipped. Concurrent writers are not supported.

Compaction merges several folders into one. Their markers are then archived from `_commits`, which
every operation lists, to `_applied`, where they are only looked up by name. This keeps the cost
per batch independent of the table's history. A superseded folder is only deleted by the run that
wrote it; `leftovers` lists those from earlier runs for manual cleanup.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.sources import filesystem
from ebbwatch.sources.literals import create_empty_df
from ebbwatch.sources.schemas import STRING, get_column_types, build_schema

_VERSION = "_version"

# A commit is a full snapshot, a single batch's delta, or a compaction of the preceding deltas.
_WHOLE = "whole"
_PART = "part"
_MERGED = "merged"
_COMMIT_NAME = rf"(\d{{10}})\.({_WHOLE}|{_PART}|{_MERGED})\.(\w+)\.(.+)"
_COMPACTION = "compaction-"

# Upserts retain superseded folders for this many commits, as readers may still be using them.
_GRACE_COMMITS = 40


class _Commit(NamedTuple):
    version: str
    extent: str
    attempt: str
    batch: str

    @property
    def name(self) -> str:
        return ".".join(self)


class StoredTable:
    """Base class that manages a table's commit log.

    Args:
        spark: The Spark session.
        path: The table's root folder, which need not exist yet.
        schema: The table schema. Columns are matched by name on write.
        settings: The configuration that the stored data depends on. Reopening the table with
            different settings is an error, as old and new results would be inconsistent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, settings: str = ""
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        if settings:
            self.pin("settings", settings)

    def has(self, batch: str) -> bool:
        """Return whether `batch` has been committed."""
        return self._find(batch) is not None

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def batches(self) -> set[str]:
        """Return all committed batch names. Unlike `has`, this slows down as history grows."""
        archived = filesystem.list_names(self.spark, self._child("_applied"))
        names = {*archived, *(commit.batch for commit in self._commits())}
        return {name for name in names if not name.startswith(_COMPACTION)}

    def notes(self, batch: str) -> dict[str, Any] | None:
        """Return the commit metadata for `batch`, or None if it has not been committed."""
        marker_path = self._find(batch)
        return marker_path and json.loads(filesystem.read_text(self.spark, marker_path))

    def last_notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        commits = self._commits()
        return self.notes(commits[-1].batch) if commits else {}

    def pin(self, property_name: str, value: str) -> None:
        """Set an immutable table property, or raise if it already has a different value."""
        path = self._child(f"_{property_name}")
        if not filesystem.exists(self.spark, path):
            filesystem.publish_text(self.spark, path, value)
        elif (stored_value := filesystem.read_text(self.spark, path)) != value:
            raise ValueError(
                f"{self.path} was built with {stored_value}, not with {value}"
            )

    def leftovers(self) -> list[str]:
        """List unreferenced folders left by superseded commits and aborted writes."""
        live = _get_live_commits(self._commits())
        return [
            self._child(commit.name)
            for commit in self._listed(self.path)
            if commit not in live
        ]

    def _child(self, *names: str) -> str:
        return filesystem.child(self.path, *names)

    def _listed(self, folder: str) -> list[_Commit]:
        names = filesystem.list_names(self.spark, folder)
        matches = (re.fullmatch(_COMMIT_NAME, name) for name in names)
        return [_Commit(*match.groups()) for match in matches if match]

    def _commits(self) -> list[_Commit]:
        return self._listed(self._child("_commits"))

    def _find(self, batch: str) -> str | None:
        for commit in self._commits():
            if commit.batch == batch:
                return self._child("_commits", commit.name)
        archived_path = self._child("_applied", batch)
        return archived_path if filesystem.exists(self.spark, archived_path) else None

    def _commit(
        self,
        rows: DataFrame,
        commit_type: str,
        batch: str | None,
        metadata: dict[str, Any],
    ) -> list[_Commit]:
        """Commit a batch, or a compaction if `batch` is None, and return the live commits."""
        previous = self._commits()
        version = int(previous[-1].version) + 1 if previous else 1
        name = batch or f"{_COMPACTION}{version}"
        commit = _Commit(
            f"{version:010d}",
            commit_type if previous else _WHOLE,
            uuid.uuid4().hex[:8],
            name,
        )
        folder = filesystem.create_managed_folder(self.spark, self._child(commit.name))
        conformed = rows.select(self.schema.names).to(self.schema)
        conformed.withColumn(_VERSION, F.lit(commit.version)).write.parquet(
            folder, mode="append"
        )
        filesystem.publish_text(
            self.spark, self._child("_commits", commit.name), json.dumps(metadata)
        )

        live = _get_live_commits([*previous, commit])
        for superseded in (entry for entry in previous if entry not in live):
            marker_paths = self._child("_commits", superseded.name), self._child(
                "_applied", superseded.batch
            )
            filesystem.move(self.spark, *marker_paths)
        return live

    def _remove_own_leftovers(
        self, live: Sequence[_Commit], grace_commits: int = 0
    ) -> None:
        live_paths = {self._child(commit.name) for commit in live}
        retention_cutoff = self._child(
            f"{max(int(live[-1].version) - grace_commits + 1, 0):010d}"
        )
        for folder in filesystem.list_managed_folders(self.path):
            if folder not in live_paths and folder < retention_cutoff:
                filesystem.remove_managed_folder(self.spark, folder)

    def _live_rows(self, commits: Sequence[_Commit] | None = None) -> DataFrame:
        schema = build_schema(**get_column_types(self.schema), **{_VERSION: STRING})
        folders = [
            self._child(commit.name)
            for commit in commits or _get_live_commits(self._commits())
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)


class AppendTable(StoredTable):
    """An append-only table that compacts automatically every `compact_after` batches."""

    compact_after = 128

    def append(self, rows: DataFrame, batch: str, **metadata: Any) -> None:
        """Append `rows`, unless `batch` has already been committed."""
        if self.has(batch):
            return
        live = self._commit(rows, _PART, batch, metadata)
        if len(_get_partial_commits(live)) >= self.compact_after:
            # Delete folders superseded by the previous compaction; keep these until the next one.
            self._remove_own_leftovers(live)
            self._merge(_get_partial_commits(live))

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._live_rows().drop(_VERSION)

    def compact(self) -> None:
        """Compact the batches added since the last compaction and delete superseded folders.

        The first batch and earlier compactions are not rewritten. Call `read` again afterwards.
        """
        if len(deltas := _get_partial_commits(_get_live_commits(self._commits()))) > 1:
            self._merge(deltas)
        if live := _get_live_commits(self._commits()):
            self._remove_own_leftovers(live)

    def _merge(self, deltas: Sequence[_Commit]) -> None:
        self._commit(
            self._live_rows(deltas).hint("rebalance"), _MERGED, None, self.last_notes()
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Keys must be non-null and unique per batch.

    An upsert writes only its input rows, so its cost is independent of the table size. Row
    versions are merged on read: the last write wins, unless `combine` is given to aggregate
    additive totals. The table is compacted after `compact_after` upserts, which bounds the number
    of versions read per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        settings: str = "",
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, settings)
        self.key = list(key)
        self.combine = combine or self._newest
        self.compact_after = compact_after

    def replace(self, rows: DataFrame, batch: str, **metadata: Any) -> None:
        """Overwrite the table with `rows`, unless `batch` has already been committed."""
        if not self.has(batch):
            self._rewrite(rows, batch, metadata)

    def upsert(self, rows: DataFrame, batch: str, **metadata: Any) -> None:
        """Upsert `rows` by key, unless `batch` has already been committed."""
        if self.has(batch):
            return
        if len(self._commit(rows, _PART, batch, metadata)) > self.compact_after:
            self._rewrite(self.read(), None, metadata)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, optionally filtering to `keys` before merging."""
        live = _get_live_commits(self._commits())
        versions = self._live_rows(live)
        if keys is not None:
            versions = versions.join(keys.select(self.key), self.key, "left_semi")
        return (self.combine(versions) if len(live) > 1 else versions).select(
            self.schema.names
        )

    def keys_where(self, condition: Column) -> DataFrame:
        """Return keys with any stored version matching `condition`, using only a filtered scan."""
        return self._live_rows().filter(condition).select(self.key)

    def _rewrite(
        self, rows: DataFrame, batch: str | None, metadata: dict[str, Any]
    ) -> None:
        self._remove_own_leftovers(
            self._commit(rows, _WHOLE, batch, metadata), _GRACE_COMMITS
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc(_VERSION))
        )
        return versions.withColumn("_age", version_rank).filter(F.col("_age") == 1)


def _get_live_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded, in order."""
    superseded_types = {_WHOLE: (_WHOLE, _MERGED, _PART), _MERGED: (_PART,), _PART: ()}
    live: list[_Commit] = []
    for commit in commits:
        live = [
            *(
                entry
                for entry in live
                if entry.extent not in superseded_types[commit.extent]
            ),
            commit,
        ]
    return live


def _get_partial_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    return [commit for commit in commits if commit.extent == _PART]
