"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is kept on an executor's own disk, so losing an executor loses none of them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.session import session_settings
from ebbwatch.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_DROP_FINISHED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the SparkContext if unset.

    Only local sessions may fall back to a temporary folder, because other nodes in a cluster
    could not read it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ebbwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit."""
    return filesystem.create_temporary_folder(
        spark, ensure_checkpoint_dir(spark), prefix
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once for reuse by downstream steps.

    The result is written as Parquet, which enables column pruning and gives the optimizer
    accurate size statistics.
    """
    path = filesystem.child(create_scratch_dir(rows.sparkSession, "table"), "rows")
    return _write_and_reopen(rows, path, partition_by)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for large intermediate results that are deleted when the block exits.

    Each table's shuffle files are cleaned up as soon as it is written, so a multi-step job only
    needs enough disk space for its largest step rather than for all steps combined.
    """
    scratch_dir = create_scratch_dir(spark, "tables")

    def materialize_table(rows: DataFrame) -> DataFrame:
        with session_settings(spark, _DROP_FINISHED_SHUFFLES):
            return _write_and_reopen(
                rows, filesystem.child(scratch_dir, uuid.uuid4().hex)
            )

    try:
        yield materialize_table
    finally:
        filesystem.remove_managed_folder(spark, scratch_dir)


def _write_and_reopen(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
