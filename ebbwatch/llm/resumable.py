"""Step-level checkpointing, so that a restarted job skips the steps it has already completed."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources import filesystem


class StepCheckpoints:
    """Checkpoints for the steps of one job over the files or directories in `inputs`.

    Each attempt at a step writes to a new directory, which is recorded in a `<step>.done` marker on
    completion. Partial output is therefore never read and needs no cleanup. A `checkpoint_dir`
    created for different inputs is rejected. Concurrent jobs must not share a directory.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, inputs: Sequence[str]
    ) -> None:
        self._spark, self._folder = spark, checkpoint_dir
        input_fingerprint = "\n".join(
            filesystem.fingerprint(spark, path) for path in inputs
        )
        if self._recorded("inputs.txt", lambda: input_fingerprint) != input_fingerprint:
            raise ValueError(
                f"{checkpoint_dir} was begun on other inputs; name a new folder"
            )

    def files(self, step_name: str, write: Callable[[str], object]) -> str:
        """Return a step's output path, first calling `write` with it if the step is incomplete."""

        def run_step() -> str:
            attempt_dir = f"{step_name}-{uuid.uuid4().hex}"
            write(filesystem.child(self._folder, attempt_dir))
            return attempt_dir

        return filesystem.child(
            self._folder, self._recorded(f"{step_name}.done", run_step)
        )

    def table(self, step_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a step's checkpointed output, calling `compute` only if the step is incomplete."""
        return self._spark.read.parquet(
            self.files(step_name, lambda path: compute().write.parquet(path))
        )

    def _recorded(self, filename: str, compute_content: Callable[[], str]) -> str:
        path = filesystem.child(self._folder, filename)
        if not filesystem.exists(self._spark, path):
            filesystem.publish_text(self._spark, path, compute_content())
        return filesystem.read_text(self._spark, path)
