from __future__ import annotations

import sys
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from ebbwatch.session import build_session, session_settings
from ebbwatch.sources.scratch import CHECKPOINT_SETTING
from tests import odd_export
from tests.support import RAW_SCHEMAS

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Reduce JVM overhead: thousands of tiny jobs gain nothing from the optimising JIT compiler, and
# Hadoop's local file system spawns a process for every file it writes.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            # This zone has historical DST gaps at midnight, which expose time zone conversions.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def odd_parquet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_export.write_parquet(tmp_path_factory.mktemp("odd"), odd_export.tables())


@pytest.fixture(scope="session")
def odd_json(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_export.write_json(
        tmp_path_factory.mktemp("odd_json"), odd_export.tables()
    )


@pytest.fixture(scope="session")
def empty_parquet(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = {name: [] for name in RAW_SCHEMAS}
    return odd_export.write_parquet(tmp_path_factory.mktemp("empty"), empty_tables)
