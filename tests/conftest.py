from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scourline.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from scourline.plans import RUN_TIME_VARIABLE
from scourline.session import get_session
from scourline.sources.tables import SCHEMAS, table_path
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import create_arrow_table, settings, write_source_tables

# The suite runs thousands of tiny queries, so compilation and file creation dominate the runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "scourline tests",
        master="local[*]",
        settings={
            **SMALL_DATA_SPARK_CONF,
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Results must not depend on the session time zone, so use one with DST and a half-hour UTC offset.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def run_time_of_the_sample_tables(monkeypatch):
    monkeypatch.setenv(RUN_TIME_VARIABLE, "2025-07-01")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    source_dir = str(tmp_path_factory.mktemp("source"))
    for name, schema in SCHEMAS.items():
        edge_cases = create_arrow_table(schema, EDGE_CASE_ROWS.get(name, []))
        sample = pq.read_table(table_path(str(data_dir / "sf0.001"), name)).cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), table_path(source_dir, name)
        )
    return source_dir


@pytest.fixture(scope="session")
def larger_source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "destination")


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths by disabling broadcast joins and lowering the hot-key and task-size thresholds."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        HOT_KEY_ROWS_SETTING: 10,
        TASK_ROWS_SETTING: 25,
    }
    with settings(
        spark, {**thresholds, "spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test twice: with the default configuration and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
