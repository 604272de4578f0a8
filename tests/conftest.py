from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from auditlake import Settings, Warehouse, build_session
from auditlake.operators import shares
from tests.awkward import generate_edge_case_tables
from tests.support import ALL_TABLES, add_file

# The suite runs thousands of tiny queries, so compilation and file listing dominate the runtime.
SMALL_DATA_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a non-UTC time zone and default skew settings, since results must not depend on either."""
    session = build_session(
        "local[*]",
        {
            **SMALL_DATA_CONF,
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for spec, rows in generate_edge_case_tables().items():
        add_file(data_dir, spec, rows[0::2])
        add_file(data_dir, spec, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in ALL_TABLES:
        add_file(data_dir, spec, [])
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "ware house"), Settings("test", uuid.uuid4().hex)
    )


@pytest.fixture
def traced_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark,
        str(tmp_path / "traced"),
        Settings("test", uuid.uuid4().hex, track_origin=True),
    )


@pytest.fixture
def tiny_shares(monkeypatch) -> int:
    """Lower the per-task size limit so a few thousand rows span many tasks. Return the limit in bytes."""
    monkeypatch.setattr(shares, "_LARGEST_SHARE", 100_000)
    return 100_000
