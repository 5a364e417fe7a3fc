"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyflow.operators.joins import BROADCAST_LIMIT_SETTING
from tallyflow.plans.store.maintenance import open_store_with_history
from tallyflow.session import build_session, scoped_settings
from tallyflow.sources.landing import LandingZone
from tests.awkward import generate_edge_case_tables
from tests.builders import write_landing

# Tests run many tiny jobs, so the overhead of the JVM's optimising JIT compiler outweighs its benefit.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms2g",
)
# Disable size-based broadcast joins and AQE partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample landing folders sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def live(spark, tmp_path_factory) -> str:
    """Create edge-case landing tables and backfill their history into a rollup store for reports to read."""
    landing_dir = write_landing(
        tmp_path_factory.mktemp("live"), **generate_edge_case_tables(seed=11)
    )
    open_store_with_history(
        LandingZone(spark, landing_dir), f"{landing_dir}/turnover_store"
    )
    return landing_dir


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        yield
