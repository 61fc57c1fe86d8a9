"""Shared fixtures, including a session-scoped Spark session and input table snapshot."""

import os
from pathlib import Path

import pytest

from pricewright.session import get_spark
from pricewright.sources.store import Store
from tests.support.odd_rows import write_edge_case_snapshot
from tests.support.snapshot import Snapshot


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        help="test only the queries, on this subfolder of TEST_DATA_DIR without added odd rows",
    )
    parser.addoption(
        "--full-study",
        action="store_true",
        help="tune with up to 1,000 trees, which takes minutes",
    )


def pytest_collection_modifyitems(config, items):
    if config.getoption("--snapshot", None):
        items[:] = [item for item in items if "snapshot" in item.fixturenames]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # The tests run many small jobs, so full JIT optimisation is not worth the overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Bogota",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshot(spark, request, tmp_path_factory) -> Snapshot:
    data_root = Path(os.environ["TEST_DATA_DIR"])
    if snapshot_name := request.config.getoption("--snapshot", None):
        return Snapshot(spark, data_root / snapshot_name)
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    write_edge_case_snapshot(data_root / "sf0.01", snapshot_dir)
    return Snapshot(spark, snapshot_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def small_pieces(configure):
    """Disable partition coalescing and shrink Arrow batches to test boundaries on small data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
