"""Shared fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from hirelake.session import create_session
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Warehouse
from tests.brute_force import SqlOracle
from tests.samples import read_tables, with_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with DST to expose time-zone-dependent expressions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Query planning dominates test time, so the C1 JIT compiler and small memory pages perform best.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root):
    """Return the tables at the smallest scale factor, extended with synthetic edge-case rows."""
    return with_edge_case_rows(read_tables(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def specification(tables):
    return SqlOracle(tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark) as scratch_folder:
        yield scratch_folder
