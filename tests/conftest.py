"""Shared fixtures: the Spark session, input tables and temporary folders."""

import os
from pathlib import Path

import pytest

from clickledger import Folder, build_session
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and a time zone far from UTC to expose time zone bugs."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample warehouse at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "messy", "empty"])
def tables(request, data_dir, tmp_path_factory) -> Path:
    """Return a folder with all input tables, holding sample, synthetic messy or no data."""
    if request.param == "sample":
        return data_dir / "sf0.01"
    table_data = generate_messy_tables(seed=2) if request.param == "messy" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), table_data)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return an empty temporary folder."""
    return Folder(spark, str(tmp_path))
