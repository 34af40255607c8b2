import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone or the Arrow batch size.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory, spark) -> str:
    """Small synthetic tables with invalid records, duplicates, hot keys and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd tables"), **awkward.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory, spark) -> str:
    """Tables that are all empty except for ``saved_models``."""
    tables = awkward.tables()
    empty_tables = {name: [] for name in tables} | {
        "saved_models": tables["saved_models"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(params=["tiny", "odd"])
def source(request) -> str:
    return request.getfixturevalue(request.param)
