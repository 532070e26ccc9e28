"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.support import tables
from tests.support.awkward import write_edge_case_tables
from velolake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "1",
            # The tests run the same plans repeatedly, so let them share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A half-hour offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(tables.SCHEMAS, ())
    )
