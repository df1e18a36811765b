"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from pricehouse.session import build_session, session_settings
from pricehouse.sources.database import SETTINGS_PREFIX, Database
from tests.awkward_tables import write_edge_case_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(Tables(tmp_path_factory.mktemp("awkward")), seed=1)


@pytest.fixture
def tables(tmp_path) -> Tables:
    """Provide an empty data directory for a test to populate."""
    return Tables(tmp_path / "data")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def database(spark):
    """Provide an in-memory Derby database in the test JVM as the development target."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    settings = {
        f"{SETTINGS_PREFIX}.development.url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        f"{SETTINGS_PREFIX}.development.schema": "2024 prices",
    }
    with session_settings(spark, settings):
        yield Database.from_settings(spark)
