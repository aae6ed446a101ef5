import os
from pathlib import Path

import pytest

from daybook.config import ROWS_PER_CHUNK, VERSIONS_PER_CHUNK
from daybook.session import build_session
from tests.dirty_data import generate_dirty_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "daybook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Codegen dominates runtime on tiny inputs, so let sessions share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def awkward_session(spark):
    """Return a session with a non-UTC time zone and chunks so small most users span several."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    session.conf.set(VERSIONS_PER_CHUNK, "4")
    session.conf.set(ROWS_PER_CHUNK, "25")
    return session
