"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder that holds the scale folders (sf0.001, sf0.01, sf0.1) and the folder of
odd rows comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cinelake.session import local_session

TABLES = (
    "raw_metadata",
    "raw_ratings",
    "raw_reviews",
    "raw_tags",
    "raw_tag_count",
    "range_inbox",
    "api_pages",
    "rating_arrivals",
)


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(autouse=True)
def own_catalog(request):
    """Tables that a test registers leave the catalog when it ends."""
    yield
    if "spark" in request.fixturenames:
        session = request.getfixturevalue("spark")
        for database in ("silver", "gold"):
            if session.catalog.databaseExists(database):
                for table in session.catalog.listTables(database):
                    session.sql(f"DROP TABLE {database}.{table.name}")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="cinelake-test-")
