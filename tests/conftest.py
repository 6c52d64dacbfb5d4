"""Fixtures for a shared SparkSession and three datasets: sample, edge-case and empty."""

import os

import pytest

from fadeout.operators import skew
from fadeout.runtime import open_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Use a time zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast joins, then with forced shuffle joins and key salting."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
