"""Shared Spark session and input directory fixtures."""

import os

import pytest

from nightledger.operators.skew import PROBE_SETTING
from nightledger.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_location


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": f"local[{os.environ.get('TEST_CORES', '*')}]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def stressed(spark):
    """Return a session that forces small inputs through the code paths used for large ones.

    Auto-broadcast is disabled, every hot key is detected and salted, and sorts produce multiple range
    partitions. The session time zone has a DST gap on a day covered by the edge-case tables.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(PROBE_SETTING, "1.0")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the sample warehouse."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_location(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_location(tmp_path_factory.mktemp("empty"))
