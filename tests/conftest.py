"""Shared fixtures: a single Spark session and directories of test tables."""

import os
from pathlib import Path

import pytest

from tests.made_up import EdgeCaseTables, write_tables
from trendmill.runtime import build_session
from trendmill.storage import specs
from trendmill.storage.warehouse import Warehouse

# Tests run many distinct small query plans, so the JVM's optimising JIT compiler never pays off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # DST starts in this time zone on 9 March 2025, within the sample data's date range.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(specs.SPECS_BY_NAME, ())
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large data by keeping many partitions and disabling automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "8",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of a new in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"
