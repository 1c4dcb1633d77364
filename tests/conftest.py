import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strandfront.plans.limits import settings
from tests.awkward_tables import write_tables
from tests.support import TINY_LIMITS

# The tests run thousands of tiny jobs, so these settings reduce the per-job overhead.
SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "512k",
    "spark.default.parallelism": "1",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every file it creates.
    SMALL_JOB_SETTINGS["spark.driver.extraJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SMALL_JOB_SETTINGS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Results must not depend on the session time zone, so the tests use one far from UTC.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the size limits so that a few dozen rows exercise the code paths for large groups."""
    with settings(spark, TINY_LIMITS):
        yield
