import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a time zone far from UTC, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Jobs on small inputs finish before the optimizing JIT compiler would pay off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_capture():
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    """Return the edge-case capture tables, with rows in arrival order."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_capture(awkward, tmp_path_factory):
    """Write the edge-case capture to a temporary directory and return its path."""
    return write_capture(awkward, str(tmp_path_factory.mktemp("awkward")))
