import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="quarry-test-")


@pytest.fixture()
def facts(spark):
    rows = [(1, "a", 10, "x"), (2, "a", 10, "y"), (3, "a", 30, "x"), (4, "b", None, "x"), (5, "b", 5, None), (6, None, 7, "y")]
    return spark.createDataFrame(rows, "id INT, g STRING, v INT, k STRING")


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame([("a", "A"), ("c", "C"), (None, "N")], "g STRING, n STRING")
