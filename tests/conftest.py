import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from orderflow.session import CLOCK_SETTING, configure_session

FIXED_CLOCK = "2024-10-05 15:04:05"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-test-"))
    configure_session(session)
    session.conf.set(CLOCK_SETTING, FIXED_CLOCK)
    yield session


@pytest.fixture
def scratch(spark, tmp_path) -> str:
    """A fresh folder for one test's outputs."""
    return str(tmp_path)
