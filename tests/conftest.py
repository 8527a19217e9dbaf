import os

import pytest
from pyspark.sql import SparkSession

from tickwise.schema import TRACE_LINES_SCHEMA
from tickwise.sources.trace import parse_trace_lines


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def trace_from_csv(spark, text):
    """Typed trace rows from CSV lines written in a test."""
    lines = [("t.csv", i + 1, line) for i, line in enumerate(text.strip("\n").split("\n"))]
    return parse_trace_lines(spark.createDataFrame(lines, TRACE_LINES_SCHEMA), keep=())
