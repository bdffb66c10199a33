import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_metastore
from tests.support import write_metastore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The suite runs thousands of tiny queries, so plan formatting and codegen dominate the runtime.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with a half-hour offset and DST to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(medium_tables):
    """Return the path to the dataset with nulls and duplicate rows and keys, falling back to `medium_tables`."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_dir if os.path.isdir(data_dir) else medium_tables


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_metastore(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_metastore(tmp_path_factory.mktemp("empty"))
