"""Shared fixtures for the Spark session and test data."""

import os

import pytest
from pyspark.sql import SparkSession

from nightledger.session import get_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone other than UTC or Prague to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
