import os
import time

import pytest

from tests.building import generate_tables, write_archive
from tickloom.session import build_session

# Spark converts collected timestamps to the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC SparkSession so every test also checks that results are independent of the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_archive(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def archive(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), **generate_tables(seed=1))


@pytest.fixture(scope="session", params=["archive", "awkward_archive"])
def any_archive(request) -> str:
    return request.getfixturevalue(request.param)
