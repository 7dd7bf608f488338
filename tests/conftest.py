import os

import pytest

from tests.messy_input import generate_messy_tables
from tests.support import write_input
from tillhouse.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with an unusual UTC offset to catch results that depend on the time zone."""
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_input():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_input():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_input(tmp_path_factory):
    return write_input(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_input(tmp_path_factory):
    return write_input(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "the store's warehouse")
