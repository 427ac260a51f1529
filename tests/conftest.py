import os
from pathlib import Path

import pytest

from tallybook import build_session
from tests.books import generate_messy_book
from tests.expected import Expected


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallybook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from both UTC and the lender's to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return generate_messy_book(seed=1, loans=400).write(
        tmp_path_factory.mktemp("unruly")
    )


@pytest.fixture(scope="session")
def unruly(unruly_dir) -> Expected:
    return Expected(unruly_dir)
