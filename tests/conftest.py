import os
from pathlib import Path

import pytest

from cartwake.session import build_session, temporary_settings
from tests.rows import LARGE_SCALE_CONF, LogHarness


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone. This one has a half-hour offset and a DST
        # transition within the test data's time range.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def stored_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def at_scale(spark):
    """Force small inputs through the code paths for large, skewed tables."""
    with temporary_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def log(spark, tmp_path) -> LogHarness:
    return LogHarness(spark, tmp_path)
