import os
import tempfile

import pytest

from txnrisk.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeats and repeated keys."""
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="txnrisk-tests-")
    session = build_session("local[4]", app_name="txnrisk-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g",
                                        "spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
