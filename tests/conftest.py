import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))



@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from curbscan.session import build_session

    # An unusual session time zone shows that results do not depend on it.
    session = build_session("curbscan-tests", master="local[4]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
