import os
import tempfile

import pytest

from playtally.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("playtally-tests", master="local[4]",
                          conf={"spark.sql.shuffle.partitions": "4",
                                "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp(tmp_path):
    return str(tmp_path)
