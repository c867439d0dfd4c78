import os
import tempfile

import pytest

from sharelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="sharelens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sharelens-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sharelens-run-")


def data_folder(scale: str) -> str:
    """Folder of one scale below TEST_DATA_DIR; tests using it skip when the variable is unset."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path
