import os
import tempfile

import pytest

from reelrec.session import build_local_session

TABLES = ("movies", "ratings", "rating_uploads", "rating_forms", "rating_json_posts", "api_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=8, shuffle_partitions=8, app_name="reelrec-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrec-test-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reelrec-scratch-")
