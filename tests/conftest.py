import os
import tempfile

import pytest

from airshed.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 4, app="airshed-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path
