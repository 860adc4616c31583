import os

import pytest

from tidings.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidings-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
