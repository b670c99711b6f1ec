import os

import pytest

from wardflow.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="wardflow-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request) -> str:
    """Each oracle test runs on a clean small scale and on the copy full of odd rows."""
    return os.path.join(data_root(), request.param)
