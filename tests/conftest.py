import os
import tempfile

import pytest

from tripstack.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests supply their own shared folder only when the environment names none.
    spark = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="tripstack-ckpt-"))
    yield spark


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tripstack-test-")
