import os
import tempfile

import pytest

from railspark.session import local_session

# Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy).
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="railspark-test-ckpt-")
    session = local_session("railspark-tests", cores="4", shuffle_partitions=4, checkpoint_dir=checkpoints)
    yield session
    session.stop()


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="railspark-test-")
