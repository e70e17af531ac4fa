import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from eventlens.session import build_session

    # Tests run without a cluster, so they name their own checkpoint folder.
    s = build_session("local[4]", partitions=4, app="eventlens-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="eventlens-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
