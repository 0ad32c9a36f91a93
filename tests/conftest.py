import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[8]", "tidewater-tests", {"spark.sql.shuffle.partitions": "8"})
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-test-ckpt-"))
    yield spark


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
