import os
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shoplens-tests", shuffle_partitions=4,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplens-test-")
