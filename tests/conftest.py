import os
import tempfile

import pytest

from clientele.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clientele-tests-")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", "clientele-tests", conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
