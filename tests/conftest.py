import os
import tempfile

import pytest

from placemart.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one sample scale, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="placemart-tests", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placemart-tests-"))
    yield session
