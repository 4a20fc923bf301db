import os
import tempfile

import pytest

from mercato.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mercato-tests-")
    session = build_session(
        "local[8]", app_name="mercato-tests", shuffle_partitions=8,
        conf={"mercato.output.dir": os.path.join(scratch, "out"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from helpers import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from helpers import data_dir
    return data_dir("sf0.001")
