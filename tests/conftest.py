import os
from pathlib import Path

import pytest

from tallygrad.session import build_session
from tests import tables
from tests.helpers import LARGE_DATA_CONF, session_settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    """Return the path to a dataset large enough to evaluate model quality."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return tables.write(tmp_path_factory.mktemp("odd"), tables.edge_case_rows())


@pytest.fixture(scope="session")
def barren(tmp_path_factory) -> str:
    return tables.write(tmp_path_factory.mktemp("barren"), tables.degenerate_rows())


@pytest.fixture(params=["odd", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def like_large_data(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
