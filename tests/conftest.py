import os
import tempfile

import pytest

from airtime.session import build_session

# Raw-table schemas of the hand-made rows the tests build.
SPOT_LOG_DDL = ("spot_id bigint, client_id string, spot_date string, station string, "
                "creative string, daypart string, cost string, impressions string, "
                "responses string, sale string, action_revenue string, ingested_at timestamp")


@pytest.fixture(scope="session")
def spark():
    session = build_session("airtime-tests", master="local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="airtime-test-")
