import os
from pathlib import Path

import pytest

from lodgemart.session import build_session
from tests.support.messy import write_messy_source
from tests.support.session import configured
from tests.support.sources import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lodgemart-tests",
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose dependencies on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory):
    return write_messy_source(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins shuffle as they would at cluster scale."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Use many uncoalesced shuffle partitions so that small inputs cross partition boundaries."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        yield
