import os
from pathlib import Path
from threading import Event, Thread

import pytest

from onefold.session import build_session, settings
from onefold.sources.scratch import scratch_scope
from onefold.sources.warehouse import Warehouse
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support.spark import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow one task retry, as a cluster would. A time zone far from UTC with daylight saving time exposes
    # any result that depends on the session time zone.
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "OFF",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(autouse=True)
def own_scratch_space(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths by disabling automatic broadcasts and lowering the hot key threshold."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def vanishing_shuffles(spark, as_if_large):
    """Repeatedly simulate the loss of all shuffle outputs, with exponential backoff so every job can finish."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        interval = 0.1
        while not stop_event.wait(interval):
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
            interval *= 1.15

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    data_dir = Path(os.environ.get("TEST_DATA_DIR", "")) / "sf0.01"
    if "TEST_DATA_DIR" not in os.environ or not data_dir.is_dir():
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
