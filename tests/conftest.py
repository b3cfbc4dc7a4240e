import itertools
import os
from contextlib import contextmanager

import pytest

from riskloom.session import build_session
from riskloom.sources.publishing import Manifests
from riskloom.warehouse import catalog
from riskloom.warehouse.store import Warehouse
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that the job tests read",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "riskloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.crossJoin.enabled": "false",
            # Far from UTC, to catch any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--scale')}"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    empty_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    catalog.create(empty_warehouse)
    return empty_warehouse


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_before_publishing():
    """Return a context manager that simulates a crash after files are written but before they are committed."""

    @contextmanager
    def inject_commit_failure(after: int = 0):
        call_counter = itertools.count()
        original_publish = Manifests.publish

        def publish_or_fail(self, version: int, content: dict) -> None:
            if next(call_counter) >= after:
                raise InterruptedError("stopped by the test")
            original_publish(self, version, content)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Manifests, "publish", publish_or_fail)
            yield

    return inject_commit_failure
