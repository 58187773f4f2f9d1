import os
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest

from orderlake.session import build_session
from orderlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "orderlake tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark session config."""

    @contextmanager
    def override_conf(name, value):
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)

    return override_conf


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing so that small shuffles are partitioned like large ones."""
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and reports the shuffle bytes its jobs wrote."""
    local_dir = Path(spark.conf.get("spark.local.dir"))

    def measure(action):
        existing_files = set(local_dir.rglob("shuffle_*.data"))
        action()
        total_bytes = 0
        for path in set(local_dir.rglob("shuffle_*.data")) - existing_files:
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes

    return measure
