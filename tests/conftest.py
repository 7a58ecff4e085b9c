"""Shared fixtures for the local Spark session, sample data and small test tables."""

from __future__ import annotations

import os
import threading
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import NO_AUTO_BROADCAST_CONF, InputTables, create_local_session
from wayline.session import session_settings
from wayline.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(tmp_path) -> InputTables:
    return InputTables(tmp_path / "data")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return InputTables(tmp_path_factory.mktemp("messy") / "data").put(
        **generate_messy_tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


@pytest.fixture
def no_room_for_broadcasts(spark):
    """Allow Spark to plan broadcasts, but make each one fail by exceeding the size limit."""
    with session_settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        yield


@pytest.fixture
def in_many_tasks(spark, as_on_a_cluster):
    """Disable AQE partition coalescing so tests can inspect the row distribution across tasks."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def losing_executors(spark, as_on_a_cluster):
    """Simulate executor loss by repeatedly discarding all shuffle output, backing off so jobs can finish."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def discard_shuffle_output() -> None:
        delay = 0.4
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.2

    thread = threading.Thread(target=discard_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
