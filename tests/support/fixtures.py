"""Fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from flightops import build_session
from tests.support.tables import write_tables

# Simulate large tables (multiple partitions, no automatic broadcast joins) in a time zone with DST transitions.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def low_hot_key_threshold() -> AbstractContextManager:
    """Treat any key with more than two rows as a hot key."""
    return patch("flightops.operators.groups.fair_share", return_value=2)


@contextmanager
def like_large_tables(spark: SparkSession) -> Iterator[None]:
    with settings(spark, MULTI_PARTITION_CONF), low_hot_key_threshold():
        yield


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, test: Callable, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for each selected ``name`` parameter of ``test``, as a single check leaves most cores idle."""
    selected_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    )
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, name) for name in dict.fromkeys(selected_names)}
        pool.shutdown(cancel_futures=True)


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    with like_large_tables(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
