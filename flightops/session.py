"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance and cleanup settings only; they do not affect results.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``SPARK_CONF`` and ``overrides``. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("flightops").config(
        map={**SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_in_parallel(
    job: Callable[[Item], Result],
    items: Iterable[Item],
    after: Mapping[Item, Iterable[Item]] | None = None,
) -> dict[Item, Result]:
    """Run ``job`` for all items concurrently, so that small tables can use the cores that large ones leave idle.

    ``after`` maps an item to its dependencies, which must appear earlier in ``items``. Jobs inherit the caller's job
    group and tags. If a job fails, the others finish before its exception is raised.
    """
    inherit_context = inheritable_thread_target(SparkSession.active())
    futures: dict[Item, Future[Result]] = {}

    def run_job(item: Item, dependencies: list[Future]) -> Result:
        for future in dependencies:
            future.result()
        return job(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            dependencies = [
                futures[upstream] for upstream in (after or {}).get(item, ())
            ]
            futures[item] = pool.submit(inherit_context(run_job), item, dependencies)
    return {item: future.result() for item, future in futures.items()}


def run_in_parallel(*jobs: Callable[[], None]) -> None:
    """Run independent jobs, such as writes to different tables, concurrently."""
    map_in_parallel(lambda job: job(), jobs)
