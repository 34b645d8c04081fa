"""SparkSession configuration and concurrent execution of independent jobs in one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

# Skew join settings for adaptive query execution (AQE). They do not affect results, and no job sets
# them; use `apply_defaults` to apply them to an existing session.
JOIN_SETTINGS = {
    # Split skewed partitions even if that introduces an extra shuffle. Otherwise AQE skips the
    # optimization wherever a downstream aggregation reuses the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so shuffle sizes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

SESSION_SETTINGS = {
    **JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local mode tuning: split small files across all cores and keep memory allocation cheap.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    app_name: str = "songmart",
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if `cores` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` on all items concurrently, so that small Spark jobs do not leave the cluster idle.

    Results are returned in input order. Exceptions propagate only after all calls have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
