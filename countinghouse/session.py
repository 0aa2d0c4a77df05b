"""Helpers to create a Spark session, read its configuration, and run jobs concurrently."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Maximum number of in-flight actions per run_concurrently call.
MAX_CONCURRENT_JOBS = 8

# Use RocksDB because streaming state has one entry per customer and would exceed the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Defaults applied by build_session unless already set by the caller or the cluster.
RECOMMENDED_SETTINGS = {
    **STATE_STORE_SETTINGS,
    # Let AQE avoid sorts by using a shuffled hash join when the smaller side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_SIZE = re.compile(r"(?P<number>-?[0-9]+)(?P<unit>[kmgtp]?)b?")
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

T = TypeVar("T")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the recommended settings and the web UI disabled.

    ``settings`` overrides these defaults. The library also works with any other session.
    """
    spark = (
        SparkSession.builder.appName("countinghouse")
        .config(map={"spark.ui.enabled": "false", **(settings or {})})
        .getOrCreate()
    )
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_size_setting(spark: SparkSession, key: str, default: str | None = None) -> int:
    """Return a size setting such as ``10MB`` in bytes. Built-in Spark settings need no default."""
    value = spark.conf.get(key) if default is None else spark.conf.get(key, default)
    match = _SIZE.fullmatch(value.strip().lower())
    if not match:
        raise ValueError(f"{key} should be a size such as 10MB, not {value!r}")
    return int(match["number"]) * 1024 ** _SIZE_UNITS.index(match["unit"])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    A job's final stage rarely saturates the cluster, so other jobs can use the idle capacity. Jobs
    inherit the caller's job group, and the first failure is raised after running jobs finish.
    """
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(lambda action: action(), wrapped_actions))
