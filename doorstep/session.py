"""Spark session setup with the recommended configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Unless this is false, Spark reshuffles both sides of a join even if they are partitioned by a subset of the join keys.
CO_PARTITION_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
JOIN_DEFAULTS = {CO_PARTITION_SETTING: "false"}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every Column operation dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

STREAM_DEFAULTS = {
    **JOIN_DEFAULTS,
    # The streams never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not set, and unset them on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    name: str = "doorstep", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on its configuration, so any other session works too."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if spark.conf.get(CO_PARTITION_SETTING, None) is None:
        spark.conf.set(CO_PARTITION_SETTING, "false")
    return spark
