"""Spark session setup for the CLI and tests.

Jobs do not depend on this setup: they give the same results in any session and time zone.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up unreferenced checkpoints in long-running applications.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With the default 100 entries, streams sharing a session would evict each other's compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tickloom").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
