"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full refresh compiles several hundred classes and runs many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("sightline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONFIG, **(settings or {})}).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers for the rest of the session.

    Each batch is held in off-heap memory several times, which is costly at Spark's 64 MB default.
    An explicitly configured size is preserved.
    """
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "4m"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
