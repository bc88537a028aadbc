"""Spark session setup. Jobs run in any session; these settings only improve performance."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share one class loader across sessions so generated code is compiled once and reused.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. The caller configures the master and resources."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
