"""Spark session configuration for the project's jobs."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONFIG = {
    "spark.app.name": "fadeaway",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build compiles more classes than the 100 that Spark's codegen cache holds by default, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the default configuration and any ``overrides``.

    The jobs run correctly in any session; the defaults only improve performance and cleanup.
    """
    return SparkSession.builder.config(
        map=_DEFAULT_SPARK_CONFIG | (overrides or {})
    ).getOrCreate()
