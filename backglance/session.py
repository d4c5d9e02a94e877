"""Spark session setup for the command-line entry points."""

import logging

from pyspark.sql import SparkSession

# These settings do not affect results. Call-site capture is disabled as it adds several JVM calls per generated column.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session() -> SparkSession:
    """Return the active session or create one. Master, memory and shuffle partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("backglance").config(map=SESSION_DEFAULTS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def enable_progress_logging() -> None:
    """Log the library's progress messages, such as invalid row counts, to stderr."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("backglance").setLevel(logging.INFO)
