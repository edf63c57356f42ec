"""SparkSession setup and the configuration required for correct job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Report days and months are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Fail the job on numeric overflow instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # Preserve all 18 decimal places when subtracting or multiplying amounts.
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    # Accept duplicate JSON keys in responses, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One account can hold a third of all rows, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings. Every reader calls this, so any session can run a job."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    Without them, Spark buffers and sorts all of a task's rows before writing partitioned output.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
        spark.conf.set(_MAX_FILE_WRITERS_CONF, 32)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("adreport").config(
        map={
            "spark.ui.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
