"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fail the job if an amount overflows.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The loan roll alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without this, Spark sorts each task's rows by month, even when it writes only one or two partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    app_name: str = "tallybook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master, memory and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def bucket_by_bucket(spark: SparkSession) -> Iterator[None]:
    """Temporarily force bucketed scans, so each task reads exactly one bucket instead of files grouped by size."""
    config_key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    previous_value = spark.conf.get(config_key, None)
    spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(config_key)
        else:
            spark.conf.set(config_key, previous_value)


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a session with the settings of ``spark`` plus ``defaults`` for unset keys, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for name, value in {**defaults, **spark.conf.getAll}.items():
        if session.conf.isModifiable(name) or name in defaults:
            session.conf.set(name, value)
    return session
