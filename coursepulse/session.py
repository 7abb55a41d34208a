"""Spark session setup for the CLI. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job catching up on a backlog must not block other jobs' refreshes.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site costs milliseconds per column, and each micro-batch builds new plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across a deployment's jobs to avoid recompiling for every batch.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    name: str = "coursepulse",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set ``key`` if it is unset. It is never restored, because lazy plans need it at execution."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the session has not already set."""
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Assign Spark jobs started within this context to the fair scheduler pool ``name``."""
    sc = spark.sparkContext
    key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(key)
    sc.setLocalProperty(key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous_pool)
