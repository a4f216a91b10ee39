"""SparkSession helpers with defaults tuned for these jobs. The settings don't affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Observed metrics are delivered as listener events, which a full queue would drop on a large cluster.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Iterative jobs use more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("surveil").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides applied, leaving the original unchanged."""
    cloned = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - cloned.conf.getAll.items():
        cloned.conf.set(name, value)
    return cloned
