"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent a single task from writing every partition directory of a small layer.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Avoid one listing task per directory, where scheduling overhead would dominate.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Push filters down to the web archive reader so it can skip non-matching records.
    "spark.sql.python.filterPushdown.enabled": "true",
    # Streaming state tracks every response seen, so it outgrows executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``conf_overrides`` applied on top of ``DEFAULT_SPARK_CONF``.

    If ``master`` is omitted, it is determined by ``spark-submit``.
    """
    builder = SparkSession.builder.appName("listing-lake")
    builder = builder.config(map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})})
    return (builder.master(master) if master else builder).getOrCreate()
