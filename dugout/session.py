"""SparkSession setup, with configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most joins here feed an aggregation, where AQE would otherwise skip skew join optimisation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are mostly ids and compress to a few bytes, so even a megabyte benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming queries keep state for a whole season, which may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh compiles several hundred generated classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of each expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under spark-submit.

    The settings only affect performance: every job returns the same rows in any session.
    """
    builder = SparkSession.builder.appName("dugout").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
