"""Recommended Spark configuration and session builder."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up intermediate checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The tables share most transformations, so compile the generated code once and cache it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder that applies the recommended settings unless the deployment overrides them."""
    conf = SparkConf()
    for key, value in {"spark.app.name": "chalkline", **RECOMMENDED_SPARK_CONF}.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf)
