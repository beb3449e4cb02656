"""Spark session settings tuned for the jobs. None of them affects results."""

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Let AQE use a shuffled hash join when every lookup partition is small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use RocksDB because streaming state for a day or two of messages does not fit in the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cache generated code, since micro-batches and iterations run the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, opening and listing files is cheap, and small inputs should still use every core.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider",
}


def session_builder(app_name: str = "fxtally") -> SparkSession.Builder:
    """Return a session builder that leaves the master and cluster sizing to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def local_session_builder(
    cores: int, app_name: str = "fxtally"
) -> SparkSession.Builder:
    builder = (
        session_builder(app_name).master(f"local[{cores}]").config(map=LOCAL_SETTINGS)
    )
    return builder.config("spark.sql.shuffle.partitions", cores)
