"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

# Each default applies only if the deployment has not set that key.
_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregation state outgrows the heap; RocksDB keeps it on disk and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, enable_hive: bool = False) -> SparkSession:
    """Get or create a SparkSession, using the Hive metastore if ``enable_hive`` is set."""
    builder = SparkSession.builder.appName(app_name)
    spark = (builder.enableHiveSupport() if enable_hive else builder).getOrCreate()
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
