"""SparkSession setup with default configuration tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when neither the cluster nor the caller has set a value. These settings do not
# affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default Spark starts one listing task for every file path passed to a reader.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streams never drop late rows, so they retain state for every key indefinitely. Keep that
    # state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "lodesift", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the given Spark configuration."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(conf or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
