"""SparkSession setup with performance tuning for the jobs. These settings don't affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Must be set at startup. The jobs run many short queries, and these reduce per-query overhead.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless spark-submit, the cluster or the caller has set them.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.ui.explainMode": "simple",
}


def get_session(
    app_name: str = "reelmine", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with `settings` taking precedence."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark_conf.get(key, value))
    return spark


@contextmanager
def using_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
