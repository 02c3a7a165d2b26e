"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only to keys not already set by the cluster or the caller.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Per-actor and per-title aggregation state never expires, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and metastore settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    current_conf = spark.conf.getAll
    for key, value in _DEFAULT_SETTINGS.items():
        if key not in current_conf:
            spark.conf.set(key, value)
    return spark


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Clone a session and apply config overrides without affecting other jobs."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
