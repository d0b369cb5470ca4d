"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their stages, so caching the generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the caller, `spark-submit` or the cluster configuration can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.useIdInClassName": "false",
    # Lookup joins rely on AQE to choose a broadcast or a skew-split shuffle from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Late reports are never dropped, so state grows with the district count. Keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("feverline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark
