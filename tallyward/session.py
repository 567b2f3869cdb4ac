"""Spark session settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share most of their generated code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 partitions Spark averages the sizes of shuffle blocks, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # By default, AQE skips skew join optimization if the next operator reuses the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("tallyward")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_session_overrides(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a copy of its session with ``overrides`` set. The original is unchanged."""
    spark = df.sparkSession
    view_name = f"tallyward_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        reader = new_session.readStream if df.isStreaming else new_session.read
        return reader.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes, or -1 if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
