"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # One account or link can dominate a table; split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "tillwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, unless the cluster config or ``settings`` overrides them."""
    startup_config = {
        "spark.ui.enabled": "false",
        # Iterative jobs checkpoint at every step; let Spark clean up unreferenced checkpoints.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **(settings or {}),
    }
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_config).getOrCreate()
    )
    spark_conf: SparkConf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
