"""Session settings the library relies on.

``configure`` only sets what is unset (or what correctness needs): UTC as the
session zone, adaptive execution with skew-join splitting and partition
coalescing, and Arrow for the few Python steps, in batches small enough for
tables of long texts.
"""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and enable adaptive execution defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build(master: str | None = None, app: str = "nimbus", **conf) -> SparkSession:
    """A session for command-line runs; on a cluster the master comes from spark-submit."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def job(fn):
    """Mark a function of a session and its inputs as a job: it runs with the library's session settings."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        configure(spark)
        return fn(spark, *args, **kwargs)

    return run
