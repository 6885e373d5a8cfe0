"""Readers for the project's Parquet tables and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = ("locations", "current_responses", "forecast_responses", "forecast_history", "current_raw", "reading_series")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.<fmt>``."""
    return spark.read.format(fmt).load(f"{data_dir.rstrip('/')}/{name}.{fmt}")


def scan_table(spark: SparkSession, uri: str, fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    """Read any table by URI; ``merge_schema`` widens Parquet schemas across files."""
    reader = spark.read.format(fmt)
    if merge_schema and fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(uri)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder every executor can reach. Only
    a local-mode session without the setting gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="nimbus-shared-")
        spark.conf.set("spark.checkpoint.dir", folder)
        _ensure_checkpoint_dir(spark, folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder.rstrip('/')}/checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
