"""Running aggregates over the landing stream, kept as key-upserted tables.

Aggregation state lives in Spark's checkpointed state store; each micro-batch
emits the keys whose values changed (update mode) and ``merge_by_key`` writes
them over the previous values. A restart resumes from the checkpoint with no
loss and no double count, and no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.time import HOUR, utc_date_of_ts
from nimbus.jobs.layout import Layout
from nimbus.operators.parse import accepted
from nimbus.sources.landing import MAX_FILES_PER_TRIGGER, landing_stream
from nimbus.sources.storage import merge_by_key


def fetch_status_stream(responses: DataFrame) -> DataFrame:
    """Per list entry: responses so far, failures, and the status of the latest one."""
    return (
        responses.dropDuplicates(["response_id"])
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(F.col("status").isNull() | (F.col("status") != 200), 1)).alias("failures"),
            F.max(F.struct("fetched_at", "response_id", "status")).alias("_last"),
        )
        .select(
            "location_id",
            "responses",
            "failures",
            F.col("_last.status").alias("last_status"),
            F.col("_last.fetched_at").alias("last_fetched_at"),
        )
    )


def hourly_means_stream(responses: DataFrame) -> DataFrame:
    """Per city and UTC hour of reading time: distinct readings and their mean temp."""
    readings = accepted(responses).select(
        F.col("doc.id").alias("id"), F.col("doc.dt").alias("dt"), F.col("doc.main.temp").alias("temp")
    )
    return (
        readings.dropDuplicates(["id", "dt", "temp"])
        .groupBy("id", F.timestamp_seconds(F.floor(F.col("dt") / HOUR) * HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp"))
    )


def _upsert(keys, uri, partition_by=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("_version", F.lit(batch_id).cast("long"))
        if partition_by:
            updates = updates.withColumn(partition_by, utc_date_of_ts("hour_start"))
        # The merge reads the micro-batch several times; each read would update the state store again.
        updates = updates.persist()
        try:
            merge_by_key(batch.sparkSession, updates, uri, keys, ["_version"], partition_by, batch_id)
        finally:
            updates.unpersist()

    return write


def start_fetch_status(spark, layout: Layout, trigger: dict | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER):
    agg = fetch_status_stream(landing_stream(spark, layout.landing, max_files_per_trigger))
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert(["location_id"], layout.table("fetch_status")))
        .option("checkpointLocation", layout.checkpoint("fetch_status"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_hourly_means(spark, layout: Layout, trigger: dict | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER):
    agg = hourly_means_stream(landing_stream(spark, layout.landing, max_files_per_trigger))
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert(["id", "hour_start"], layout.table("hourly_city_means"), partition_by="date"))
        .option("checkpointLocation", layout.checkpoint("hourly_city_means"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
