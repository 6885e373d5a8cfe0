"""Forecast responses from the landing zone into the forecast history table.

Copies of a response land on the same day. Each batch keeps one of its copies
and leaves out responses that other batches have loaded for those days, so no
state outlives a batch and each accepted response contributes its rows once.
Rejected responses go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.jobs.layout import Layout
from nimbus.operators.flatten import flatten_accepted_forecast
from nimbus.operators.parse import with_route
from nimbus.schemas import FORECAST_BODY
from nimbus.sources.landing import MAX_FILES_PER_TRIGGER, landing_stream
from nimbus.sources.storage import append_once, read_partitions
from nimbus.streaming.promote import QUARANTINE_COLUMNS


def new_responses(batch: DataFrame, batch_id: int, layout: Layout) -> DataFrame:
    """One row per response that no other batch has loaded."""
    days = [r[0] for r in batch.select("ingest_date").distinct().collect()]
    fresh = batch.dropDuplicates(["response_id"])
    for uri in (layout.history, layout.forecast_quarantine):
        loaded = read_partitions(batch.sparkSession, uri, "ingest_date", days)
        if loaded is not None:
            others = loaded.where(F.col("load_batch") != batch_id).select("response_id").distinct()
            fresh = fresh.join(others, "response_id", "left_anti")
    return fresh


def load_batch(batch: DataFrame, batch_id: int, layout: Layout) -> None:
    routed = with_route(new_responses(batch, batch_id, layout), FORECAST_BODY).persist()
    try:
        rows = flatten_accepted_forecast(routed.where(F.col("outcome") == "accepted"), keep_response=True)
        append_once(rows, layout.history, batch_id, partition_by="ingest_date")
        rejected = routed.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)
        append_once(rejected, layout.forecast_quarantine, batch_id, partition_by="ingest_date")
    finally:
        routed.unpersist()


def start_forecast_history(spark, layout: Layout, trigger: dict | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER):
    """Start loading landed forecasts into the history table."""
    stream = landing_stream(spark, layout.forecast_landing, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, layout))
        .option("checkpointLocation", layout.checkpoint("forecast_history"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
