"""Current-weather pipeline: land responses, promote them through raw to trusted, repair and export.

Tables live under a ``Layout``. Raw and quarantine are partitioned by landing
day (``ingest_date``); trusted by the UTC date of the reading (``date``).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.time import DAY, epoch_of, ts_text, utc_date_of_ts
from nimbus.jobs.layout import Layout
from nimbus.operators.curate import curate_trusted, dedupe_raw_readings, latest_per_key
from nimbus.operators.flatten import flatten_accepted_current
from nimbus.operators.parse import with_route
from nimbus.plans.responses import ACCEPTED_CURRENT_SQL, FLAT_CURRENT_SELECT
from nimbus.schemas import RESPONSES, TRUSTED_COLUMNS
from nimbus.session import job
from nimbus.sources.landing import MAX_FILES_PER_TRIGGER, read_landing, write_landing
from nimbus.sources.storage import (
    append_table, balanced, empty_staging, finished_staging, overwrite_partitions, read_evolving, replace_partition, staged, try_read,
)
from nimbus.sources.tables import read_table, run_dir
from nimbus.streaming.promote import QUARANTINE_COLUMNS, TRUSTED_KEYS, TRUSTED_ORDER, start_promote, trusted_rows

PROMOTED_COLUMNS = ["id", "date_hour", "weather_id"] + [
    c for c in TRUSTED_COLUMNS if c not in ("id", "date_hour", "weather_id")
] + ["fetched_at"]


def land(responses: DataFrame, layout: Layout) -> DataFrame:
    """Append fetched responses to the landing zone and return the landing folder read back."""
    write_landing(responses, layout.landing)
    return read_landing(responses.sparkSession, layout.landing)


def load_raw(responses: DataFrame, layout: Layout) -> None:
    """Append accepted readings to raw and rejected responses to the quarantine, parsing each body once.

    Both tables are grouped by landing day. Repeated input rows stay repeated.
    """
    routed = with_route(responses).withColumn("body", F.when(F.col("outcome") == "rejected", F.col("body")))
    routed = routed.withColumn("doc", F.when(F.col("outcome") == "accepted", F.col("doc")))
    with staged(routed.select(*QUARANTINE_COLUMNS, "doc", "outcome"), "routed", "outcome") as rows:
        readings = flatten_accepted_current(rows.where(F.col("outcome") == "accepted"), keep_response_id=True)
        append_table(readings, layout.raw, partition_by="ingest_date")
        refused = rows.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)
        append_table(refused, layout.quarantine, partition_by="ingest_date")


def promote_incremental(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Process every response landed since the last run, then return the trusted table."""
    query = start_promote(spark, layout, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_trusted(spark, layout)


def read_trusted(spark: SparkSession, layout: Layout) -> DataFrame:
    """The trusted table; it has no rows until a response was accepted."""
    trusted = try_read(spark, layout.trusted)
    if trusted is None:
        nothing = with_route(spark.createDataFrame([], RESPONSES))
        trusted = trusted_rows(flatten_accepted_current(nothing, keep_response_id=True))
    return trusted.select(*PROMOTED_COLUMNS)


def reprocess_landing_days(spark: SparkSession, layout: Layout, days) -> DataFrame:
    """Parse the given landing days again, replace their raw rows, and rebuild the touched trusted dates.

    A day or date that no longer has rows becomes empty. The touched dates are
    noted before raw changes and struck off once trusted is rebuilt, so the
    next run also rebuilds the dates of a run that stopped midway.
    """
    folders, days = list(days), [F.lit(d).cast("date") for d in days]
    reading_date = utc_date_of_ts(F.timestamp_seconds("dt")).alias("date")
    landed = read_landing(spark, layout.landing).where(F.col("ingest_date").isin(days))
    routed = with_route(landed)
    raw_rows = flatten_accepted_current(routed.where(F.col("outcome") == "accepted"), keep_response_id=True)
    raw_rows = raw_rows.withColumn("load_batch", F.lit(-1).cast("long")).checkpoint(eager=True)
    refused = routed.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)
    refused = refused.withColumn("load_batch", F.lit(-1).cast("long")).checkpoint(eager=True)

    touched = raw_rows.select(reading_date)
    old_raw = try_read(spark, layout.raw)
    if old_raw is not None:
        touched = touched.unionByName(old_raw.where(F.col("ingest_date").isin(days)).select(reading_date))
    open_dates = layout.table("dates_to_rebuild")
    touched.where("date is not null").distinct().coalesce(1).write.mode("append").parquet(open_dates)
    for day in folders:
        replace_partition(raw_rows, layout.raw, "ingest_date", day, "load_batch")
        replace_partition(refused, layout.quarantine, "ingest_date", day, "load_batch")
    rebuild_trusted_dates(spark, layout, {r.date for r in spark.read.parquet(open_dates).distinct().collect()})
    spark.createDataFrame([], "date date").write.mode("overwrite").parquet(open_dates)
    return read_trusted(spark, layout)


def rebuild_trusted_dates(spark: SparkSession, layout: Layout, dates: set) -> None:
    """Make the trusted rows of the given UTC reading dates anew from raw."""
    if not dates:
        return
    first, last = epoch_of(min(dates)), epoch_of(max(dates)) + DAY
    raw = spark.read.parquet(layout.raw).where((F.col("dt") >= first) & (F.col("dt") < last))
    rows = trusted_rows(raw).where(F.col("date").isin(list(dates)))
    rebuilt = latest_per_key(rows, TRUSTED_KEYS, TRUSTED_ORDER, rows.columns).select(*rows.columns)
    overwrite_partitions(rebuilt, layout.trusted, "date")
    nothing = spark.createDataFrame([], rebuilt.schema)
    for date in dates - {r[0] for r in rows.select("date").distinct().collect()}:
        replace_partition(nothing, layout.trusted, "date", date)


def write_trusted(raw: DataFrame, uri: str) -> None:
    """Write raw readings in the trusted layout, one folder per UTC reading date."""
    trusted = curate_trusted(raw).withColumn("date", utc_date_of_ts("date_hour"))
    overwrite_partitions(trusted, uri, "date")


def export_trusted_json(raw: DataFrame, uri: str) -> None:
    """Write trusted readings as JSON lines, one document per row, grouped by UTC reading date.

    Null members are left out; instants are written as 'yyyy-MM-dd HH:mm:ss' UTC text.
    """
    trusted = curate_trusted(raw)
    doc = trusted.select(
        *[ts_text(c).alias(c) if c in ("date_hour", "sunrise", "sunset") else F.col(c) for c in TRUSTED_COLUMNS],
        utc_date_of_ts("date_hour").alias("date"),
    )
    doc.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").json(uri)


def read_export(spark: SparkSession, uri: str) -> DataFrame:
    """Exported documents read back as (id, date_hour, json)."""
    lines = spark.read.text(uri).select(F.col("value").alias("json"))
    return lines.select(
        F.get_json_object("json", "$.id").cast("bigint").alias("id"),
        F.to_timestamp(F.concat(F.get_json_object("json", "$.date_hour"), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("date_hour"),
        "json",
    )


def repair_raw_table(spark: SparkSession, uri: str) -> DataFrame:
    """Deduplicate the raw table at ``uri`` in place: one row per (id, dt, weather_id), latest fetch kept.

    The folders by landing day, and by batch where the table has them, stay.
    The repaired rows are written beside the table before it is replaced. A
    repair that stops midway is completed by the next one, which starts from
    those rows and all that the table holds by then.
    """
    places = [f"{uri.rstrip('/')}_repair/{place}" for place in ("one", "other")]
    left = {place: rows for place in places if (rows := finished_staging(spark, place)) is not None}
    target = places[places[0] in left]
    sources = [rows for rows in (try_read(spark, uri), *(left[p] for p in left if p != target)) if rows is not None]
    if not sources:
        raise FileNotFoundError(f"no raw table at {uri}")
    raw = functools.reduce(DataFrame.unionByName, sources)
    dedupe_raw_readings(raw, columns=raw.columns).write.mode("overwrite").parquet(target)
    for place in left.keys() - {target}:
        empty_staging(spark, place)

    repaired = spark.read.parquet(target)
    folders = [c for c in ("ingest_date", "load_batch") if c in repaired.columns]
    writer = balanced(repaired, folders).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*folders).parquet(uri)
    empty_staging(spark, target)
    return spark.read.parquet(uri)


OPTIONAL_FIELDS = ["sea_level", "grnd_level", "rain_1h"]


def append_raw_batch(rows: DataFrame, uri: str) -> None:
    """Append one landing day's readings (``current_with_new_fields`` rows) with only the optional fields present.

    Columns that no body of the batch has are left out of its files, so the
    table schema widens only when the provider starts sending a field.
    """
    rows = rows.persist()
    try:
        counts = rows.agg(*[F.count(c).alias(c) for c in OPTIONAL_FIELDS]).first()
        append_table(rows.drop(*[c for c in OPTIONAL_FIELDS if not counts[c]]), uri, partition_by="ingest_date")
    finally:
        rows.unpersist()


def read_widened(spark: SparkSession, uri: str) -> DataFrame:
    """The raw table across all batches; older rows read later fields as null."""
    table = read_evolving(spark, uri)
    for c, t in (("sea_level", "int"), ("grnd_level", "int"), ("rain_1h", "double")):
        if c not in table.columns:
            table = table.withColumn(c, F.lit(None).cast(t))
    return table.select("response_id", "id", "dt", "temp", "pressure", "weather_id", "sea_level", "grnd_level", "rain_1h", "ingest_date")


# ---------------------------------------------------------------------------
# Jobs over a data folder; every run writes under a fresh folder of the shared folder.


@job
def flatten_current_job(spark, data_dir):
    from nimbus.schemas import RAW_COLUMNS

    layout = Layout(run_dir(spark, "raw"))
    load_raw(read_table(spark, data_dir, "current_responses"), layout)
    return spark.read.parquet(layout.raw).select(*[c for c, _ in RAW_COLUMNS], "fetched_at", "ingest_date")


ROUTING_COLUMNS = ["response_id", "location_id", "status", "fetched_at", "outcome", "reason"]


def route(responses: DataFrame, layout: Layout) -> DataFrame:
    """Parse once and store one table by outcome; returns the report without bodies.

    Its rejected part is the quarantine and keeps the bodies.
    """
    routed = with_route(responses).withColumn("body", F.when(F.col("outcome") == "rejected", F.col("body")))
    routed.select(*QUARANTINE_COLUMNS, "outcome").write.partitionBy("outcome").parquet(layout.table("routing"))
    return responses.sparkSession.read.parquet(layout.table("routing")).select(*ROUTING_COLUMNS)


@job
def route_responses_job(spark, data_dir):
    return route(read_table(spark, data_dir, "current_responses"), Layout(run_dir(spark, "route")))


@job
def land_current_job(spark, data_dir):
    layout = Layout(run_dir(spark, "land-current"))
    return land(read_table(spark, data_dir, "current_responses"), layout)


@job
def promote_incremental_job(spark, data_dir):
    layout = Layout(run_dir(spark, "promote"))
    write_landing(read_table(spark, data_dir, "current_responses"), layout.landing)
    return promote_incremental(spark, layout)


@job
def stream_promote_current_job(spark, data_dir):
    layout = Layout(run_dir(spark, "stream-promote"))
    write_landing(read_table(spark, data_dir, "current_responses"), layout.landing)
    trusted = promote_incremental(spark, layout, max_files_per_trigger=16)
    return trusted.select(
        "id", "date_hour", "weather_id", "city", "temp", "temp_max", "temp_min", "main_weather", "humidity", "pressure", "fetched_at"
    )


@job
def reprocess_landing_days_job(spark, data_dir):
    from nimbus.plans import params as P

    layout = Layout(run_dir(spark, "reprocess"))
    write_landing(read_table(spark, data_dir, "current_responses"), layout.landing)
    promote_incremental(spark, layout)
    trusted = reprocess_landing_days(spark, layout, P.REPROCESS_DAYS)
    return trusted.select("id", "date_hour", "weather_id", "city", "temp", "humidity", "main_weather", "fetched_at")


@job
def stream_fetch_status_job(spark, data_dir):
    from nimbus.streaming.monitors import start_fetch_status

    layout = Layout(run_dir(spark, "fetch-status"))
    write_landing(read_table(spark, data_dir, "current_responses"), layout.landing)
    start_fetch_status(spark, layout, max_files_per_trigger=32).awaitTermination()
    return spark.read.parquet(layout.table("fetch_status")).select(
        "location_id", "responses", "failures", "last_status", "last_fetched_at"
    )


@job
def stream_hourly_city_means_job(spark, data_dir):
    from nimbus.streaming.monitors import start_hourly_means

    layout = Layout(run_dir(spark, "hourly-means"))
    write_landing(read_table(spark, data_dir, "current_responses"), layout.landing)
    start_hourly_means(spark, layout, max_files_per_trigger=32).awaitTermination()
    return spark.read.parquet(layout.table("hourly_city_means")).select("id", "hour_start", "readings", "mean_temp")


@job
def curate_trusted_job(spark, data_dir):
    uri = f"{run_dir(spark, 'trusted')}/trusted"
    write_trusted(read_table(spark, data_dir, "current_raw"), uri)
    return spark.read.parquet(uri).select(*TRUSTED_COLUMNS)


@job
def export_trusted_json_job(spark, data_dir):
    uri = f"{run_dir(spark, 'export')}/trusted_json"
    export_trusted_json(read_table(spark, data_dir, "current_raw"), uri)
    return read_export(spark, uri)


@job
def conform_raw_types_job(spark, data_dir):
    from nimbus.operators.curate import conform_raw_types

    return conform_raw_types(read_table(spark, data_dir, "current_raw"))


@job
def clean_nulls_job(spark, data_dir):
    from nimbus.operators.curate import clean_nulls

    return clean_nulls(read_table(spark, data_dir, "current_raw"))


# ---------------------------------------------------------------------------
# DuckDB twins, built on the accepted-body SQL of ``plans.responses``.

_TRUSTED_SELECT_SQL = """
  name AS city, country, lat, lon, temp, temp_max, temp_min, main AS main_weather, description,
  TRY_CAST(clouds AS INTEGER) AS clouds, TRY_CAST(cod AS INTEGER) AS cod, make_timestamp(dt * 1000000) AS date_hour,
  TRY_CAST(timezone AS INTEGER) AS timezone, main_feels_like, TRY_CAST(humidity AS INTEGER) AS humidity,
  TRY_CAST(pressure AS INTEGER) AS pressure, make_timestamp(sunrise * 1000000) AS sunrise,
  make_timestamp(sunset * 1000000) AS sunset, TRY_CAST(deg AS INTEGER) AS deg, speed, id, icon,
  TRY_CAST(weather_id AS INTEGER) AS weather_id, TRY_CAST(visibility AS INTEGER) AS visibility
"""

CURATE_TRUSTED_SQL = f"SELECT {_TRUSTED_SELECT_SQL} FROM current_raw"

CONFORM_RAW_TYPES_SQL = """
SELECT name, temp, temp_max, temp_min, TRY_CAST(clouds AS INTEGER) AS clouds, TRY_CAST(cod AS INTEGER) AS cod, dt,
       TRY_CAST(timezone AS INTEGER) AS timezone, main_feels_like, TRY_CAST(humidity AS INTEGER) AS humidity,
       TRY_CAST(pressure AS INTEGER) AS pressure, country, sunrise, sunset, TRY_CAST(deg AS INTEGER) AS deg, speed, id,
       main, description, icon, TRY_CAST(weather_id AS INTEGER) AS weather_id, TRY_CAST(visibility AS INTEGER) AS visibility,
       lon, lat, fetched_at, ingest_date
FROM current_raw
"""

CLEAN_NULLS_SQL = """
SELECT name, temp, temp_max, temp_min, clouds, cod, dt, timezone, main_feels_like, humidity, pressure,
       coalesce(country, 'unknown') AS country, sunrise, sunset, deg, speed, id,
       coalesce(main, 'unknown') AS main, coalesce(description, 'unknown') AS description,
       coalesce(icon, 'unknown') AS icon, weather_id, visibility, lon, lat, fetched_at, ingest_date
FROM current_raw WHERE id IS NOT NULL AND dt IS NOT NULL
"""

PROMOTE_INCREMENTAL_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL},
flat AS (SELECT {FLAT_CURRENT_SELECT}, fetched_at, response_id FROM cond),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, dt, weather_id ORDER BY fetched_at DESC, response_id DESC) AS rn
           FROM flat WHERE id IS NOT NULL AND dt IS NOT NULL),
t AS (SELECT {_TRUSTED_SELECT_SQL}, fetched_at FROM ranked WHERE rn = 1)
SELECT id, date_hour, weather_id, city, country, lat, lon, temp, temp_max, temp_min, main_weather, description, clouds,
       cod, timezone, main_feels_like, humidity, pressure, sunrise, sunset, deg, speed, icon, visibility, fetched_at
FROM t
"""

STREAM_PROMOTE_CURRENT_SQL = f"""
SELECT id, date_hour, weather_id, city, temp, temp_max, temp_min, main_weather, humidity, pressure, fetched_at
FROM ({PROMOTE_INCREMENTAL_SQL})
"""

LAND_CURRENT_SQL = """
SELECT response_id, location_id, city, state, country, status, body, fetched_at, ingest_date FROM current_responses
"""

REPROCESS_LANDING_DAYS_SQL = f"""
SELECT id, date_hour, weather_id, city, temp, humidity, main_weather, fetched_at
FROM ({PROMOTE_INCREMENTAL_SQL})
"""

STREAM_FETCH_STATUS_SQL = """
WITH r AS (SELECT response_id, any_value(location_id) AS location_id, any_value(status) AS status,
                  any_value(fetched_at) AS fetched_at
           FROM current_responses GROUP BY response_id)
SELECT location_id, count(*) AS responses, count(CASE WHEN status IS NULL OR status <> 200 THEN 1 END) AS failures,
       arg_max({'s': status}, (fetched_at, response_id)).s AS last_status, max(fetched_at) AS last_fetched_at
FROM r GROUP BY location_id
"""

STREAM_HOURLY_CITY_MEANS_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL},
r AS (SELECT DISTINCT CAST(json_extract(body, '$.id') AS BIGINT) AS id, CAST(json_extract(body, '$.dt') AS BIGINT) AS dt,
             CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temp FROM acc)
SELECT id, make_timestamp(CAST(floor(dt / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start, count(*) AS readings,
       avg(temp) AS mean_temp
FROM r GROUP BY id, hour_start
"""
