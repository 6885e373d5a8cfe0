"""Questions about forecasts as issued: latest issue per slot, revisions, rain totals, pressure drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.time import utc_date
from nimbus.session import job
from nimbus.sources.tables import read_table

LATEST_COLUMNS = ["city_id", "dt", "id", "name", "issued_at", "temp", "temp_max", "temp_min", "humidity", "main", "pop"]


def latest_issue(h: DataFrame) -> DataFrame:
    """Rows of the most recent issue of each (city_id, slot)."""
    w = Window.partitionBy("city_id", "dt").orderBy(F.desc("issued_at"))
    return h.where("issued_at is not null").withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_forecast_per_slot(h: DataFrame) -> DataFrame:
    """For each city and slot, only the latest issued forecast; exact repeats once, conditions kept."""
    return latest_issue(h).select(*LATEST_COLUMNS).distinct()


def forecast_revisions(h: DataFrame) -> DataFrame:
    """Per city and slot: issues, temp of the first and last issue, and the spread over all issues."""
    per_issue = h.groupBy("city_id", "dt", "issued_at").agg(
        F.avg("temp").alias("mean"), F.min("temp").alias("lo"), F.max("temp").alias("hi")
    )
    return per_issue.groupBy("city_id", "dt").agg(
        F.count(F.lit(1)).alias("issues"),
        F.min_by("mean", "issued_at").alias("first_temp"),
        F.max_by("mean", "issued_at").alias("last_temp"),
        F.min("lo").alias("min_temp"),
        F.max("hi").alias("max_temp"),
    ).withColumn("temp_range", F.col("max_temp") - F.col("min_temp"))


def forecast_daily_precip(h: DataFrame) -> DataFrame:
    """Expected rain per city and UTC day, summed over the latest issue of each slot."""
    slots = latest_issue(h.select("city_id", "dt", "issued_at", F.col("rain.3h").alias("rain_3h"), "pop")).distinct()
    return slots.groupBy("city_id", utc_date("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.coalesce(F.sum("rain_3h"), F.lit(0.0)).alias("rain_mm"),
        F.max("pop").alias("max_pop"),
    )


def pressure_drop_alerts(h: DataFrame, threshold: int = 3) -> DataFrame:
    """Slots whose pressure fell by at least ``threshold`` hPa from the previous slot of the same issue."""
    slots = (
        h.where(F.col("pressure").isNotNull())
        .groupBy("city_id", "issued_at", "dt")
        .agg(F.max("pressure").alias("pressure"))
    )
    w = Window.partitionBy("city_id", "issued_at").orderBy("dt")
    with_prev = slots.withColumn("prev_pressure", F.lag("pressure").over(w))
    return with_prev.where(F.col("prev_pressure") - F.col("pressure") >= threshold).select(
        "city_id",
        "issued_at",
        F.timestamp_seconds("dt").alias("dt"),
        F.col("prev_pressure").cast("int").alias("prev_pressure"),
        F.col("pressure").cast("int").alias("pressure"),
        (F.col("prev_pressure") - F.col("pressure")).cast("int").alias("drop"),
    )


# Slots in a full 5-day forecast at 3-hour steps.
FULL_FORECAST_SLOTS = 40


def forecast_slot_coverage(h: DataFrame) -> DataFrame:
    """Per issued forecast (city, issue time): slots it holds, the span they cover, and whether it is short.

    A forecast is short when it holds fewer than the 40 slots of a full
    5-day forecast; ``lead_hours_first`` is how far ahead its first slot lies.
    """
    slots = h.select("city_id", "issued_at", "dt").distinct()
    per_issue = slots.groupBy("city_id", "issued_at").agg(
        F.count(F.lit(1)).alias("slots"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    return per_issue.select(
        "city_id",
        "issued_at",
        "slots",
        F.timestamp_seconds("first_dt").alias("first_slot"),
        F.timestamp_seconds("last_dt").alias("last_slot"),
        ((F.col("first_dt") - F.unix_micros("issued_at") / 1e6) / 3600.0).alias("lead_hours_first"),
        (F.col("slots") < FULL_FORECAST_SLOTS).alias("short"),
    )


# Slots in one day of a forecast at 3-hour steps.
SLOTS_PER_DAY = 8


def forecast_lead_coverage(h: DataFrame) -> DataFrame:
    """How far ahead forecasts reach: per city and whole lead day, issues, slots and full days.

    Slots are distinct (city_id, issued_at, dt); a slot's lead day is the
    whole number of days from issue to slot. ``full_share`` is the fraction of
    issues holding all 8 three-hour slots of that lead day.
    """
    lead = F.floor((F.col("dt") * 1_000_000 - F.unix_micros("issued_at")) / (86400 * 1_000_000)).cast("int")
    slots = h.select("city_id", "issued_at", "dt").distinct().withColumn("lead_days", lead)
    per_issue = slots.groupBy("city_id", "lead_days", "issued_at").agg(F.count(F.lit(1)).alias("n"))
    return per_issue.groupBy("city_id", "lead_days").agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum("n").alias("slots"),
        F.avg("n").alias("mean_slots_per_issue"),
        F.avg((F.col("n") >= SLOTS_PER_DAY).cast("double")).alias("full_share"),
    )


def _h(spark, data_dir):
    return read_table(spark, data_dir, "forecast_history")


@job
def latest_forecast_per_slot_job(spark, data_dir):
    return latest_forecast_per_slot(_h(spark, data_dir))


@job
def forecast_revisions_job(spark, data_dir):
    return forecast_revisions(_h(spark, data_dir))


@job
def forecast_daily_precip_job(spark, data_dir):
    return forecast_daily_precip(_h(spark, data_dir))


@job
def forecast_slot_coverage_job(spark, data_dir):
    return forecast_slot_coverage(_h(spark, data_dir))


@job
def forecast_lead_coverage_job(spark, data_dir):
    return forecast_lead_coverage(_h(spark, data_dir))


@job
def pressure_drop_alerts_job(spark, data_dir):
    return pressure_drop_alerts(_h(spark, data_dir), 3)


# DuckDB twins over ``forecast_history``.

LATEST_FORECAST_PER_SLOT_SQL = """
SELECT DISTINCT city_id, dt, id, name, issued_at, temp, temp_max, temp_min, humidity, main, pop
FROM (SELECT *, max(issued_at) OVER (PARTITION BY city_id, dt) AS latest FROM forecast_history)
WHERE issued_at = latest
"""

FORECAST_REVISIONS_SQL = """
WITH i AS (SELECT city_id, dt, issued_at, avg(temp) AS m, min(temp) AS lo, max(temp) AS hi
           FROM forecast_history GROUP BY city_id, dt, issued_at)
SELECT city_id, dt, count(*) AS issues, arg_min({'m': m}, issued_at).m AS first_temp, arg_max({'m': m}, issued_at).m AS last_temp,
       min(lo) AS min_temp, max(hi) AS max_temp, max(hi) - min(lo) AS temp_range
FROM i GROUP BY city_id, dt
"""

FORECAST_DAILY_PRECIP_SQL = """
WITH s AS (SELECT DISTINCT city_id, dt, issued_at, rain."3h" AS r, pop FROM forecast_history),
l AS (SELECT *, max(issued_at) OVER (PARTITION BY city_id, dt) AS latest FROM s)
SELECT city_id, DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS date, count(*) AS slots,
       coalesce(sum(r), 0.0) AS rain_mm, max(pop) AS max_pop
FROM l WHERE issued_at = latest GROUP BY city_id, date
"""

PRESSURE_DROP_ALERTS_SQL = """
WITH s AS (SELECT city_id, issued_at, dt, max(pressure) AS p FROM forecast_history
           WHERE pressure IS NOT NULL GROUP BY city_id, issued_at, dt),
w AS (SELECT *, lag(p) OVER (PARTITION BY city_id, issued_at ORDER BY dt) AS prev FROM s)
SELECT city_id, issued_at, make_timestamp(dt * 1000000) AS dt, CAST(prev AS INTEGER) AS prev_pressure,
       CAST(p AS INTEGER) AS pressure, CAST(prev - p AS INTEGER) AS "drop"
FROM w WHERE prev - p >= 3
"""

FORECAST_SLOT_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT city_id, issued_at, dt FROM forecast_history)
SELECT city_id, issued_at, count(*) AS slots, make_timestamp(min(dt) * 1000000) AS first_slot,
       make_timestamp(max(dt) * 1000000) AS last_slot, (min(dt) - epoch(issued_at)) / 3600.0 AS lead_hours_first,
       count(*) < 40 AS short
FROM s GROUP BY city_id, issued_at
"""

FORECAST_LEAD_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT city_id, issued_at, dt FROM forecast_history),
l AS (SELECT city_id, issued_at, CAST(floor((dt * 1000000 - epoch_us(issued_at)) / 86400000000) AS INTEGER) AS lead_days
      FROM s),
i AS (SELECT city_id, lead_days, issued_at, count(*) AS n FROM l GROUP BY city_id, lead_days, issued_at)
SELECT city_id, lead_days, count(*) AS issues, sum(n) AS slots, avg(n) AS mean_slots_per_issue,
       avg(CASE WHEN n >= 8 THEN 1.0 ELSE 0.0 END) AS full_share
FROM i GROUP BY city_id, lead_days
"""
