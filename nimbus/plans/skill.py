"""Forecast quality against what was later observed.

A forecast slot is paired with the same city's observation nearest in time
(within 90 minutes, ties to the earlier observation) using
``operators.nearest``; unmatched slots are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.time import DAY
from nimbus.operators.nearest import nearest_match
from nimbus.plans import params as P
from nimbus.session import job
from nimbus.sources.tables import read_table

MATCH_TOLERANCE = 90 * 60


def temp_pairs(history: DataFrame, raw: DataFrame, tolerance: int = MATCH_TOLERANCE) -> DataFrame:
    """Forecast slots (city_id, issued_at, dt, temp) paired with the nearest observed temp.

    Observations at the same time with different temps are equally near; the
    lower temp wins, so each (city, time) keeps its lowest observed temp.
    """
    slots = history.where(F.col("temp").isNotNull()).select("city_id", "issued_at", "dt", "temp").distinct()
    obs = (
        raw.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & F.col("temp").isNotNull())
        .groupBy("id", "dt")
        .agg(F.min("temp").alias("obs_temp"))
    )
    pairs = nearest_match(slots, obs, "city_id", "id", "dt", "dt", ["obs_temp"], tolerance)
    return pairs.select(
        "city_id",
        "issued_at",
        "dt",
        F.col("temp").alias("forecast_temp"),
        F.col("match_obs_temp").alias("observed_temp"),
        ((F.col("dt") * 1_000_000 - F.unix_micros("issued_at")) / 3.6e9).alias("lead_hours"),
        F.floor((F.col("dt") * 1_000_000 - F.unix_micros("issued_at")) / (DAY * 1_000_000)).cast("int").alias("lead_days"),
    )


def forecast_skill_by_lead(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Mean absolute error of forecast temp per city and whole days of lead time."""
    return temp_pairs(history, raw).groupBy("city_id", "lead_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("forecast_temp") - F.col("observed_temp"))).alias("mae"),
    )


def forecast_bias_by_city(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Per city: mean forecast-minus-observed temp and the share of forecasts that ran warm."""
    return temp_pairs(history, raw).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("forecast_temp") - F.col("observed_temp")).alias("bias"),
        F.avg((F.col("forecast_temp") > F.col("observed_temp")).cast("double")).alias("warm_share"),
    )


def rain_forecast_hits(history: DataFrame, raw: DataFrame, wet_groups=P.WET_GROUPS) -> DataFrame:
    """Per city: forecast wet slots against observed wet readings (hits, misses, false alarms, dry)."""

    def wet():
        return F.coalesce(F.col("main").isin(list(wet_groups)), F.lit(False)).cast("int")

    slots = history.groupBy("city_id", "issued_at", "dt").agg(F.max(wet()).alias("f_wet"))
    obs = (
        raw.where(F.col("id").isNotNull() & F.col("dt").isNotNull())
        .groupBy("id", "dt")
        .agg(F.max(wet()).alias("o_wet"))
    )
    pairs = nearest_match(slots, obs, "city_id", "id", "dt", "dt", ["o_wet"], MATCH_TOLERANCE)
    f, o = F.col("f_wet") == 1, F.col("match_o_wet") == 1
    return pairs.groupBy("city_id").agg(
        F.count(F.when(f & o, 1)).alias("hits"),
        F.count(F.when(~f & o, 1)).alias("misses"),
        F.count(F.when(f & ~o, 1)).alias("false_alarms"),
        F.count(F.when(~f & ~o, 1)).alias("correct_dry"),
    )


def rain_probability_calibration(history: DataFrame, raw: DataFrame, wet_groups=P.WET_GROUPS) -> DataFrame:
    """Per city and tenth of forecast rain probability: the share of slots that turned out wet.

    A probability of 1 belongs to the highest band, 9.
    """
    slots = history.where(F.col("pop").between(0, 1)).select("city_id", "issued_at", "dt", "pop").distinct()
    wet = F.coalesce(F.col("main").isin(list(wet_groups)), F.lit(False)).cast("int")
    obs = raw.where(F.col("id").isNotNull() & F.col("dt").isNotNull()).groupBy("id", "dt").agg(F.max(wet).alias("wet"))
    pairs = nearest_match(slots, obs, "city_id", "id", "dt", "dt", ["wet"], MATCH_TOLERANCE)
    # As a decimal, a value such as 0.3 lies exactly on the edge of its band.
    tenth = F.floor(F.col("pop").cast("decimal(30,20)") * 10).cast("int")
    return pairs.groupBy("city_id", F.least(tenth, F.lit(9)).alias("band")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.avg("pop").alias("mean_pop"),
        F.avg("match_wet").alias("wet_share"),
    )


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "forecast_history"), read_table(spark, data_dir, "current_raw")


@job
def forecast_skill_by_lead_job(spark, data_dir):
    return forecast_skill_by_lead(*_inputs(spark, data_dir))


@job
def forecast_bias_by_city_job(spark, data_dir):
    return forecast_bias_by_city(*_inputs(spark, data_dir))


@job
def rain_forecast_hits_job(spark, data_dir):
    return rain_forecast_hits(*_inputs(spark, data_dir))


@job
def rain_probability_calibration_job(spark, data_dir):
    return rain_probability_calibration(*_inputs(spark, data_dir))


# DuckDB twins: two as-of joins (at or before, strictly after) and the nearer of the two.

_NEAREST_SQL = """
p AS (SELECT s.*, o.dt AS pdt, o.v AS pv FROM s ASOF LEFT JOIN o ON s.city_id = o.id AND s.dt >= o.dt),
n AS (SELECT p.*, o.dt AS ndt, o.v AS nv FROM p ASOF LEFT JOIN o ON p.city_id = o.id AND p.dt < o.dt),
m AS (SELECT *,
        CASE WHEN pdt IS NOT NULL AND (ndt IS NULL OR dt - pdt <= ndt - dt) THEN pdt ELSE ndt END AS odt,
        CASE WHEN pdt IS NOT NULL AND (ndt IS NULL OR dt - pdt <= ndt - dt) THEN pv ELSE nv END AS ov
      FROM n),
pairs AS (SELECT * FROM m WHERE odt IS NOT NULL AND abs(dt - odt) <= 5400)
"""

_TEMP_INPUTS_SQL = """
s AS (SELECT DISTINCT city_id, issued_at, dt, temp FROM forecast_history WHERE temp IS NOT NULL),
o AS (SELECT id, dt, min(temp) AS v FROM current_raw
      WHERE id IS NOT NULL AND dt IS NOT NULL AND temp IS NOT NULL GROUP BY id, dt),
"""

FORECAST_SKILL_BY_LEAD_SQL = f"""
WITH {_TEMP_INPUTS_SQL} {_NEAREST_SQL}
SELECT city_id, CAST(floor((dt - epoch(issued_at)) / 86400) AS INTEGER) AS lead_days,
       count(*) AS pairs, avg(abs(temp - ov)) AS mae
FROM pairs GROUP BY city_id, lead_days
"""

FORECAST_BIAS_BY_CITY_SQL = f"""
WITH {_TEMP_INPUTS_SQL} {_NEAREST_SQL}
SELECT city_id, count(*) AS pairs, avg(temp - ov) AS bias, avg(CASE WHEN temp > ov THEN 1.0 ELSE 0.0 END) AS warm_share
FROM pairs GROUP BY city_id
"""

RAIN_FORECAST_HITS_SQL = f"""
WITH s AS (SELECT city_id, issued_at, dt,
                  max(CASE WHEN main IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 1 ELSE 0 END) AS f
           FROM forecast_history GROUP BY city_id, issued_at, dt),
o AS (SELECT id, dt, max(CASE WHEN main IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 1 ELSE 0 END) AS v
      FROM current_raw WHERE id IS NOT NULL AND dt IS NOT NULL GROUP BY id, dt),
{_NEAREST_SQL}
SELECT city_id, count(CASE WHEN f = 1 AND ov = 1 THEN 1 END) AS hits,
       count(CASE WHEN f = 0 AND ov = 1 THEN 1 END) AS misses,
       count(CASE WHEN f = 1 AND ov = 0 THEN 1 END) AS false_alarms,
       count(CASE WHEN f = 0 AND ov = 0 THEN 1 END) AS correct_dry
FROM pairs GROUP BY city_id
"""

RAIN_PROBABILITY_CALIBRATION_SQL = f"""
WITH s AS (SELECT DISTINCT city_id, issued_at, dt, pop FROM forecast_history WHERE pop BETWEEN 0 AND 1),
o AS (SELECT id, dt, max(CASE WHEN main IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 1 ELSE 0 END) AS v
      FROM current_raw WHERE id IS NOT NULL AND dt IS NOT NULL GROUP BY id, dt),
{_NEAREST_SQL}
SELECT city_id, CAST(least(floor(CAST(CAST(pop AS VARCHAR) AS DECIMAL(30, 20)) * 10), 9) AS INTEGER) AS band,
       count(*) AS slots, avg(pop) AS mean_pop, avg(ov) AS wet_share
FROM pairs GROUP BY city_id, band
"""
