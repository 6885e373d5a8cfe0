"""Questions about the polling list: request plans, duplicate entries and namesake cities."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.text import REQUEST_LANG, REQUEST_UNITS, landing_key, location_key, request_query
from nimbus.session import job
from nimbus.sources.tables import read_table


def request_plan(locations: DataFrame, fetch_day) -> DataFrame:
    """The provider request of every list entry, and the key its landing is filed under."""
    return locations.select(
        "location_id",
        request_query("city", "state", "country").alias("query"),
        F.lit(REQUEST_UNITS).alias("units"),
        F.lit(REQUEST_LANG).alias("lang"),
        landing_key("city", fetch_day).alias("landing_key"),
    )


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Entries whose folded city|state|country key is shared, with the entry to keep (smallest id)."""
    keyed = locations.select("location_id", location_key("city", "state", "country").alias("norm_key"))
    groups = (
        keyed.groupBy("norm_key")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("location_id").alias("keep_id"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, "norm_key").select("location_id", "norm_key", "group_size", "keep_id")


def namesake_cities(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Exact city names carried by more than one city id, across forecasts and observations."""
    pairs = (
        history.select("name", F.col("city_id").cast("bigint").alias("id"))
        .unionByName(raw.select("name", F.col("id").cast("bigint").alias("id")))
        .where(F.col("name").isNotNull() & F.col("id").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("city_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("city_ids") >= 2)
    )


FETCH_DAY = _dt.date(2025, 12, 20)


@job
def request_plan_job(spark, data_dir):
    return request_plan(read_table(spark, data_dir, "locations"), FETCH_DAY)


@job
def duplicate_locations_job(spark, data_dir):
    return duplicate_locations(read_table(spark, data_dir, "locations"))


@job
def namesake_cities_job(spark, data_dir):
    return namesake_cities(read_table(spark, data_dir, "forecast_history"), read_table(spark, data_dir, "current_raw"))


REQUEST_PLAN_SQL = """
SELECT location_id,
       concat_ws(',', nullif(trim(city), ''), nullif(trim(state), ''), nullif(trim(country), '')) AS query,
       'metric' AS units, 'pt_br' AS lang,
       regexp_replace(lower(trim(city)), '\\s+', '_', 'g') || '_' || '{fetch_day}' AS landing_key
FROM locations
"""

DUPLICATE_LOCATIONS_SQL = """
WITH k AS (
  SELECT location_id,
         concat_ws('|',
           coalesce(regexp_replace(trim(strip_accents(lower(city))), '\\s+', ' ', 'g'), ''),
           coalesce(regexp_replace(trim(strip_accents(lower(state))), '\\s+', ' ', 'g'), ''),
           coalesce(regexp_replace(trim(strip_accents(lower(country))), '\\s+', ' ', 'g'), '')) AS norm_key
  FROM locations),
g AS (SELECT norm_key, count(*) AS group_size, min(location_id) AS keep_id FROM k GROUP BY norm_key HAVING count(*) > 1)
SELECT k.location_id, k.norm_key, g.group_size, g.keep_id FROM k JOIN g ON k.norm_key = g.norm_key
"""

NAMESAKE_CITIES_SQL = """
WITH p AS (
  SELECT DISTINCT name, id FROM (
    SELECT name, CAST(city_id AS BIGINT) AS id FROM forecast_history
    UNION ALL SELECT name, id FROM current_raw)
  WHERE name IS NOT NULL AND id IS NOT NULL)
SELECT name, count(*) AS city_ids, list_sort(list(id)) AS ids FROM p GROUP BY name HAVING count(*) >= 2
"""
