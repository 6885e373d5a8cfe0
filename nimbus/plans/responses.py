"""Questions over the landed responses: routing, flattened views, fetch health and payload drift.

Responses are parsed once against the declared schema (``operators.parse``).
A response is identified by ``response_id``; landed copies of one response are
counted once where a question counts responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.json_profile import json_paths, kinds_of
from nimbus.functions.time import instant, utc_date_of_ts
from nimbus.operators import flatten as FL
from nimbus.operators.parse import accepted
from nimbus.plans import params as P
from nimbus.session import job
from nimbus.sources.tables import read_table


def current_conditions(responses: DataFrame, as_of) -> DataFrame:
    """Latest accepted reading per body city id at ``as_of``, one row per reported condition."""
    ok = accepted(responses).where(
        (F.col("fetched_at") <= instant(as_of)) & F.col("doc.id").isNotNull()
    )
    latest = ok.groupBy(F.col("doc.id").alias("id")).agg(
        F.max(
            F.struct(
                "fetched_at",
                "response_id",
                F.col("doc.name").alias("name"),
                F.col("doc.dt").alias("dt"),
                F.col("doc.main.temp").alias("temp"),
                F.col("doc.main.temp_max").alias("temp_max"),
                F.col("doc.main.temp_min").alias("temp_min"),
                F.col("doc.weather").alias("weather"),
            )
        ).alias("r")
    )
    return latest.select("id", "r.*", F.explode("r.weather").alias("cond")).select(
        "id",
        "name",
        F.timestamp_seconds("dt").alias("dt"),
        "temp",
        "temp_max",
        "temp_min",
        F.col("cond.main").alias("main"),
    )


def location_resolution(responses: DataFrame) -> DataFrame:
    """Which provider city ids and names each list entry resolved to, flagging foreign ids."""
    ok = accepted(responses).where(F.col("doc.id").isNotNull())
    return ok.groupBy("location_id").agg(
        F.count_distinct("response_id").alias("responses"),
        F.sort_array(F.collect_set(F.col("doc.id"))).alias("city_ids"),
        F.sort_array(F.collect_set(F.col("doc.name"))).alias("names"),
        F.max(F.col("doc.id") != F.col("location_id")).alias("mismatch"),
    )


def distinct_responses(responses: DataFrame, *cols) -> DataFrame:
    """One row per response_id (landed copies are equal rows)."""
    return responses.groupBy("response_id").agg(*[F.any_value(c).alias(c) for c in cols])


def fetch_health(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per feed, list entry and landing day: responses that succeeded, failed, or got no answer."""
    cols = ("location_id", "ingest_date", "status")
    both = distinct_responses(current, *cols).withColumn("feed", F.lit("current")).unionByName(
        distinct_responses(forecast, *cols).withColumn("feed", F.lit("forecast"))
    )
    return both.groupBy("feed", "location_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.count(F.when(F.col("status") != 200, 1)).alias("http_error"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("no_response"),
    )


def failing_locations(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """List entries with responses but never a 200, with their latest status."""
    per_loc = (
        distinct_responses(responses, "location_id", "status", "fetched_at")
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("_any_ok"),
            F.max(F.struct("fetched_at", "response_id", "status")).alias("_last"),
        )
        .where(~F.col("_any_ok"))
    )
    return per_loc.join(locations.select("location_id", "city"), "location_id").select(
        "location_id",
        "city",
        "responses",
        F.col("_last.status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


def landing_audit(responses: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct responses, extra copies, late responses and worst lateness."""
    per_resp = responses.groupBy("ingest_date", "response_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.datediff(F.col("ingest_date"), F.min(utc_date_of_ts("fetched_at"))).alias("lateness"),
    )
    return per_resp.groupBy("ingest_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("responses"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
        F.count(F.when(F.col("lateness") >= 1, 1)).alias("late"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
    )


def _object_paths(responses: DataFrame) -> DataFrame:
    # A body that is not one JSON object gets a null list. explode_outer keeps
    # the optimizer from inferring a filter on the list below the UDF, which
    # would evaluate the UDF twice; the null rows are dropped afterwards.
    return (
        responses.where(F.col("status") == 200)
        .select("fetched_at", json_paths("body").alias("paths"))
        .select("fetched_at", F.explode_outer("paths").alias("p"))
        .where(F.col("p").isNotNull())
    )


def payload_field_profile(responses: DataFrame) -> DataFrame:
    """Per field path in accepted bodies: the JSON kinds seen there and how many bodies have it."""
    paths = _object_paths(responses)
    agg = paths.groupBy(F.col("p.path").alias("path")).agg(
        F.bit_or("p.kinds").alias("mask"), F.count(F.lit(1)).alias("docs")
    )
    return agg.select("path", kinds_of(F.col("mask")).alias("kinds"), "docs")


def payload_drift_by_day(responses: DataFrame) -> DataFrame:
    """Per field path: first and last UTC day it appeared, and on how many days."""
    per_day = (
        _object_paths(responses)
        .select(F.col("p.path").alias("path"), utc_date_of_ts("fetched_at").alias("day"))
        .distinct()
    )
    return per_day.groupBy("path").agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"), F.count(F.lit(1)).alias("days")
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def _cur(spark, data_dir):
    return read_table(spark, data_dir, "current_responses")


@job
def flatten_current_outer_job(spark, data_dir):
    return FL.flatten_current_outer(_cur(spark, data_dir))


@job
def flatten_current_live_job(spark, data_dir):
    return FL.flatten_current_live(_cur(spark, data_dir))


@job
def flatten_forecast_job(spark, data_dir):
    return FL.flatten_forecast(read_table(spark, data_dir, "forecast_responses"))


@job
def current_conditions_job(spark, data_dir):
    return current_conditions(_cur(spark, data_dir), P.AS_OF)


@job
def location_resolution_job(spark, data_dir):
    return location_resolution(_cur(spark, data_dir))


@job
def fetch_health_job(spark, data_dir):
    return fetch_health(_cur(spark, data_dir), read_table(spark, data_dir, "forecast_responses"))


@job
def failing_locations_job(spark, data_dir):
    return failing_locations(read_table(spark, data_dir, "locations"), _cur(spark, data_dir))


@job
def landing_audit_job(spark, data_dir):
    return landing_audit(_cur(spark, data_dir))


@job
def payload_field_profile_job(spark, data_dir):
    return payload_field_profile(_cur(spark, data_dir))


@job
def payload_drift_by_day_job(spark, data_dir):
    return payload_drift_by_day(_cur(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB twins over ``current_responses``, ``forecast_responses`` and ``locations``.

FETCH_HEALTH_SQL = """
WITH r AS (
  SELECT 'current' AS feed, response_id, any_value(location_id) AS location_id,
         any_value(ingest_date) AS ingest_date, any_value(status) AS status
  FROM current_responses GROUP BY response_id
  UNION ALL
  SELECT 'forecast', response_id, any_value(location_id), any_value(ingest_date), any_value(status)
  FROM forecast_responses GROUP BY response_id)
SELECT feed, location_id, ingest_date, count(*) AS responses,
       count(CASE WHEN status = 200 THEN 1 END) AS ok,
       count(CASE WHEN status <> 200 THEN 1 END) AS http_error,
       count(CASE WHEN status IS NULL THEN 1 END) AS no_response
FROM r GROUP BY feed, location_id, ingest_date
"""

FAILING_LOCATIONS_SQL = """
WITH r AS (SELECT DISTINCT response_id, location_id, status, fetched_at FROM current_responses),
agg AS (SELECT location_id, count(*) AS responses,
               bool_or(coalesce(status = 200, false)) AS any_ok,
               arg_max(status, (fetched_at, response_id)) AS last_status,
               max(fetched_at) AS last_fetched_at
        FROM r GROUP BY location_id)
SELECT a.location_id, l.city, a.responses, a.last_status, a.last_fetched_at
FROM agg a JOIN locations l ON a.location_id = l.location_id WHERE NOT a.any_ok
"""

LANDING_AUDIT_SQL = """
WITH r AS (SELECT ingest_date, response_id, count(*) AS copies,
                  ingest_date - CAST(min(fetched_at) AS DATE) AS lateness
           FROM current_responses GROUP BY ingest_date, response_id)
SELECT ingest_date, sum(copies) AS rows, count(*) AS responses, sum(copies) - count(*) AS extra_copies,
       count(CASE WHEN lateness >= 1 THEN 1 END) AS late, CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM r GROUP BY ingest_date
"""


def _json_type_predicates() -> str:
    """DuckDB predicates: every present field of a current body fits its declared type."""
    ints = ["$.cod", "$.timezone", "$.visibility", "$.main.humidity", "$.main.pressure", "$.clouds.all", "$.wind.deg", "$.sys.id"]
    longs = ["$.id", "$.dt", "$.sys.sunrise", "$.sys.sunset"]
    nums = ["$.coord.lon", "$.coord.lat", "$.main.temp", "$.main.feels_like", "$.main.temp_min", "$.main.temp_max", "$.wind.speed"]
    texts = ["$.name", "$.base", "$.sys.country"]
    objects = ["$.coord", "$.main", "$.clouds", "$.wind", "$.sys"]
    parts = []
    for p in ints:
        parts.append(
            f"coalesce(json_type(body, '{p}') = 'NULL' OR (json_type(body, '{p}') IN ('UBIGINT', 'BIGINT') "
            f"AND CAST(json_extract(body, '{p}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)"
        )
    for p in longs:
        parts.append(f"coalesce(json_type(body, '{p}') IN ('UBIGINT', 'BIGINT', 'NULL'), true)")
    for p in nums:
        parts.append(f"coalesce(json_type(body, '{p}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)")
    for p in texts:
        parts.append(f"coalesce(json_type(body, '{p}') IN ('VARCHAR', 'NULL'), true)")
    for p in objects:
        parts.append(f"coalesce(json_type(body, '{p}') IN ('OBJECT', 'NULL'), true)")
    parts.append("coalesce(json_type(body, '$.weather') IN ('ARRAY', 'NULL'), true)")
    parts.append(
        "coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$.weather[*]') AS JSON[]), "
        "lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.id') = 'NULL' OR (json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') "
        "AND CAST(json_extract(e, '$.id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) "
        "AND coalesce(json_type(e, '$.main') IN ('VARCHAR', 'NULL'), true) "
        "AND coalesce(json_type(e, '$.description') IN ('VARCHAR', 'NULL'), true) "
        "AND coalesce(json_type(e, '$.icon') IN ('VARCHAR', 'NULL'), true))), true)"
    )
    return "\n    AND ".join(parts)


WELL_FORMED_SQL = f"""(CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{{.*\\}}\\s*$', 's')
    THEN json_type(body) = 'OBJECT' AND {_json_type_predicates()} ELSE false END)"""

ROUTE_RESPONSES_SQL = f"""
SELECT response_id, location_id, status, fetched_at,
       CASE WHEN status = 200 AND coalesce({WELL_FORMED_SQL}, false) THEN 'accepted' ELSE 'rejected' END AS outcome,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
            WHEN NOT coalesce({WELL_FORMED_SQL}, false) THEN 'malformed' END AS reason
FROM current_responses
"""

ACCEPTED_CURRENT_SQL = f"""
acc AS (SELECT * FROM current_responses WHERE status = 200 AND coalesce({WELL_FORMED_SQL}, false)),
cond AS (SELECT acc.*, w.e FROM acc, unnest(CAST(json_extract(acc.body, '$.weather') AS JSON[])) AS w(e))
"""


def _j(path, t, src="body"):
    if t == "string":
        return f"json_extract_string({src}, '{path}')"
    return f"CAST(json_extract({src}, '{path}') AS {t})"


FLAT_CURRENT_SELECT = ",\n       ".join(
    [
        f"{_j('$.name', 'string')} AS name",
        f"{_j('$.main.temp', 'DOUBLE')} AS temp",
        f"{_j('$.main.temp_max', 'DOUBLE')} AS temp_max",
        f"{_j('$.main.temp_min', 'DOUBLE')} AS temp_min",
        f"{_j('$.clouds.all', 'INTEGER')} AS clouds",
        f"{_j('$.cod', 'INTEGER')} AS cod",
        f"{_j('$.dt', 'BIGINT')} AS dt",
        f"{_j('$.timezone', 'INTEGER')} AS timezone",
        f"{_j('$.main.feels_like', 'DOUBLE')} AS main_feels_like",
        f"{_j('$.main.humidity', 'INTEGER')} AS humidity",
        f"{_j('$.main.pressure', 'INTEGER')} AS pressure",
        f"{_j('$.sys.country', 'string')} AS country",
        f"{_j('$.sys.sunrise', 'BIGINT')} AS sunrise",
        f"{_j('$.sys.sunset', 'BIGINT')} AS sunset",
        f"{_j('$.wind.deg', 'INTEGER')} AS deg",
        f"{_j('$.wind.speed', 'DOUBLE')} AS speed",
        f"{_j('$.id', 'BIGINT')} AS id",
        f"{_j('$.main', 'string', 'e')} AS main",
        f"{_j('$.description', 'string', 'e')} AS description",
        f"{_j('$.icon', 'string', 'e')} AS icon",
        f"{_j('$.id', 'INTEGER', 'e')} AS weather_id",
        f"{_j('$.visibility', 'INTEGER')} AS visibility",
        f"{_j('$.coord.lon', 'DOUBLE')} AS lon",
        f"{_j('$.coord.lat', 'DOUBLE')} AS lat",
    ]
)

FLATTEN_CURRENT_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL}
SELECT {FLAT_CURRENT_SELECT}, fetched_at, ingest_date
FROM cond
"""

CURRENT_CONDITIONS_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL},
a AS (SELECT *, CAST(json_extract(body, '$.id') AS BIGINT) AS bid FROM acc WHERE fetched_at <= to_timestamp({{as_of}})),
l AS (SELECT bid, arg_max(response_id, (fetched_at, response_id)) AS rid FROM a WHERE bid IS NOT NULL GROUP BY bid),
w AS (SELECT * FROM (SELECT a.*, row_number() OVER (PARTITION BY a.response_id) AS k FROM a JOIN l ON a.response_id = l.rid)
      WHERE k = 1)
SELECT bid AS id, json_extract_string(body, '$.name') AS name,
       make_timestamp(CAST(json_extract(body, '$.dt') AS BIGINT) * 1000000) AS dt,
       CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temp,
       CAST(json_extract(body, '$.main.temp_max') AS DOUBLE) AS temp_max,
       CAST(json_extract(body, '$.main.temp_min') AS DOUBLE) AS temp_min,
       json_extract_string(e, '$.main') AS main
FROM w, unnest(CAST(json_extract(body, '$.weather') AS JSON[])) AS u(e)
"""

LOCATION_RESOLUTION_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL},
a AS (SELECT location_id, response_id, CAST(json_extract(body, '$.id') AS BIGINT) AS bid,
             json_extract_string(body, '$.name') AS nm FROM acc)
SELECT location_id, count(DISTINCT response_id) AS responses, list_sort(list(DISTINCT bid)) AS city_ids,
       list_sort(list(DISTINCT nm) FILTER (WHERE nm IS NOT NULL)) AS names, bool_or(bid <> location_id) AS mismatch
FROM a WHERE bid IS NOT NULL GROUP BY location_id
"""

FLATTEN_CURRENT_OUTER_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL},
x AS (SELECT acc.*, coalesce(CAST(json_extract(body, '$.weather') AS JSON[]), []) AS l FROM acc)
SELECT response_id, CAST(json_extract(body, '$.id') AS BIGINT) AS id, CAST(json_extract(body, '$.dt') AS BIGINT) AS dt,
       CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temp,
       CAST(json_extract(body, '$.main.humidity') AS INTEGER) AS humidity,
       CAST(i AS INTEGER) AS condition_pos,
       json_extract_string(l[i + 1], '$.main') AS main,
       CAST(json_extract(l[i + 1], '$.id') AS INTEGER) AS weather_id
FROM x, unnest(CASE WHEN len(l) > 0 THEN range(len(l)) ELSE [NULL::BIGINT] END) AS u(i)
"""

FLATTEN_CURRENT_LIVE_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL}
SELECT {_j('$.name', 'string')} AS name, {_j('$.id', 'BIGINT')} AS id, {_j('$.cod', 'INTEGER')} AS cod,
       strftime(make_timestamp({_j('$.dt', 'BIGINT')} * 1000000), '%Y-%m-%d %H:%M:%S') AS dt,
       {_j('$.timezone', 'INTEGER')} AS timezone, {_j('$.visibility', 'INTEGER')} AS visibility,
       CASE WHEN json_extract(body, '$.coord') IS NULL OR json_type(body, '$.coord') = 'NULL' THEN NULL
            ELSE struct_pack(lon := {_j('$.coord.lon', 'DOUBLE')}, lat := {_j('$.coord.lat', 'DOUBLE')}) END AS coord,
       {_j('$.main.temp', 'DOUBLE')} AS temp, {_j('$.main.temp_max', 'DOUBLE')} AS temp_max,
       {_j('$.main.temp_min', 'DOUBLE')} AS temp_min, {_j('$.main.feels_like', 'DOUBLE')} AS main_feels_like,
       {_j('$.main.humidity', 'INTEGER')} AS humidity, {_j('$.main.pressure', 'INTEGER')} AS pressure,
       {_j('$.clouds.all', 'INTEGER')} AS clouds, {_j('$.wind.deg', 'INTEGER')} AS deg,
       {_j('$.wind.speed', 'DOUBLE')} AS speed, {_j('$.sys.country', 'string')} AS country,
       {_j('$.sys.id', 'INTEGER')} AS sys_id, {_j('$.sys.sunrise', 'BIGINT')} AS sunrise,
       {_j('$.sys.sunset', 'BIGINT')} AS sunset, {_j('$.main', 'string', 'e')} AS main,
       {_j('$.icon', 'string', 'e')} AS icon, {_j('$.id', 'INTEGER', 'e')} AS weather_id
FROM cond
"""
