"""Forecast pipeline: land forecast responses and accumulate them into the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.jobs.layout import Layout
from nimbus.operators.flatten import flatten_accepted_forecast
from nimbus.operators.parse import with_route
from nimbus.schemas import FORECAST_BODY, FORECAST_COLUMNS, RESPONSES
from nimbus.session import job
from nimbus.sources.landing import MAX_FILES_PER_TRIGGER, write_landing
from nimbus.sources.storage import try_read
from nimbus.sources.tables import read_table, run_dir
from nimbus.streaming.forecast import start_forecast_history

HISTORY_COLUMNS = FORECAST_COLUMNS + ["ingest_date"]


def load_forecast_history(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Load every forecast response landed since the last run; return the history table, empty where nothing was accepted."""
    start_forecast_history(spark, layout, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    history = try_read(spark, layout.history)
    if history is None:
        nothing = with_route(spark.createDataFrame([], RESPONSES), FORECAST_BODY)
        history = flatten_accepted_forecast(nothing, keep_response=True)
    return history.select(*HISTORY_COLUMNS)


@job
def load_forecast_history_job(spark, data_dir):
    layout = Layout(run_dir(spark, "forecast-history"))
    write_landing(read_table(spark, data_dir, "forecast_responses"), layout.forecast_landing)
    return load_forecast_history(spark, layout)


@job
def stream_forecast_history_job(spark, data_dir):
    layout = Layout(run_dir(spark, "stream-forecast-history"))
    write_landing(read_table(spark, data_dir, "forecast_responses"), layout.forecast_landing)
    history = load_forecast_history(spark, layout, max_files_per_trigger=8)
    return history.select(
        "city_id", "name", "issued_at", "dt", "dt_txt", "id", "main", "temp", "temp_max", "temp_min", "humidity", "ingest_date"
    )


# DuckDB twin: forecast bodies flattened slot by slot and condition by condition,
# each accepted response counted once.

def _s(path, t, src="slot"):
    if t == "string":
        return f"json_extract_string({src}, '{path}')"
    return f"CAST(json_extract({src}, '{path}') AS {t})"


_FORECAST_FLAT_SQL = f"""
WITH acc AS (SELECT * FROM r WHERE status = 200
        AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)),
slots AS (SELECT acc.*, s.slot FROM acc, unnest(CAST(json_extract(acc.body, '$.list') AS JSON[])) AS s(slot)),
conds AS (SELECT slots.*, w.e FROM slots, unnest(CAST(json_extract(slots.slot, '$.weather') AS JSON[])) AS w(e))
SELECT {_s('$.dt_txt', 'string')} AS dt_txt, {_s('$.dt', 'BIGINT')} AS dt,
       {_s('$.main.feels_like', 'DOUBLE')} AS feels_like, {_s('$.main.grnd_level', 'INTEGER')} AS grnd_level,
       {_s('$.main.humidity', 'INTEGER')} AS humidity, {_s('$.main.pressure', 'INTEGER')} AS pressure,
       {_s('$.main.sea_level', 'INTEGER')} AS sea_level, {_s('$.main.temp', 'DOUBLE')} AS temp,
       {_s('$.main.temp_kf', 'DOUBLE')} AS temp_kf, {_s('$.main.temp_max', 'DOUBLE')} AS temp_max,
       {_s('$.main.temp_min', 'DOUBLE')} AS temp_min, {_s('$.pop', 'DOUBLE')} AS pop,
       CASE WHEN json_extract(slot, '$.rain') IS NULL OR json_type(slot, '$.rain') = 'NULL' THEN NULL
            ELSE struct_pack("3h" := CAST(json_extract(json_extract(slot, '$.rain'), '$."3h"') AS DOUBLE)) END AS rain,
       {_s('$.sys.pod', 'string')} AS sys_pod, {_s('$.visibility', 'INTEGER')} AS visibility,
       {_s('$.clouds.all', 'INTEGER')} AS clouds, {_s('$.wind.deg', 'INTEGER')} AS deg,
       {_s('$.wind.gust', 'DOUBLE')} AS gust, {_s('$.wind.speed', 'DOUBLE')} AS speed,
       {_s('$.description', 'string', 'e')} AS description, {_s('$.icon', 'string', 'e')} AS icon,
       {_s('$.id', 'INTEGER', 'e')} AS id, {_s('$.main', 'string', 'e')} AS main,
       struct_pack(lat := {_s('$.city.coord.lat', 'DOUBLE', 'body')}, lon := {_s('$.city.coord.lon', 'DOUBLE', 'body')}) AS coord,
       {_s('$.city.country', 'string', 'body')} AS country, {_s('$.city.id', 'BIGINT', 'body')} AS city_id,
       {_s('$.city.name', 'string', 'body')} AS name, {_s('$.city.population', 'BIGINT', 'body')} AS population,
       {_s('$.city.sunrise', 'BIGINT', 'body')} AS sunrise, {_s('$.city.sunset', 'BIGINT', 'body')} AS sunset,
       {_s('$.city.timezone', 'INTEGER', 'body')} AS timezone, fetched_at AS issued_at, ingest_date
FROM conds
"""

LOAD_FORECAST_HISTORY_SQL = _FORECAST_FLAT_SQL.replace(
    "FROM r WHERE status = 200",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM forecast_responses) "
    "WHERE rn = 1) WHERE status = 200",
)

FLATTEN_FORECAST_SQL = (
    "SELECT * EXCLUDE (ingest_date) FROM ("
    + _FORECAST_FLAT_SQL.replace("FROM r WHERE status = 200", "FROM forecast_responses WHERE status = 200")
    + ")"
)

STREAM_FORECAST_HISTORY_SQL = f"""
SELECT city_id, name, issued_at, dt, dt_txt, id, main, temp, temp_max, temp_min, humidity, ingest_date
FROM ({LOAD_FORECAST_HISTORY_SQL})
"""
