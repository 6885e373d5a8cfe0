"""Questions over the forecast history (one row per city, slot, condition and issue).

Windows are ``[start, end)`` on the stored slot epoch ``dt`` so the bounds are
pushed down to the Parquet scan; daily questions use inclusive dates. A city is
the exact ``name`` text unless a question says otherwise (the per-city
questions take ``city="city_id"`` to keep namesakes apart), and every row counts,
repeats and overlapping forecasts included. Rounded means are exact decimals
rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.functions.numeric import exact, exact_mean, rounded_mean, rounded_ratio
from nimbus.functions.time import DAY, as_date, epoch_of, instant, utc_date
from nimbus.operators.extremes import high_low, top_row
from nimbus.plans import params as P
from nimbus.session import job
from nimbus.sources.tables import read_table


def _city(city: str):
    """The city key of a question, always returned as ``name``.

    By default a city is its exact display name, so namesakes merge; pass
    ``city="city_id"`` to keep cities with the same name apart.
    """
    return F.col(city).alias("name")


def in_window(h: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= dt < end``."""
    return h.where((F.col("dt") >= F.lit(epoch_of(start))) & (F.col("dt") < F.lit(epoch_of(end))))


def in_dates(h: DataFrame, first, last) -> DataFrame:
    """Rows whose UTC date of ``dt`` is in ``[first, last]``, written as an epoch range."""
    lo = epoch_of(as_date(first))
    hi = epoch_of(as_date(last)) + DAY
    return h.where((F.col("dt") >= F.lit(lo)) & (F.col("dt") < F.lit(hi)))


def mean_high_low_cities(h: DataFrame, start, end, city: str = "name") -> DataFrame:
    """City with the highest mean temp_max beside the city with the lowest mean temp_min (unrounded)."""
    per_city = (
        in_window(h, start, end)
        .groupBy(_city(city))
        .agg(exact_mean("temp_max").alias("mean_temp_max"), exact_mean("temp_min").alias("mean_temp_min"))
    )
    r = high_low(per_city, "mean_temp_min", high_measure="mean_temp_max")
    return r.select(
        F.col("high_name").alias("high_city"),
        F.col("high_value").cast("double").alias("mean_temp_max"),
        F.col("low_name").alias("low_city"),
        F.col("low_value").cast("double").alias("mean_temp_min"),
    )


def city_temp_range(h: DataFrame, start, end, city: str = "name") -> DataFrame:
    """Highest temp_max and lowest temp_min of every city in the window."""
    return (
        in_window(h, start, end)
        .groupBy(_city(city))
        .agg(F.max("temp_max").alias("temp_max"), F.min("temp_min").alias("temp_min"))
    )


def widest_spread_reading(h: DataFrame) -> DataFrame:
    """The row with the largest temp_max - temp_min over the whole history."""
    rows = h.where(F.col("temp_max").isNotNull() & F.col("temp_min").isNotNull()).select(
        "name", "temp_max", "temp_min", "dt_txt", "dt", (exact("temp_max") - exact("temp_min")).alias("spread_x")
    )
    best = top_row(
        rows,
        [-F.col("spread_x"), F.col("name"), F.col("dt"), -F.col("temp_max")],
        ["name", "temp_max", "temp_min", "dt_txt", "spread_x"],
    )
    return best.select("name", "temp_max", "temp_min", "dt_txt", F.col("spread_x").cast("double").alias("spread"))


def _rounded_extremes(h, start, end, measure, high_alias, low_alias, city="name"):
    per_city = in_window(h, start, end).groupBy(_city(city)).agg(F.round(exact_mean(measure), 2).alias("m"))
    r = high_low(per_city, "m")
    return r.select(
        F.col("high_name").alias("high_city"),
        F.col("high_value").cast("double").alias(high_alias),
        F.col("low_name").alias("low_city"),
        F.col("low_value").cast("double").alias(low_alias),
    )


def hottest_coldest_city(h: DataFrame, start, end, city: str = "name") -> DataFrame:
    """Cities with the highest and lowest mean temp, means rounded to 2 places before ranking."""
    return _rounded_extremes(h, start, end, "temp", "high_temp", "low_temp", city)


def humidity_extremes(h: DataFrame, start, end, city: str = "name") -> DataFrame:
    """Cities with the highest and lowest mean humidity, rounded to 2 places before ranking."""
    return _rounded_extremes(h, start, end, "humidity", "high_humidity", "low_humidity", city)


def _daily_mean(h, first, last, measure, alias, city="name"):
    return (
        in_dates(h, first, last)
        .groupBy(_city(city), utc_date("dt").alias("date"))
        .agg(rounded_mean(measure, 2).alias(alias))
        .orderBy("name", "date")
    )


def daily_mean_temp(h: DataFrame, first, last, city: str = "name") -> DataFrame:
    """Mean temp per city and UTC day, 2 places, sorted by city and day."""
    return _daily_mean(h, first, last, "temp", "daily_avg_temp", city)


def daily_mean_humidity(h: DataFrame, first, last, city: str = "name") -> DataFrame:
    """Mean humidity per city and UTC day, 2 places, sorted by city and day."""
    return _daily_mean(h, first, last, "humidity", "daily_avg_humidity", city)


def temp_variation_extremes(h: DataFrame, start, end, city: str = "name") -> DataFrame:
    """Cities with the largest ('high') and smallest ('low') mean temp_max - mean temp_min, 3 places."""
    per_city = (
        in_window(h, start, end)
        .groupBy(_city(city))
        .agg(F.round(exact_mean("temp_max") - exact_mean("temp_min"), 3).alias("dif"))
    )
    r = high_low(per_city, "dif", high_measure="dif")
    both = F.array(
        F.struct(F.lit("high").alias("extreme"), F.col("high_name").alias("name"), F.col("high_value").alias("dif")),
        F.struct(F.lit("low").alias("extreme"), F.col("low_name").alias("name"), F.col("low_value").alias("dif")),
    )
    return r.select(F.inline(both)).select("extreme", "name", F.col("dif").cast("double").alias("dif_temp"))


def upcoming_forecast(h: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Current forecast (latest issue not after ``as_of``) for slots in [as_of, as_of + days], sorted."""
    t0, now = epoch_of(as_of), instant(as_of)
    issued = h.where(F.col("issued_at") <= now)
    latest = issued.groupBy("city_id").agg(F.max("issued_at").alias("issued_at"))
    slots = issued.where((F.col("dt") >= F.ceil(F.unix_micros(now) / 10**6)) & (F.col("dt") <= F.lit(t0 + days * DAY)))
    return (
        slots.join(latest, ["city_id", "issued_at"], "left_semi")
        .select("name", "temp", "main", F.timestamp_seconds("dt").alias("date"))
        .orderBy("name", "date")
    )


def rain_slot_counts(h: DataFrame, start, end, city: str = "name") -> DataFrame:
    """Rows reporting 'Rain' (exact text) per city in the window; dry cities are absent."""
    return (
        in_window(h, start, end)
        .where(F.col("main") == "Rain")
        .groupBy(_city(city))
        .agg(F.count(F.lit(1)).alias("rain_slots"))
    )


def rainiest_city(h: DataFrame, start, end, groups=("Rain",), city: str = "name") -> DataFrame:
    """The city with the most distinct rainy UTC days in the window."""
    per_city = (
        in_window(h, start, end)
        .where(F.col("main").isin(list(groups)))
        .groupBy(_city(city))
        .agg(F.count_distinct(utc_date("dt")).alias("rainy_days"))
    )
    return top_row(per_city, [-F.col("rainy_days"), F.col("name")], ["name", "rainy_days"])


def rank_cities_by_mean_temp(h: DataFrame, start, end, city: str = "name") -> DataFrame:
    """Every city ranked (dense) by its rounded mean temp, highest first.

    Only the distinct rounded means are ranked in one place; the ranks are
    joined back to the cities.
    """
    per_city = (
        in_window(h, start, end)
        .groupBy(_city(city))
        .agg(rounded_mean("temp", 2).alias("mean_temp"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("mean_temp").isNotNull())
    )
    ranks = per_city.select("mean_temp").distinct().withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_temp"))))
    return per_city.join(ranks, "mean_temp").select("name", "mean_temp", F.col("rank").cast("int"), "rows")


def city_weather_profile(h: DataFrame, start, end) -> DataFrame:
    """One dashboard row per city_id: rows, issues, rounded means, days and rainy-day share."""
    rows = in_window(h, start, end).select(
        "city_id", "name", "issued_at", "temp", "humidity", "main", utc_date("dt").alias("date")
    )
    # Collapse to (city, date) first so the distinct-day counts are plain counts.
    # Names come from the small distinct (city, name) set, so the large
    # aggregates carry no text and stay hash-based.
    names = rows.select("city_id", "name").distinct().groupBy("city_id").agg(F.min("name").alias("name"))
    per_day = rows.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(exact("temp")).alias("temp_sum"),
        F.count("temp").alias("temp_n"),
        F.sum(exact("humidity")).alias("hum_sum"),
        F.count("humidity").alias("hum_n"),
        F.max((F.col("main") == "Rain").cast("int")).alias("rainy"),
    )
    issues = rows.groupBy("city_id").agg(F.count_distinct("issued_at").alias("forecasts"))
    per_city = per_day.groupBy("city_id").agg(
        F.sum("rows").alias("rows"),
        rounded_ratio(F.sum("temp_sum"), F.sum("temp_n"), 2).alias("mean_temp"),
        rounded_ratio(F.sum("hum_sum"), F.sum("hum_n"), 2).alias("mean_humidity"),
        F.count(F.lit(1)).alias("days"),
        (F.sum(F.coalesce("rainy", F.lit(0))) / F.count(F.lit(1))).alias("rainy_day_share"),
    )
    return per_city.join(issues, "city_id").join(names, "city_id").select(
        "city_id", "name", "rows", "forecasts", "mean_temp", "mean_humidity", "days", "rainy_day_share"
    )


def state_daily_mean_temp(h: DataFrame, locations: DataFrame, first, last) -> DataFrame:
    """Mean forecast temp per state and UTC day, joining history to the list by city id.

    History is reduced to one row per (city_id, date) before the join, so the
    join sees city-days, not forecast rows.
    """
    per_city_day = (
        in_dates(h, first, last)
        .groupBy("city_id", utc_date("dt").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(exact("temp")).alias("temp_sum"),
            F.count("temp").alias("temp_n"),
        )
    )
    states = locations.select(
        F.col("location_id").alias("city_id"), F.upper(F.trim(F.col("state"))).alias("state")
    ).where(F.col("state").isNotNull() & (F.col("state") != ""))
    joined = per_city_day.join(states, "city_id")
    return joined.groupBy("state", "date").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("cities"),
        rounded_ratio(F.sum("temp_sum"), F.sum("temp_n"), 2).alias("mean_temp"),
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder, with the default parameters.


def _h(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_history")


@job
def mean_high_low_cities_job(spark, data_dir):
    return mean_high_low_cities(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def city_temp_range_job(spark, data_dir):
    return city_temp_range(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def widest_spread_reading_job(spark, data_dir):
    return widest_spread_reading(_h(spark, data_dir))


@job
def hottest_coldest_city_job(spark, data_dir):
    return hottest_coldest_city(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def daily_mean_temp_job(spark, data_dir):
    return daily_mean_temp(_h(spark, data_dir), P.FIRST_DATE, P.LAST_DATE)


@job
def daily_mean_humidity_job(spark, data_dir):
    return daily_mean_humidity(_h(spark, data_dir), P.FIRST_DATE, P.LAST_DATE)


@job
def temp_variation_extremes_job(spark, data_dir):
    return temp_variation_extremes(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def upcoming_forecast_job(spark, data_dir):
    return upcoming_forecast(_h(spark, data_dir), P.AS_OF, 7)


@job
def rain_slot_counts_job(spark, data_dir):
    return rain_slot_counts(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def rainiest_city_job(spark, data_dir):
    return rainiest_city(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def humidity_extremes_job(spark, data_dir):
    return humidity_extremes(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def rank_cities_by_mean_temp_job(spark, data_dir):
    return rank_cities_by_mean_temp(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def city_weather_profile_job(spark, data_dir):
    return city_weather_profile(_h(spark, data_dir), P.WINDOW_START, P.WINDOW_END)


@job
def state_daily_mean_temp_job(spark, data_dir):
    return state_daily_mean_temp(
        _h(spark, data_dir), read_table(spark, data_dir, "locations"), P.FIRST_DATE, P.LAST_DATE
    )


# ---------------------------------------------------------------------------
# The same questions in DuckDB SQL over a ``forecast_history`` view, used to
# check the Spark plans. Placeholders: {start} and {end} are epoch seconds,
# {first} and {last} ISO dates, {as_of} epoch seconds. Two-decimal means are
# rounded from whole hundredths so that DuckDB's double arithmetic is exact.

UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER))"

MEAN_HIGH_LOW_CITIES_SQL = """
WITH c AS (
  SELECT name, avg(temp_max) AS mx, avg(temp_min) AS mn
  FROM forecast_history WHERE dt >= {start} AND dt < {end} GROUP BY name),
hi AS (SELECT name, mx FROM c WHERE mx IS NOT NULL ORDER BY mx DESC, name LIMIT 1),
lo AS (SELECT name, mn FROM c WHERE mn IS NOT NULL ORDER BY mn ASC, name LIMIT 1)
SELECT hi.name AS high_city, hi.mx AS mean_temp_max, lo.name AS low_city, lo.mn AS mean_temp_min
FROM hi JOIN lo ON TRUE
"""

CITY_TEMP_RANGE_SQL = """
SELECT name, max(temp_max) AS temp_max, min(temp_min) AS temp_min
FROM forecast_history WHERE dt >= {start} AND dt < {end} GROUP BY name
"""

WIDEST_SPREAD_READING_SQL = """
SELECT name, temp_max, temp_min, dt_txt,
       (round(temp_max * 100) - round(temp_min * 100)) / 100 AS spread
FROM forecast_history
WHERE temp_max IS NOT NULL AND temp_min IS NOT NULL
ORDER BY round(temp_max * 100) - round(temp_min * 100) DESC, name, dt, temp_max DESC
LIMIT 1
"""

_ROUNDED_EXTREMES_SQL = """
WITH c AS (
  SELECT name, round(sum(round({m} * 100)) / count({m})) / 100 AS v
  FROM forecast_history WHERE dt >= {{start}} AND dt < {{end}} GROUP BY name),
hi AS (SELECT name, v FROM c WHERE v IS NOT NULL ORDER BY v DESC, name LIMIT 1),
lo AS (SELECT name, v FROM c WHERE v IS NOT NULL ORDER BY v ASC, name LIMIT 1)
SELECT hi.name AS high_city, hi.v AS {hi}, lo.name AS low_city, lo.v AS {lo}
FROM hi JOIN lo ON TRUE
"""

HOTTEST_COLDEST_CITY_SQL = _ROUNDED_EXTREMES_SQL.format(m="temp", hi="high_temp", lo="low_temp")
HUMIDITY_EXTREMES_SQL = _ROUNDED_EXTREMES_SQL.format(m="humidity", hi="high_humidity", lo="low_humidity")

_DAILY_MEAN_SQL = """
SELECT name, {d} AS date, round(sum(round({m} * 100)) / count({m})) / 100 AS {alias}
FROM forecast_history
WHERE {d} BETWEEN DATE '{{first}}' AND DATE '{{last}}'
GROUP BY name, {d}
ORDER BY name, date
"""

DAILY_MEAN_TEMP_SQL = _DAILY_MEAN_SQL.format(d=UTC_DATE_SQL, m="temp", alias="daily_avg_temp")
DAILY_MEAN_HUMIDITY_SQL = _DAILY_MEAN_SQL.format(d=UTC_DATE_SQL, m="humidity", alias="daily_avg_humidity")

TEMP_VARIATION_EXTREMES_SQL = """
WITH c AS (
  SELECT name,
         round((sum(round(temp_max * 100)) / count(temp_max) - sum(round(temp_min * 100)) / count(temp_min)) * 10)
           / 1000 AS dif
  FROM forecast_history WHERE dt >= {start} AND dt < {end} GROUP BY name),
hi AS (SELECT name, dif FROM c WHERE dif IS NOT NULL ORDER BY dif DESC, name LIMIT 1),
lo AS (SELECT name, dif FROM c WHERE dif IS NOT NULL ORDER BY dif ASC, name LIMIT 1)
SELECT 'high' AS extreme, name, dif AS dif_temp FROM hi
UNION ALL
SELECT 'low' AS extreme, name, dif AS dif_temp FROM lo
"""

UPCOMING_FORECAST_SQL = """
WITH issued AS (SELECT * FROM forecast_history WHERE epoch(issued_at) <= {as_of}),
latest AS (SELECT city_id, max(issued_at) AS issued_at FROM issued GROUP BY city_id)
SELECT i.name, i.temp, i.main, make_timestamp(i.dt * 1000000) AS date
FROM issued i JOIN latest l ON i.city_id = l.city_id AND i.issued_at = l.issued_at
WHERE i.dt >= {as_of} AND i.dt <= {as_of} + 7 * 86400
ORDER BY i.name, date
"""

RAIN_SLOT_COUNTS_SQL = """
SELECT name, count(*) AS rain_slots
FROM forecast_history WHERE dt >= {start} AND dt < {end} AND main = 'Rain'
GROUP BY name
"""

RAINIEST_CITY_SQL = f"""
SELECT name, count(DISTINCT {UTC_DATE_SQL}) AS rainy_days
FROM forecast_history WHERE dt >= {{start}} AND dt < {{end}} AND main = 'Rain'
GROUP BY name ORDER BY rainy_days DESC, name LIMIT 1
"""

RANK_CITIES_BY_MEAN_TEMP_SQL = """
WITH c AS (
  SELECT name, round(sum(round(temp * 100)) / count(temp)) / 100 AS mean_temp, count(*) AS rows
  FROM forecast_history WHERE dt >= {start} AND dt < {end} GROUP BY name)
SELECT name, mean_temp, CAST(dense_rank() OVER (ORDER BY mean_temp DESC) AS INTEGER) AS rank, rows
FROM c WHERE mean_temp IS NOT NULL
"""

CITY_WEATHER_PROFILE_SQL = f"""
WITH w AS (SELECT *, {UTC_DATE_SQL} AS d FROM forecast_history WHERE dt >= {{start}} AND dt < {{end}})
SELECT city_id, min(name) AS name, count(*) AS rows, count(DISTINCT issued_at) AS forecasts,
       round(sum(round(temp * 100)) / count(temp)) / 100 AS mean_temp,
       round(sum(round(humidity * 100)) / count(humidity)) / 100 AS mean_humidity,
       count(DISTINCT d) AS days,
       count(DISTINCT CASE WHEN main = 'Rain' THEN d END) / count(DISTINCT d) AS rainy_day_share
FROM w GROUP BY city_id
"""

STATE_DAILY_MEAN_TEMP_SQL = f"""
WITH l AS (
  SELECT location_id, upper(trim(state)) AS state FROM locations
  WHERE state IS NOT NULL AND trim(state) <> ''),
h AS (SELECT city_id, temp, {UTC_DATE_SQL} AS date FROM forecast_history)
SELECT l.state, h.date, count(*) AS rows, count(DISTINCT h.city_id) AS cities,
       round(sum(round(h.temp * 100)) / count(h.temp)) / 100 AS mean_temp
FROM h JOIN l ON h.city_id = l.location_id
WHERE h.date BETWEEN DATE '{{first}}' AND DATE '{{last}}'
GROUP BY l.state, h.date
"""
