"""Questions over observed current readings (the raw table, one row per reading and condition).

Rows with a null city id or reading time are ignored. Where a question speaks
of readings, condition rows and refetched copies are collapsed first with a
distinct over the reading's columns; that shuffle is keyed by the reading
time, so a heavily polled city spreads over many tasks. Per-city results are
then built from small per-day aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.numeric import exact, rounded_mean, rounded_ratio
from nimbus.functions.time import DAY, HOUR, as_date, epoch_of, utc_date, utc_hour_of_day
from nimbus.operators.series import with_neighbour
from nimbus.plans import params as P
from nimbus.session import job
from nimbus.sources.tables import read_table


def valid(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("id").isNotNull() & F.col("dt").isNotNull())


def is_wet(groups=P.WET_GROUPS):
    return F.coalesce(F.col("main").isin(list(groups)), F.lit(False))


def monthly_city_summary(raw: DataFrame, wet_groups=P.WET_GROUPS) -> DataFrame:
    """Per city and UTC month: readings, rounded mean, extremes, rainy days and days observed."""
    readings = (
        valid(raw)
        .groupBy("id", "dt", "temp", "temp_max", "temp_min")
        .agg(F.max(is_wet(wet_groups).cast("int")).alias("wet"))
    )
    per_day = readings.groupBy("id", utc_date("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(exact("temp")).alias("temp_sum"),
        F.count("temp").alias("temp_n"),
        F.max("temp_max").alias("max_temp"),
        F.min("temp_min").alias("min_temp"),
        F.max("wet").alias("wet"),
    )
    return per_day.groupBy("id", F.trunc("date", "month").alias("month")).agg(
        F.sum("readings").alias("readings"),
        rounded_ratio(F.sum("temp_sum"), F.sum("temp_n"), 2).alias("mean_temp"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.sum("wet").cast("bigint").alias("rainy_days"),
        F.count(F.lit(1)).alias("days_observed"),
    )


def observed_daily_summary(raw: DataFrame, wet_groups=P.WET_GROUPS) -> DataFrame:
    """Per city and UTC day: readings, extremes, rounded mean temp and humidity, and whether it rained."""
    readings = (
        valid(raw)
        .groupBy("id", "dt", "temp", "temp_max", "temp_min", "humidity")
        .agg(F.max(is_wet(wet_groups).cast("int")).alias("wet"))
    )
    return readings.groupBy("id", utc_date("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_min").alias("min_temp"),
        F.max("temp_max").alias("max_temp"),
        rounded_mean("temp", 2).alias("mean_temp"),
        rounded_mean("humidity", 2).alias("mean_humidity"),
        (F.max("wet") == 1).alias("rainy"),
    )


def _city_day_max(raw: DataFrame) -> DataFrame:
    return valid(raw).groupBy("id", utc_date("dt").alias("date")).agg(F.max("temp_max").alias("max_temp"))


def hot_day_counts(raw: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Per city: observed days, and days whose highest temp_max reached ``threshold``."""
    return _city_day_max(raw).groupBy("id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("max_temp") >= F.lit(threshold), 1)).alias("hot_days"),
    )


def hottest_days_top_k(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` city-days with the highest temp_max; ties to smaller id, then earlier date."""
    top = (
        _city_day_max(raw)
        .where(F.col("max_temp").isNotNull())
        .orderBy(F.col("max_temp").desc(), "id", "date")
        .limit(k)
    )
    # Names are looked up for the k winning city-days only.
    names = (
        valid(raw)
        .where(F.col("name").isNotNull())
        .select("id", utc_date("dt").alias("date"), "name")
        .join(top.select("id", "date"), ["id", "date"], "left_semi")
        .distinct()
        .groupBy("id", "date")
        .agg(F.min("name").alias("name"))
    )
    w = Window.orderBy(F.col("max_temp").desc(), "id", "date")
    return top.join(names, ["id", "date"], "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "name", "date", "max_temp"
    )


def temp_humidity_correlation(raw: DataFrame) -> DataFrame:
    """Per city: number of (temp, humidity) readings and their Pearson correlation."""
    readings = (
        raw.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & F.col("temp").isNotNull() & F.col("humidity").isNotNull())
        .select("id", "dt", "temp", F.col("humidity").cast("double").alias("humidity"))
        .distinct()
    )
    agg = readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("temp", "humidity").alias("r"),
        F.var_pop("temp").alias("vt"),
        F.var_pop("humidity").alias("vh"),
    )
    return agg.select(
        "id",
        "pairs",
        F.when((F.col("pairs") >= 2) & (F.col("vt") > 0) & (F.col("vh") > 0) & ~F.isnan("r"), F.col("r")).alias("r"),
    )


def latest_reading_per_city(raw: DataFrame, as_of) -> DataFrame:
    """Per city, the rows of its latest reading at or before ``as_of``, distinct."""
    rows = valid(raw).where(F.col("dt") <= F.lit(epoch_of(as_of)))
    latest = rows.groupBy("id").agg(F.max("dt").alias("dt"))
    return (
        rows.join(latest, ["id", "dt"], "left_semi")
        .select("id", "name", F.timestamp_seconds("dt").alias("dt"), "temp", "humidity", "main")
        .distinct()
    )


def daily_means(raw: DataFrame) -> DataFrame:
    """Mean of non-null temp per city and UTC day over distinct (id, dt, temp) readings."""
    readings = valid(raw).where(F.col("temp").isNotNull()).select("id", "dt", "temp").distinct()
    return readings.groupBy("id", utc_date("dt").alias("date")).agg(F.avg("temp").alias("daily_mean"))


def rolling_week_mean_temp(raw: DataFrame) -> DataFrame:
    """Trailing seven-day mean of daily means per city (days present in the window are averaged)."""
    d = daily_means(raw).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("id").orderBy("_day").rangeBetween(-6, 0)
    return d.select(
        "id",
        "date",
        F.count(F.lit(1)).over(w).cast("int").alias("days"),
        F.avg("daily_mean").over(w).alias("rolling_mean_temp"),
    )


def temp_anomaly(raw: DataFrame, first, last) -> DataFrame:
    """Each day's mean against the city's average of daily means over [first, last]."""
    lo, hi = as_date(first), as_date(last)
    rows = raw.where((F.col("dt") >= F.lit(epoch_of(lo))) & (F.col("dt") < F.lit(epoch_of(hi) + DAY)))
    d = daily_means(rows)
    w = Window.partitionBy("id")
    return d.select(
        "id", "date", "daily_mean", F.avg("daily_mean").over(w).alias("baseline")
    ).withColumn("anomaly", F.col("daily_mean") - F.col("baseline"))


def rain_streaks(raw: DataFrame, wet_groups=P.WET_GROUPS) -> DataFrame:
    """Longest run of consecutive rainy days per city, its first day, and the rainy-day total."""
    days = valid(raw).where(is_wet(wet_groups)).select("id", utc_date("dt").alias("date")).distinct()
    w = Window.partitionBy("id").orderBy("date")
    islands = days.withColumn("_grp", F.unix_date("date") - F.row_number().over(w))
    runs = islands.groupBy("id", "_grp").agg(F.min("date").alias("start"), F.count(F.lit(1)).alias("len"))
    best = runs.groupBy("id").agg(
        F.min(F.struct((-F.col("len")).alias("k"), F.col("start"), F.col("len"))).alias("b"),
        F.sum("len").alias("rainy_days"),
    )
    return best.select(
        "id",
        F.col("b.start").alias("streak_start"),
        F.col("b.len").cast("int").alias("streak_days"),
        F.col("rainy_days").cast("bigint").alias("rainy_days"),
    )


def heat_wave_runs(raw: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Every run of consecutive UTC days per city whose maximum temp reached ``threshold`` (Celsius)."""
    daily = valid(raw).groupBy("id", utc_date("dt").alias("date")).agg(F.max("temp_max").alias("top"))
    hot = daily.where(F.col("top") >= threshold)
    w = Window.partitionBy("id").orderBy("date")
    islands = hot.withColumn("_grp", F.unix_date("date") - F.row_number().over(w))
    runs = islands.groupBy("id", "_grp").agg(
        F.min("date").alias("start_date"), F.count(F.lit(1)).cast("int").alias("days"), F.max("top").alias("peak_temp")
    )
    return runs.drop("_grp")


def hourly_temp_profile(raw: DataFrame) -> DataFrame:
    """Mean observed temp per city and local hour of day (reading time shifted by its UTC offset)."""
    readings = (
        valid(raw).where(F.col("timezone").isNotNull()).select("id", "dt", "timezone", "temp").distinct()
    )
    return readings.groupBy("id", utc_hour_of_day(F.col("dt") + F.col("timezone")).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("mean_temp")
    )


# Speed bands of the wind rose, in m/s: (upper bound, label); the last band is open.
WIND_BANDS = [(2.0, "0-2"), (5.0, "2-5"), (10.0, "5-10")]
WIND_TOP_BAND = "10+"


def wind_rose(raw: DataFrame) -> DataFrame:
    """Share of readings per city, 16-point direction sector and speed band."""
    readings = (
        raw.where(
            F.col("id").isNotNull() & F.col("dt").isNotNull() & F.col("deg").isNotNull() & F.col("speed").isNotNull()
        )
        .select("id", "dt", "deg", "speed")
        .distinct()
    )
    band = F.lit(WIND_TOP_BAND)
    for upper, label in reversed(WIND_BANDS):
        band = F.when(F.col("speed") < upper, F.lit(label)).otherwise(band)
    sector = F.floor(F.pmod(F.col("deg") + F.lit(11.25), F.lit(360.0)) / 22.5).cast("int")
    counts = readings.groupBy("id", sector.alias("sector"), band.alias("band")).agg(F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("id")
    return counts.select("id", "sector", "band", "readings", (F.col("readings") / F.sum("readings").over(w)).alias("share"))


def daylight_hours(raw: DataFrame) -> DataFrame:
    """Daylight length per city and local day from the reported sunrise and sunset."""
    rows = raw.where(
        F.col("id").isNotNull() & F.col("sunrise").isNotNull() & F.col("sunset").isNotNull() & F.col("timezone").isNotNull()
    ).select("id", "sunrise", "sunset", "timezone").distinct()
    return rows.select(
        "id",
        utc_date(F.col("sunrise") + F.col("timezone")).alias("local_date"),
        "sunrise",
        "sunset",
        ((F.col("sunset") - F.col("sunrise")) / HOUR).alias("daylight_hours"),
    )


def condition_frequency(raw: DataFrame) -> DataFrame:
    """How many of a city's readings report each condition group, and the share of all its readings."""
    rows = valid(raw).select("id", "dt", "main").distinct()
    per_main = rows.where(F.col("main").isNotNull()).groupBy("id", "main").agg(F.count(F.lit(1)).alias("readings"))
    totals = rows.select("id", "dt").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("_total"))
    return per_main.join(totals, "id").select(
        "id", "main", "readings", (F.col("readings") / F.col("_total")).alias("share")
    )


def observation_gaps(raw: DataFrame) -> DataFrame:
    """Per city: readings, first and last reading, longest gap in hours and days with no reading."""
    readings = valid(raw).select("id", "dt").distinct()
    gaps = with_neighbour(readings, ["id"], "dt", direction="prev").select(
        "id", "dt", (F.col("dt") - F.col("prev_dt")).alias("gap"), utc_date("dt").alias("date")
    )
    per_day = gaps.groupBy("id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("dt").alias("lo"), F.max("dt").alias("hi"), F.max("gap").alias("gap")
    )
    per_city = per_day.groupBy("id").agg(
        F.sum("n").alias("readings"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max("gap").alias("gap"),
        F.count(F.lit(1)).alias("days_with"),
    )
    span = F.datediff(utc_date("hi"), utc_date("lo")) + 1
    return per_city.select(
        "id",
        "readings",
        F.timestamp_seconds("lo").alias("first_dt"),
        F.timestamp_seconds("hi").alias("last_dt"),
        (F.col("gap") / HOUR).alias("longest_gap_hours"),
        (span - F.col("days_with")).cast("int").alias("missing_days"),
    )


def approx_temp_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of observed temp per city (rank error about 1/accuracy)."""
    readings = (
        raw.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & F.col("temp").isNotNull())
        .select("id", "dt", "temp")
        .distinct()
    )
    q = readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("id", "readings", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def approx_cities_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cities reporting per UTC day (HyperLogLog++), with exact row counts."""
    return valid(raw).groupBy(utc_date("dt").alias("date")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("cities_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


def hourly_gap_fill(raw: DataFrame) -> DataFrame:
    """Regular hourly temp per city, interpolating linearly in time between readings.

    Each point owns the whole hours up to its next point, so the hourly grid is
    generated segment by segment with no join between grid and points.
    """
    points = (
        valid(raw)
        .where(F.col("temp").isNotNull())
        .select("id", "dt", "temp")
        .distinct()
        .groupBy("id", "dt")
        .agg(F.avg("temp").alias("temp"))
    )
    seg = with_neighbour(points, ["id"], "dt", ["temp"], direction="next")
    start_h = (F.ceil(F.col("dt") / HOUR) * HOUR).cast("long")
    end_h = (
        F.when(F.col("next_dt").isNotNull(), F.floor((F.col("next_dt") - 1) / HOUR) * HOUR)
        .when(F.pmod(F.col("dt"), F.lit(HOUR)) == 0, F.col("dt"))
        .otherwise(start_h - HOUR)
        .cast("long")
    )
    hours = seg.select(
        "id", "dt", "temp", "next_dt", "next_temp",
        F.explode(F.when(start_h <= end_h, F.sequence(start_h, end_h, F.lit(HOUR).cast("long"))).otherwise(F.array().cast("array<bigint>"))).alias("h"),
    )
    observed = F.col("h") == F.col("dt")
    est = F.when(observed, F.col("temp")).otherwise(
        F.col("temp")
        + (F.col("next_temp") - F.col("temp")) * (F.col("h") - F.col("dt")) / (F.col("next_dt") - F.col("dt"))
    )
    return hours.select("id", F.timestamp_seconds("h").alias("hour"), est.alias("temp_est"), observed.alias("observed"))


def feels_like_gap(raw: DataFrame) -> DataFrame:
    """Per city and UTC day: how much warmer or colder it felt than it measured.

    Readings are distinct (id, dt, temp, main_feels_like) with both values;
    ``mean_gap`` is the exact mean of feels-like minus temp, rounded half away
    from zero to 2 places, and ``max_gap`` the largest absolute gap.
    """
    readings = (
        valid(raw)
        .where(F.col("temp").isNotNull() & F.col("main_feels_like").isNotNull())
        .select("id", "dt", "temp", "main_feels_like")
        .distinct()
        .withColumn("gap", exact("main_feels_like") - exact("temp"))
    )
    return readings.groupBy("id", utc_date("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_ratio(F.sum("gap"), F.count("gap"), 2).alias("mean_gap"),
        F.max(F.abs("gap")).cast("double").alias("max_gap"),
    )


def sunshine_share(raw: DataFrame) -> DataFrame:
    """Per city and UTC day: daylight readings and the share of them reporting a clear sky.

    A reading is a distinct (id, dt); it is in daylight when the reported
    sunrise <= dt < sunset, and clear when one of its rows has main 'Clear'.
    """
    readings = (
        valid(raw)
        .where(F.col("sunrise").isNotNull() & F.col("sunset").isNotNull())
        .where((F.col("dt") >= F.col("sunrise")) & (F.col("dt") < F.col("sunset")))
        .groupBy("id", "dt")
        .agg(F.max(F.coalesce(F.col("main") == "Clear", F.lit(False)).cast("int")).alias("clear"))
    )
    return readings.groupBy("id", utc_date("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("daylight_readings"), F.avg("clear").alias("clear_share")
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder, with the default parameters.


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "current_raw")


@job
def monthly_city_summary_job(spark, data_dir):
    return monthly_city_summary(_raw(spark, data_dir))


@job
def observed_daily_summary_job(spark, data_dir):
    return observed_daily_summary(_raw(spark, data_dir))


@job
def hot_day_counts_job(spark, data_dir):
    return hot_day_counts(_raw(spark, data_dir), 30.0)


@job
def hottest_days_top_k_job(spark, data_dir):
    return hottest_days_top_k(_raw(spark, data_dir), 10)


@job
def temp_humidity_correlation_job(spark, data_dir):
    return temp_humidity_correlation(_raw(spark, data_dir))


@job
def latest_reading_per_city_job(spark, data_dir):
    return latest_reading_per_city(_raw(spark, data_dir), P.AS_OF)


@job
def rolling_week_mean_temp_job(spark, data_dir):
    return rolling_week_mean_temp(_raw(spark, data_dir))


@job
def temp_anomaly_job(spark, data_dir):
    return temp_anomaly(_raw(spark, data_dir), P.FIRST_DATE, P.LAST_DATE)


@job
def rain_streaks_job(spark, data_dir):
    return rain_streaks(_raw(spark, data_dir))


@job
def heat_wave_runs_job(spark, data_dir):
    return heat_wave_runs(_raw(spark, data_dir))


@job
def hourly_temp_profile_job(spark, data_dir):
    return hourly_temp_profile(_raw(spark, data_dir))


@job
def wind_rose_job(spark, data_dir):
    return wind_rose(_raw(spark, data_dir))


@job
def daylight_hours_job(spark, data_dir):
    return daylight_hours(_raw(spark, data_dir))


@job
def condition_frequency_job(spark, data_dir):
    return condition_frequency(_raw(spark, data_dir))


@job
def observation_gaps_job(spark, data_dir):
    return observation_gaps(_raw(spark, data_dir))


@job
def approx_temp_quantiles_job(spark, data_dir):
    return approx_temp_quantiles(_raw(spark, data_dir))


@job
def approx_cities_per_day_job(spark, data_dir):
    return approx_cities_per_day(_raw(spark, data_dir))


@job
def sunshine_share_job(spark, data_dir):
    return sunshine_share(_raw(spark, data_dir))


@job
def feels_like_gap_job(spark, data_dir):
    return feels_like_gap(_raw(spark, data_dir))


@job
def hourly_gap_fill_job(spark, data_dir):
    return hourly_gap_fill(_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# The same questions in DuckDB SQL over a ``current_raw`` view, used to check
# the Spark plans. {first} and {last} are ISO dates, {as_of} epoch seconds.

_D = "(DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER))"
_WET = "main IN ('Rain', 'Drizzle', 'Thunderstorm')"
_V = "current_raw WHERE id IS NOT NULL AND dt IS NOT NULL"

MONTHLY_CITY_SUMMARY_SQL = f"""
WITH r AS (SELECT id, dt, temp, temp_max, temp_min, max(CASE WHEN {_WET} THEN 1 ELSE 0 END) AS wet
           FROM {_V} GROUP BY id, dt, temp, temp_max, temp_min),
d AS (SELECT id, {_D} AS date, count(*) AS n, sum(round(temp * 100)) AS s, count(temp) AS c,
             max(temp_max) AS mx, min(temp_min) AS mn, max(wet) AS wet FROM r GROUP BY id, date)
SELECT id, CAST(date_trunc('month', date) AS DATE) AS month, sum(n) AS readings,
       round(sum(s) / sum(c)) / 100 AS mean_temp, max(mx) AS max_temp, min(mn) AS min_temp,
       CAST(sum(wet) AS BIGINT) AS rainy_days, count(*) AS days_observed
FROM d GROUP BY id, month
"""

OBSERVED_DAILY_SUMMARY_SQL = f"""
WITH r AS (SELECT id, dt, temp, temp_max, temp_min, humidity,
                  max(CASE WHEN {_WET} THEN 1 ELSE 0 END) AS wet
           FROM {_V} GROUP BY id, dt, temp, temp_max, temp_min, humidity)
SELECT id, {_D} AS date, count(*) AS readings, min(temp_min) AS min_temp, max(temp_max) AS max_temp,
       round(sum(round(temp * 100)) / count(temp)) / 100 AS mean_temp,
       round(sum(round(humidity * 100)) / count(humidity)) / 100 AS mean_humidity,
       max(wet) = 1 AS rainy
FROM r GROUP BY id, date
"""

HOT_DAY_COUNTS_SQL = f"""
WITH d AS (SELECT id, {_D} AS date, max(temp_max) AS mx FROM {_V} GROUP BY id, date)
SELECT id, count(*) AS days, count(CASE WHEN mx >= 30.0 THEN 1 END) AS hot_days FROM d GROUP BY id
"""

HOTTEST_DAYS_TOP_K_SQL = f"""
WITH d AS (SELECT id, {_D} AS date, max(temp_max) AS max_temp, min(name) AS name FROM {_V} GROUP BY id, date)
SELECT CAST(row_number() OVER (ORDER BY max_temp DESC, id, date) AS INTEGER) AS rank, id, name, date, max_temp
FROM d WHERE max_temp IS NOT NULL ORDER BY max_temp DESC, id, date LIMIT 10
"""

TEMP_HUMIDITY_CORRELATION_SQL = """
WITH r AS (SELECT DISTINCT id, dt, temp, CAST(humidity AS DOUBLE) AS humidity FROM current_raw
           WHERE id IS NOT NULL AND dt IS NOT NULL AND temp IS NOT NULL AND humidity IS NOT NULL)
SELECT id, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(temp) > 0 AND var_pop(humidity) > 0 THEN corr(temp, humidity) END AS r
FROM r GROUP BY id
"""

LATEST_READING_PER_CITY_SQL = f"""
WITH r AS (SELECT * FROM {_V} AND dt <= {{as_of}}),
l AS (SELECT id, max(dt) AS dt FROM r GROUP BY id)
SELECT DISTINCT r.id, r.name, make_timestamp(r.dt * 1000000) AS dt, r.temp, r.humidity, r.main
FROM r JOIN l ON r.id = l.id AND r.dt = l.dt
"""

_DAILY_MEANS_SQL = f"""
dm AS (SELECT id, {_D} AS date, avg(temp) AS daily_mean
       FROM (SELECT DISTINCT id, dt, temp FROM {_V} AND temp IS NOT NULL) GROUP BY id, date)
"""

ROLLING_WEEK_MEAN_TEMP_SQL = f"""
WITH {_DAILY_MEANS_SQL}
SELECT a.id, a.date, CAST(count(*) AS INTEGER) AS days, avg(b.daily_mean) AS rolling_mean_temp
FROM dm a JOIN dm b ON a.id = b.id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.id, a.date
"""

TEMP_ANOMALY_SQL = f"""
WITH {_DAILY_MEANS_SQL},
w AS (SELECT * FROM dm WHERE date BETWEEN DATE '{{first}}' AND DATE '{{last}}')
SELECT id, date, daily_mean, avg(daily_mean) OVER (PARTITION BY id) AS baseline,
       daily_mean - avg(daily_mean) OVER (PARTITION BY id) AS anomaly
FROM w
"""

RAIN_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT id, {_D} AS date FROM {_V} AND {_WET}),
g AS (SELECT id, date, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS grp FROM d),
runs AS (SELECT id, min(date) AS start, count(*) AS len FROM g GROUP BY id, grp),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY len DESC, start) AS rn,
                  sum(len) OVER (PARTITION BY id) AS total FROM runs)
SELECT id, start AS streak_start, CAST(len AS INTEGER) AS streak_days, CAST(total AS BIGINT) AS rainy_days
FROM ranked WHERE rn = 1
"""

HEAT_WAVE_RUNS_SQL = f"""
WITH d AS (SELECT id, {_D} AS date, max(temp_max) AS top FROM {_V} GROUP BY id, date HAVING max(temp_max) >= 30),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS grp FROM d)
SELECT id, min(date) AS start_date, CAST(count(*) AS INTEGER) AS days, max(top) AS peak_temp FROM g GROUP BY id, grp
"""

HOURLY_TEMP_PROFILE_SQL = f"""
WITH r AS (SELECT DISTINCT id, dt, timezone, temp FROM {_V} AND timezone IS NOT NULL)
SELECT id, CAST(floor(((dt + timezone) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS local_hour,
       count(*) AS readings, avg(temp) AS mean_temp
FROM r GROUP BY id, local_hour
"""

WIND_ROSE_SQL = """
WITH r AS (SELECT DISTINCT id, dt, deg, speed FROM current_raw
           WHERE id IS NOT NULL AND dt IS NOT NULL AND deg IS NOT NULL AND speed IS NOT NULL),
c AS (SELECT id, CAST(floor((((deg + 11.25) % 360) + 360) % 360 / 22.5) AS INTEGER) AS sector,
             CASE WHEN speed < 2 THEN '0-2' WHEN speed < 5 THEN '2-5' WHEN speed < 10 THEN '5-10' ELSE '10+' END AS band,
             count(*) AS readings
      FROM r GROUP BY id, sector, band)
SELECT id, sector, band, readings, readings / sum(readings) OVER (PARTITION BY id) AS share FROM c
"""

DAYLIGHT_HOURS_SQL = """
SELECT DISTINCT id, DATE '1970-01-01' + CAST(floor((sunrise + timezone) / 86400) AS INTEGER) AS local_date,
       sunrise, sunset, (sunset - sunrise) / 3600 AS daylight_hours
FROM current_raw
WHERE id IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL AND timezone IS NOT NULL
"""

CONDITION_FREQUENCY_SQL = f"""
WITH r AS (SELECT DISTINCT id, dt, main FROM {_V}),
t AS (SELECT id, count(DISTINCT dt) AS total FROM r GROUP BY id)
SELECT r.id, r.main, count(*) AS readings, count(*) / any_value(t.total) AS share
FROM r JOIN t ON r.id = t.id WHERE r.main IS NOT NULL GROUP BY r.id, r.main
"""

OBSERVATION_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT id, dt FROM {_V}),
g AS (SELECT id, dt, dt - lag(dt) OVER (PARTITION BY id ORDER BY dt) AS gap FROM r)
SELECT id, count(*) AS readings, make_timestamp(min(dt) * 1000000) AS first_dt,
       make_timestamp(max(dt) * 1000000) AS last_dt, max(gap) / 3600 AS longest_gap_hours,
       CAST((DATE '1970-01-01' + CAST(floor(max(dt) / 86400) AS INTEGER))
          - (DATE '1970-01-01' + CAST(floor(min(dt) / 86400) AS INTEGER)) + 1
          - count(DISTINCT floor(dt / 86400)) AS INTEGER) AS missing_days
FROM g GROUP BY id
"""

APPROX_CITIES_PER_DAY_SQL = f"""
SELECT {_D} AS date, CAST(count(DISTINCT id) AS DOUBLE) AS cities_estimate, count(*) AS readings
FROM {_V} GROUP BY date
"""

HOURLY_GAP_FILL_SQL = f"""
WITH p AS (SELECT id, dt, avg(temp) AS temp
           FROM (SELECT DISTINCT id, dt, temp FROM {_V} AND temp IS NOT NULL) GROUP BY id, dt),
rng AS (SELECT id, CAST(ceil(min(dt) / 3600) * 3600 AS BIGINT) AS lo, CAST(floor(max(dt) / 3600) * 3600 AS BIGINT) AS hi
        FROM p GROUP BY id),
g AS (SELECT id, unnest(generate_series(lo, hi, 3600)) AS h FROM rng WHERE lo <= hi),
a AS (SELECT g.id, g.h, p.dt AS t0, p.temp AS v0 FROM g ASOF JOIN p ON g.id = p.id AND g.h >= p.dt),
b AS (SELECT a.*, p.dt AS t1, p.temp AS v1 FROM a ASOF LEFT JOIN p ON a.id = p.id AND a.h < p.dt)
SELECT id, make_timestamp(h * 1000000) AS hour,
       CASE WHEN t0 = h THEN v0 ELSE v0 + (v1 - v0) * (h - t0) / (t1 - t0) END AS temp_est,
       t0 = h AS observed
FROM b
"""

FEELS_LIKE_GAP_SQL = f"""
WITH r AS (SELECT DISTINCT id, dt, temp, main_feels_like FROM {_V} AND temp IS NOT NULL AND main_feels_like IS NOT NULL)
SELECT id, {_D} AS date, count(*) AS readings,
       round(sum(round(main_feels_like * 100) - round(temp * 100)) / count(*)) / 100 AS mean_gap,
       max(abs(round(main_feels_like * 100) - round(temp * 100))) / 100 AS max_gap
FROM r GROUP BY id, date
"""

SUNSHINE_SHARE_SQL = f"""
WITH r AS (SELECT id, dt, max(CASE WHEN main = 'Clear' THEN 1 ELSE 0 END) AS clear
           FROM {_V} AND sunrise IS NOT NULL AND sunset IS NOT NULL AND dt >= sunrise AND dt < sunset
           GROUP BY id, dt)
SELECT id, {_D} AS date, count(*) AS daylight_readings, avg(clear) AS clear_share FROM r GROUP BY id, date
"""
