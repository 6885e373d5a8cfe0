"""The refined layer: answers of the history questions for one window, stored as named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.jobs.layout import Layout
from nimbus.plans import history as H
from nimbus.plans import params as P
from nimbus.session import job
from nimbus.sources.storage import point_table, try_read
from nimbus.sources.tables import read_table, run_dir

#: Folders that publications take in turn.
PLACES = ("even", "odd")


def refined_results(h: DataFrame, start, end, first, last) -> dict:
    """The history questions for one window, by table name."""
    return {
        "mean_high_low_cities": H.mean_high_low_cities(h, start, end),
        "city_temp_range": H.city_temp_range(h, start, end),
        "widest_spread_reading": H.widest_spread_reading(h),
        "hottest_coldest_city": H.hottest_coldest_city(h, start, end),
        "daily_mean_temp": H.daily_mean_temp(h, first, last),
        "temp_variation_extremes": H.temp_variation_extremes(h, start, end),
        "rain_slot_counts": H.rain_slot_counts(h, start, end),
        "rainiest_city": H.rainiest_city(h, start, end),
        "daily_mean_humidity": H.daily_mean_humidity(h, first, last),
        "humidity_extremes": H.humidity_extremes(h, start, end),
    }


def _newest(spark: SparkSession, base_uri: str):
    """The latest complete publication in the folder: its number, its place and its tables' row counts."""
    log = try_read(spark, f"{base_uri.rstrip('/')}/publications")
    return None if log is None else log.orderBy(F.desc("number")).first()


def publish_refined(spark: SparkSession, h: DataFrame, base_uri: str, start, end, first, last) -> DataFrame:
    """Store every answer as a table named after its question; return (table_name, row_count).

    A publication is written whole to the place that the current one doesn't
    use, and one appended row then makes it the current one for every process.
    A failed refresh leaves the earlier tables as they are. The folder never
    holds more than two publications: the next one replaces the superseded one.
    """
    newest = _newest(spark, base_uri)
    number = newest.number + 1 if newest else 0
    place = f"{base_uri.rstrip('/')}/{PLACES[number % 2]}"
    counts = []
    for name, result in refined_results(h, start, end, first, last).items():
        result.write.mode("overwrite").parquet(f"{place}/{name}")
        counts.append((name, spark.read.schema(result.schema).parquet(f"{place}/{name}").count()))
    log = spark.createDataFrame([(number, counts)], "number bigint, tables array<struct<table_name: string, row_count: bigint>>")
    log.coalesce(1).write.mode("append").parquet(f"{base_uri.rstrip('/')}/publications")
    for name, _ in counts:
        point_table(spark, name, f"{place}/{name}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refined_tables(spark: SparkSession, base_uri: str) -> dict[str, DataFrame]:
    """The tables of the current publication by name, whichever process published them."""
    newest = _newest(spark, base_uri)
    if newest is None:
        raise FileNotFoundError(f"nothing published in {base_uri}")
    place = f"{base_uri.rstrip('/')}/{PLACES[newest.number % 2]}"
    return {table.table_name: spark.read.parquet(f"{place}/{table.table_name}") for table in newest.tables}


def refined_report(spark: SparkSession, base_uri: str) -> DataFrame:
    """One row per city: temperature range, days with data, warmest day and rainy slots, from the published tables alone."""
    tables = refined_tables(spark, base_uri)
    warmth = F.when(F.col("daily_avg_temp").isNotNull(), F.struct("daily_avg_temp", (-F.unix_date("date")).alias("day")))
    days = tables["daily_mean_temp"].groupBy("name").agg(F.count("*").alias("days"), F.max(warmth).alias("warmest"))
    joined = tables["city_temp_range"]
    for table in (days, tables["rain_slot_counts"].select("name", "rain_slots")):
        named = table.withColumnRenamed("name", "other_name")
        joined = joined.join(named, F.col("name").eqNullSafe(F.col("other_name")), "left").drop("other_name")
    return joined.select(
        "name",
        "temp_max",
        "temp_min",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.date_from_unix_date((-F.col("warmest.day")).cast("int")).alias("warmest_date"),
        F.coalesce("rain_slots", F.lit(0)).cast("bigint").alias("rain_slots"),
    )


def _published(spark: SparkSession, data_dir: str, job_name: str) -> tuple[DataFrame, str]:
    base = Layout(run_dir(spark, job_name)).refined
    h = read_table(spark, data_dir, "forecast_history")
    return publish_refined(spark, h, base, P.WINDOW_START, P.WINDOW_END, P.FIRST_DATE, P.LAST_DATE), base


@job
def publish_refined_job(spark, data_dir):
    return _published(spark, data_dir, "refined")[0]


@job
def refined_report_job(spark, data_dir):
    """Publish the window's tables, then draw the report as a later process does: from the folder alone."""
    return refined_report(spark, _published(spark, data_dir, "refined-report")[1])


REFINED_REPORT_SQL = f"""
WITH ranges AS ({H.CITY_TEMP_RANGE_SQL}), daily AS ({H.DAILY_MEAN_TEMP_SQL}), rain AS ({H.RAIN_SLOT_COUNTS_SQL}),
days AS (SELECT name, count(*) AS days FROM daily GROUP BY name),
warmest AS (SELECT name, "date" FROM daily WHERE daily_avg_temp IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY name ORDER BY daily_avg_temp DESC, "date") = 1)
SELECT r.name, r.temp_max, r.temp_min, coalesce(d.days, 0) AS days, w."date" AS warmest_date, coalesce(s.rain_slots, 0) AS rain_slots
FROM ranges r LEFT JOIN days d ON d.name IS NOT DISTINCT FROM r.name LEFT JOIN warmest w ON w.name IS NOT DISTINCT FROM r.name
LEFT JOIN rain s ON s.name IS NOT DISTINCT FROM r.name
"""
