"""One series per city from two sources: what was observed so far, then what is forecast.

Each source has two time axes, when a value applies and when it became known.
A timeline shows what was known at one moment, so asking again with the same
``as_of`` gives the same answer whatever has been fetched since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.time import instant
from nimbus.plans import params as P
from nimbus.session import job
from nimbus.sources.tables import read_table


def _newest(rows: DataFrame, keys: list[str], known_at: str) -> DataFrame:
    """All rows that share the latest ``known_at`` of their keys."""
    order = Window.partitionBy(*keys).orderBy(F.desc(known_at))
    return rows.withColumn("_rank", F.rank().over(order)).where("_rank = 1").drop("_rank")


def current_forecasts(history: DataFrame, as_of) -> DataFrame:
    """The rows of each city's latest forecast issued not after ``as_of``, past slots included."""
    issued = history.where(F.col("issued_at") <= instant(as_of))
    latest = issued.groupBy("city_id").agg(F.max("issued_at").alias("issued_at"))
    return issued.join(latest, ["city_id", "issued_at"], "left_semi")


def _summary(rows: DataFrame, city: str, source: str) -> DataFrame:
    wet = F.coalesce(F.col("main").isin(list(P.WET_GROUPS)), F.lit(False))
    merged = rows.groupBy(F.col(city).alias("city_id"), "dt").agg(F.collect_set("temp").alias("temps"), F.max(wet).alias("wet"))
    total = F.aggregate(F.sort_array("temps"), F.lit(0.0), lambda a, x: a + x)
    mean = F.when(F.size("temps") > 0, total / F.size("temps"))
    return merged.select("city_id", F.timestamp_seconds("dt").alias("time"), F.lit(source).alias("source"), mean.alias("temp"), "wet")


def city_timeline(raw: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Per city, the readings known at ``as_of`` and then the slots of the forecast known at ``as_of``.

    A reading fetched several times counts as last fetched by then. ``temp`` is
    the mean of the distinct temperatures given for one time, null if none is.
    """
    now = instant(as_of)
    applies = F.timestamp_seconds("dt")
    read = raw.where((applies <= now) & (F.col("fetched_at") <= now)).select("id", "dt", "fetched_at", "temp", "main")
    slots = current_forecasts(history.select("city_id", "dt", "issued_at", "temp", "main"), as_of).where(applies > now)
    return _summary(_newest(read, ["id", "dt"], "fetched_at"), "id", "observed").unionByName(_summary(slots, "city_id", "forecast"))


@job
def city_timeline_job(spark, data_dir):
    return city_timeline(read_table(spark, data_dir, "current_raw"), read_table(spark, data_dir, "forecast_history"), P.AS_OF)


CITY_TIMELINE_SQL = """
WITH r AS (SELECT id, dt, temp, main FROM current_raw
           WHERE dt <= {as_of} AND epoch_us(fetched_at) <= CAST({as_of} AS BIGINT) * 1000000
           QUALIFY rank() OVER (PARTITION BY id, dt ORDER BY fetched_at DESC) = 1),
f AS (SELECT city_id, dt, temp, main FROM forecast_history WHERE epoch_us(issued_at) <= CAST({as_of} AS BIGINT) * 1000000
      QUALIFY rank() OVER (PARTITION BY city_id ORDER BY issued_at DESC) = 1),
b AS (SELECT id AS city_id, dt, 'observed' AS source, temp, main FROM r
      UNION ALL SELECT city_id, dt, 'forecast', temp, main FROM f WHERE dt > {as_of})
SELECT city_id, make_timestamp(dt * 1000000) AS time, source, avg(DISTINCT temp) AS temp,
       bool_or(coalesce(main IN ('Rain', 'Drizzle', 'Thunderstorm'), false)) AS wet
FROM b GROUP BY city_id, dt, source
"""
