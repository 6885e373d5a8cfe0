"""Stored tables offered as SQL views, and analysts' own statements answered over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.session import job
from nimbus.sources.storage import sql_view
from nimbus.sources.tables import read_table

VIEWS = ("locations", "current_raw", "forecast_history")

#: What each list entry has collected so far: distinct readings and issued forecasts.
COLLECTED_SQL = """
WITH r AS (SELECT id, count(DISTINCT dt) AS n FROM current_raw GROUP BY id),
f AS (SELECT city_id, count(DISTINCT issued_at) AS n FROM forecast_history GROUP BY city_id)
SELECT l.location_id, l.city, coalesce(r.n, 0) AS readings, coalesce(f.n, 0) AS forecasts
FROM locations l LEFT JOIN r ON r.id = l.location_id LEFT JOIN f ON f.city_id = l.location_id
"""


def answer(spark: SparkSession, data_dir: str, statement: str = COLLECTED_SQL) -> DataFrame:
    """The rows of ``statement``; the views stay available to later statements of the session."""
    for name in VIEWS:
        sql_view(read_table(spark, data_dir, name), name)
    return spark.sql(statement)


@job
def collected_job(spark, data_dir):
    return answer(spark, data_dir)
