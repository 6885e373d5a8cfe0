"""Jobs that stop midway, or find nothing to accept, and what the next run makes of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from nimbus.jobs.refined import publish_refined, refined_report, refined_tables
from nimbus.plans.history import upcoming_forecast
from nimbus.sources.tables import read_table

WINDOW = ("2025-10-01", "2025-12-01", "2025-11-01", "2025-11-30")


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_publication_is_found_by_folder_and_replaced_whole(spark, sf0001, scratch_dir):
    h = read_table(spark, sf0001, "forecast_history")
    publish_refined(spark, h, scratch_dir, *WINDOW)
    first = rows_of(refined_report(spark.newSession(), scratch_dir))
    broken = h.withColumn("humidity", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        publish_refined(spark, broken, scratch_dir, "2025-10-10", *WINDOW[1:])
    assert rows_of(refined_report(spark, scratch_dir)) == first
    publish_refined(spark, h.where("false"), scratch_dir, *WINDOW)
    assert refined_report(spark, scratch_dir).count() == 0
    publish_refined(spark, h, scratch_dir, *WINDOW)
    assert rows_of(refined_report(spark, scratch_dir)) == first
    assert len(refined_tables(spark, scratch_dir)) == 10


def test_upcoming_forecast_keeps_fractions_of_a_second(spark):
    noon = dt.datetime(2025, 11, 1, 12, tzinfo=dt.timezone.utc)
    slots = [(1, "Alfa", 20.0 + i, "Clear", int(noon.timestamp()) + i, noon + dt.timedelta(milliseconds=300)) for i in (0, 1)]
    h = spark.createDataFrame(slots, "city_id long, name string, temp double, main string, dt long, issued_at timestamp")
    as_of = noon + dt.timedelta(milliseconds=500)
    for moment in (as_of, as_of.isoformat()):
        assert [r.temp for r in upcoming_forecast(h, moment).collect()] == [21.0]
    assert upcoming_forecast(h, noon).count() == 0
