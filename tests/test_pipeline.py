"""Landing, promotion, reprocessing, history loading and publishing: reruns, replays and restarts."""

import time

import pytest
from pyspark.sql import functions as F
from nimbus.jobs.refined import publish_refined
from nimbus.sources.tables import read_table


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def responses(spark, sf0001):
    return read_table(spark, sf0001, "current_responses")


def _halves(responses):
    days = sorted(r[0] for r in responses.select("ingest_date").distinct().collect())
    mid = days[len(days) // 2]
    return responses.where(F.col("ingest_date") < mid), responses.where(F.col("ingest_date") >= mid)


def test_publish_refined_row_counts(spark, sf0001, scratch_dir):
    h = read_table(spark, sf0001, "forecast_history")
    out = {r.table_name: r.row_count for r in publish_refined(spark, h, scratch_dir, "2025-10-01", "2025-12-01", "2025-11-01", "2025-11-30").collect()}
    assert len(out) == 10
    assert out["daily_mean_temp"] == spark.table("daily_mean_temp").count()
    assert out["mean_high_low_cities"] == 1
