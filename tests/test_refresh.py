"""The refresh command and SQL views over stored tables."""

from pyspark.sql import functions as F

from nimbus.jobs import views
from nimbus.jobs.layout import Layout
from nimbus.jobs.refresh import refresh
from nimbus.sources.tables import read_table

WINDOW = ("2025-10-01", "2025-12-01", "2025-11-01", "2025-11-30")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_refresh_continues_and_repeats_nothing(spark, sf0001, scratch_dir):
    current, forecasts = (read_table(spark, sf0001, f"{feed}_responses") for feed in ("current", "forecast"))
    layout = Layout(scratch_dir)
    early = F.col("ingest_date") < "2025-11-01"
    refresh(spark, layout, current.where(early), forecasts.where(early), *WINDOW)
    full = counts(refresh(spark, layout, current, forecasts, *WINDOW))
    raw_rows = spark.read.parquet(layout.raw).count()
    assert len(full) == 12 and full["trusted_current"] > 0 and full["forecast_history"] > 0
    assert counts(refresh(spark, layout, current, forecasts, *WINDOW)) == full
    assert spark.read.parquet(layout.raw).count() == raw_rows


def test_views_answer_own_statements(spark, sf0001):
    got = views.answer(spark, sf0001, "SELECT count(*) AS n FROM current_raw").first().n
    assert got == read_table(spark, sf0001, "current_raw").count()
    assert spark.sql("SELECT count(*) AS n FROM locations").first().n > 0
