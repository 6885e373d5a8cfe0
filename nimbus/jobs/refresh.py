"""The whole service on one lasting set of tables: land, promote, load forecasts and publish.

    python -m nimbus.jobs.refresh <data_dir> <folder> --start 2025-10-01 --end 2025-12-01

``data_dir`` holds the fetched responses of both feeds. Each run continues from
the tables in ``folder``: responses landed before are not landed again, and a
run that stopped midway is completed by the next one.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.jobs.forecast import load_forecast_history
from nimbus.jobs.current import promote_incremental
from nimbus.jobs.layout import Layout
from nimbus.jobs.refined import publish_refined
from nimbus.plans import params as P
from nimbus.session import build, job
from nimbus.sources.landing import read_landing, write_landing
from nimbus.sources.tables import read_table, run_dir


def land_new(responses: DataFrame, uri: str) -> None:
    """Land the responses whose id isn't in the landing folder of their day yet."""
    days = [r[0] for r in responses.select("ingest_date").distinct().collect()]
    try:
        landed = read_landing(responses.sparkSession, uri)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    else:
        known = landed.where(F.col("ingest_date").isin(days)).select("response_id").distinct()
        responses = responses.join(known, "response_id", "left_anti")
        if responses.isEmpty():
            return
    write_landing(responses, uri)


def refresh(spark: SparkSession, layout: Layout, current: DataFrame, forecasts: DataFrame, start, end, first, last) -> DataFrame:
    """Bring every table under ``layout`` up to date; return (table_name, row_count)."""
    land_new(current, layout.landing)
    land_new(forecasts, layout.forecast_landing)
    trusted = promote_incremental(spark, layout)
    history = load_forecast_history(spark, layout)
    counts = [("trusted_current", trusted.count()), ("forecast_history", history.count())]
    refined = publish_refined(spark, history, layout.refined, start, end, first, last)
    return spark.createDataFrame(counts, refined.schema).unionByName(refined)


@job
def refresh_job(spark, data_dir, folder: str | None = None, start=P.WINDOW_START, end=P.WINDOW_END, first=P.FIRST_DATE, last=P.LAST_DATE):
    """Refresh the tables in ``folder``; without one, a fresh folder is filled."""
    layout = Layout(folder or run_dir(spark, "refresh"))
    current = read_table(spark, data_dir, "current_responses")
    forecasts = read_table(spark, data_dir, "forecast_responses")
    return refresh(spark, layout, current, forecasts, start, end, first, last)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="nimbus.jobs.refresh", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding the fetched responses of both feeds")
    parser.add_argument("folder", help="lasting folder of the tables")
    parser.add_argument("--start", type=_dt.date.fromisoformat, default=P.WINDOW_START.date(), help="first date of the window")
    parser.add_argument("--end", type=_dt.date.fromisoformat, default=P.WINDOW_END.date(), help="date after the window")
    parser.add_argument("--master", default=None, help="Spark master; spark-submit sets it on a cluster")
    args = parser.parse_args(argv)
    start, end = (_dt.datetime.combine(d, _dt.time(), _dt.timezone.utc) for d in (args.start, args.end))
    last = args.end - _dt.timedelta(days=1)
    refresh_job(build(args.master), args.data_dir, args.folder, start, end, args.start, last).show(truncate=False)


if __name__ == "__main__":
    main()
