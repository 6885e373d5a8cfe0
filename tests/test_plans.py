"""Physical plans: pushed-down window bounds, pruned columns, no Python in the analytics, no global sort for extremes."""

from nimbus.plans import history as H
from nimbus.plans import observed as O
from nimbus.plans import params as P
from nimbus.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_reach_the_scan(spark, sf001):
    h = read_table(spark, sf001, "forecast_history")
    text = plan_text(H.hottest_coldest_city(h, P.WINDOW_START, P.WINDOW_END))
    assert "PushedFilters" in text and "GreaterThanOrEqual(dt," in text and "LessThan(dt," in text
    assert "ReadSchema: struct<dt:bigint,temp:double,name:string>" in text


def test_daily_range_reaches_the_scan(spark, sf001):
    h = read_table(spark, sf001, "forecast_history")
    text = plan_text(H.daily_mean_temp(h, P.FIRST_DATE, P.LAST_DATE))
    assert "GreaterThanOrEqual(dt," in text and "LessThan(dt," in text


def test_extremes_use_no_global_sort(spark, sf001):
    h = read_table(spark, sf001, "forecast_history")
    for df in (H.hottest_coldest_city(h, P.WINDOW_START, P.WINDOW_END), H.widest_spread_reading(h), H.rainiest_city(h, P.WINDOW_START, P.WINDOW_END)):
        text = plan_text(df)
        assert "rangepartitioning" not in text
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_analytics_stay_in_the_jvm(spark, sf001):
    h = read_table(spark, sf001, "forecast_history")
    raw = read_table(spark, sf001, "current_raw")
    for df in (
        H.city_weather_profile(h, P.WINDOW_START, P.WINDOW_END),
        O.observed_daily_summary(raw),
        O.observation_gaps(raw),
        O.hourly_gap_fill(raw),
    ):
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text
