"""Results do not depend on the order of input rows or on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F
from nimbus.plans import forecasts, history, observed, skill
from nimbus.plans import params as P
from nimbus.sources.tables import read_table

QUESTIONS = {
    "hottest_coldest_city": lambda h, raw: history.hottest_coldest_city(h, P.WINDOW_START, P.WINDOW_END),
    "widest_spread_reading": lambda h, raw: history.widest_spread_reading(h),
    "temp_variation_extremes": lambda h, raw: history.temp_variation_extremes(h, P.WINDOW_START, P.WINDOW_END),
    "daily_mean_temp": lambda h, raw: history.daily_mean_temp(h, P.FIRST_DATE, P.LAST_DATE),
    "city_weather_profile": lambda h, raw: history.city_weather_profile(h, P.WINDOW_START, P.WINDOW_END),
    "latest_forecast_per_slot": lambda h, raw: forecasts.latest_forecast_per_slot(h),
    "pressure_drop_alerts": lambda h, raw: forecasts.pressure_drop_alerts(h),
    "observation_gaps": lambda h, raw: observed.observation_gaps(raw),
    "hourly_gap_fill": lambda h, raw: observed.hourly_gap_fill(raw),
    "rain_streaks": lambda h, raw: observed.rain_streaks(raw),
    "hottest_days_top_k": lambda h, raw: observed.hottest_days_top_k(raw, 10),
    "forecast_skill_by_lead": lambda h, raw: skill.forecast_skill_by_lead(h, raw),
}


def shuffled(df, parts, seed):
    return df.orderBy(F.rand(seed)).repartition(parts)


def _stable(v):
    # Sums of doubles may differ in the last bits with summation order.
    return round(v, 9) if isinstance(v, float) else v


def rows(df):
    return sorted((tuple(_stable(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", sorted(QUESTIONS))
def test_order_and_partitioning_do_not_matter(spark, sf0001, name):
    h = read_table(spark, sf0001, "forecast_history")
    raw = read_table(spark, sf0001, "current_raw")
    base = rows(QUESTIONS[name](h.coalesce(1), raw.coalesce(1)))
    other = rows(QUESTIONS[name](shuffled(h, 13, 1), shuffled(raw, 7, 2)))
    assert base == other
