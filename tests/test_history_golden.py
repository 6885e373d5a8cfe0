"""The history questions on a small hand-built history with edges, ties and nulls."""

import datetime as dt

import pytest

from nimbus.plans import history as H

START, END = "2023-10-31T00:00:00", "2023-11-30T00:00:00"

# Forecast rows made up for the test: name, dt_txt, temp, temp_max, temp_min, humidity, main.
GOLDEN = [
    ("Alfa", "2023-10-30 21:00:00", 40.0, 45.0, 25.0, 10, "Rain"),
    ("Alfa", "2023-10-31 00:00:00", 20.0, 22.0, 18.0, 80, "Rain"),
    ("Alfa", "2023-10-31 03:00:00", 20.0, 23.0, 17.0, 85, "Rain"),
    ("Alfa", "2023-10-31 06:00:00", 20.0, 22.0, 18.0, 90, "Rain"),
    ("Alfa", "2023-10-31 09:00:00", 20.02, 23.0, 17.0, 70, "Clouds"),
    ("Beta", "2023-11-01 12:00:00", 10.0, 11.0, 9.0, 60, "Rain"),
    ("Beta", "2023-11-29 21:00:00", 12.0, 13.0, 11.0, 70, "Rain"),
    ("Beta", "2023-11-30 00:00:00", 50.0, 50.0, 50.0, 100, "Rain"),
    ("Gama", "2023-11-06 12:00:00", 11.0, 15.0, 7.0, 40, "Drizzle"),
    ("Gama", "2023-11-07 12:00:00", 11.0, 15.0, 7.0, 50, "Clear"),
    ("Zeta", "2023-11-02 00:00:00", None, None, None, None, "Clear"),
]
CITY_IDS = {"Alfa": 1, "Beta": 2, "Gama": 3, "Zeta": 4}


def _epoch(text):
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def golden(spark):
    issued = dt.datetime(2023, 10, 30, tzinfo=dt.timezone.utc)
    rows = [
        (n, CITY_IDS[n], _epoch(t), t, temp, tmax, tmin, hum, main, issued)
        for n, t, temp, tmax, tmin, hum, main in GOLDEN
    ]
    schema = (
        "name string, city_id bigint, dt bigint, dt_txt string, temp double, temp_max double, temp_min double, "
        "humidity int, main string, issued_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_mean_high_low_cities(golden):
    assert rows(H.mean_high_low_cities(golden, START, END)) == [("Alfa", 22.5, "Gama", 7.0)]


def test_city_temp_range_ignores_repeats(golden):
    doubled = golden.unionByName(golden)
    got = sorted(rows(H.city_temp_range(doubled, START, END)))
    assert got == [("Alfa", 23.0, 17.0), ("Beta", 13.0, 9.0), ("Gama", 15.0, 7.0), ("Zeta", None, None)]


def test_widest_spread_reading_has_no_window(golden):
    assert rows(H.widest_spread_reading(golden)) == [("Alfa", 45.0, 25.0, "2023-10-30 21:00:00", 20.0)]


def test_hottest_coldest_rounds_half_up_then_breaks_ties_by_name(golden):
    assert rows(H.hottest_coldest_city(golden, START, END)) == [("Alfa", 20.01, "Beta", 11.0)]


def test_daily_mean_temp_includes_both_ends(golden):
    got = rows(H.daily_mean_temp(golden, "2023-10-31", "2023-11-30"))
    assert got == [
        ("Alfa", dt.date(2023, 10, 31), 20.01),
        ("Beta", dt.date(2023, 11, 1), 10.0),
        ("Beta", dt.date(2023, 11, 29), 12.0),
        ("Beta", dt.date(2023, 11, 30), 50.0),
        ("Gama", dt.date(2023, 11, 6), 11.0),
        ("Gama", dt.date(2023, 11, 7), 11.0),
        ("Zeta", dt.date(2023, 11, 2), None),
    ]


def test_temp_variation_extremes(golden):
    assert rows(H.temp_variation_extremes(golden, START, END)) == [("high", "Gama", 8.0), ("low", "Beta", 2.0)]


def test_upcoming_forecast(golden):
    got = rows(H.upcoming_forecast(golden, "2023-10-31T03:00:00", 7))
    assert [(n, d.strftime("%m-%d %H")) for n, _, _, d in got] == [
        ("Alfa", "10-31 03"),
        ("Alfa", "10-31 06"),
        ("Alfa", "10-31 09"),
        ("Beta", "11-01 12"),
        ("Gama", "11-06 12"),
        ("Zeta", "11-02 00"),
    ]


def test_upcoming_forecast_uses_latest_issue_only(spark, golden):
    from pyspark.sql import functions as F

    later = golden.where(F.col("name") == "Alfa").withColumn(
        "issued_at", F.col("issued_at") + F.expr("INTERVAL 1 HOUR")
    ).withColumn("temp", F.lit(99.0))
    got = rows(H.upcoming_forecast(golden.unionByName(later), "2023-10-31T03:00:00", 7))
    assert {t for n, t, _, _ in got if n == "Alfa"} == {99.0}


def test_rain_counts_and_rainiest_city(golden):
    assert sorted(rows(H.rain_slot_counts(golden, START, END))) == [("Alfa", 3), ("Beta", 2)]
    assert rows(H.rainiest_city(golden, START, END)) == [("Beta", 2)]


def test_daily_mean_humidity(golden):
    got = rows(H.daily_mean_humidity(golden, "2023-10-31", "2023-11-06"))
    assert got == [
        ("Alfa", dt.date(2023, 10, 31), 81.25),
        ("Beta", dt.date(2023, 11, 1), 60.0),
        ("Gama", dt.date(2023, 11, 6), 40.0),
        ("Zeta", dt.date(2023, 11, 2), None),
    ]


def test_humidity_extremes(golden):
    assert rows(H.humidity_extremes(golden, START, END)) == [("Alfa", 81.25, "Gama", 45.0)]


def test_empty_window_gives_no_rows(golden):
    assert rows(H.hottest_coldest_city(golden, "2030-01-01", "2030-02-01")) == []
    assert rows(H.temp_variation_extremes(golden, "2030-01-01", "2030-02-01")) == []
    assert rows(H.rainiest_city(golden, "2030-01-01", "2030-02-01")) == []


def test_one_city_fills_both_sides(golden):
    from pyspark.sql import functions as F

    only = golden.where(F.col("name") == "Beta")
    assert rows(H.hottest_coldest_city(only, START, END)) == [("Beta", 11.0, "Beta", 11.0)]
    assert rows(H.temp_variation_extremes(only, START, END)) == [("high", "Beta", 2.0), ("low", "Beta", 2.0)]


def test_rank_cities_dense(golden):
    got = sorted(rows(H.rank_cities_by_mean_temp(golden, START, END)), key=lambda r: (r[2], r[0]))
    assert got == [("Alfa", 20.01, 1, 4), ("Beta", 11.0, 2, 2), ("Gama", 11.0, 2, 2)]


def test_city_key_keeps_namesakes_apart(golden):
    from pyspark.sql import functions as F

    # Gama's rows made up for the test under a second city id, as a namesake.
    twin = golden.where(F.col("name") == "Gama").withColumn("city_id", F.lit(30).cast("bigint")).withColumn(
        "temp_max", F.col("temp_max") + 10
    )
    both = golden.unionByName(twin)
    by_name = dict((r[0], r[1]) for r in rows(H.city_temp_range(both, START, END)))
    by_id = dict((r[0], r[1]) for r in rows(H.city_temp_range(both, START, END, city="city_id")))
    assert by_name["Gama"] == 25.0
    assert by_id[3] == 15.0 and by_id[30] == 25.0
