"""Learned models on held-out data, and approximate answers against exact brute force."""

import datetime
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from nimbus.plans import models as M
from nimbus.plans import observed as O
from nimbus.sources.tables import read_table


def test_forecast_correction_never_worse_than_raw(spark, sf001):
    out = M.temp_forecast_correction_job(spark, sf001)
    agg = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("corrected_temp").alias("filled"),
        F.avg(F.abs(F.col("forecast_temp") - F.col("observed_temp"))).alias("raw"),
        F.avg(F.abs(F.col("corrected_temp") - F.col("observed_temp"))).alias("fixed"),
    ).first()
    assert agg.n > 0 and agg.filled == agg.n
    assert agg.fixed <= agg.raw


def test_climate_clusters_are_a_kmeans_fixed_point(spark, sf001):
    out = M.climate_clusters_job(spark, sf001).toPandas()
    feats = out[M.CLIMATE_FEATURES]
    z = (feats - feats.mean()) / feats.std(ddof=1)
    centers = z.groupby(out["cluster"]).mean()
    for i, row in z.iterrows():
        dists = ((centers - row) ** 2).sum(axis=1)
        assert dists.idxmin() == out["cluster"].iloc[i] or math.isclose(dists.min(), dists[out["cluster"].iloc[i]])
    assert out["cluster"].nunique() <= 4


def test_rain_nowcast_held_out_accuracy(spark, sf001):
    out = M.rain_nowcast_model_job(spark, sf001)
    agg = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("next_rainy").alias("rate"),
        F.avg((F.col("next_rainy") == F.col("predicted_rainy")).cast("double")).alias("acc"),
        F.min("rain_probability").alias("lo"),
        F.max("rain_probability").alias("hi"),
    ).first()
    assert agg.n > 0 and 0.0 <= agg.lo <= agg.hi <= 1.0
    assert agg.acc >= max(agg.rate, 1 - agg.rate) - 0.05


def test_rain_nowcast_learns_from_humidity(spark):
    # Made-up readings in which humid air means rain at the next reading.
    rows, hour = [], 3600
    for city in range(4):
        humid = [(city * 7 + i * i) % 5 < 2 for i in range(200)]
        for i in range(200):
            main = "Rain" if i and humid[i - 1] else "Clear"
            rows.append((city, 1_700_000_000 + i * hour, 90 if humid[i] else 40, 1010 + i % 3, i % 7, float(i % 4), main))
    raw = spark.createDataFrame(rows, "id long, dt long, humidity int, pressure int, clouds int, speed double, main string")
    split = datetime.datetime.fromtimestamp(1_700_000_000 + 120 * hour, datetime.timezone.utc)
    out = M.rain_nowcast_model(raw, split).toPandas()
    rate = out.next_rainy.mean()
    assert (out.next_rainy == out.predicted_rainy).mean() > max(rate, 1 - rate) + 0.2


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = O.approx_temp_quantiles_job(spark, sf001).toPandas().set_index("id")
    raw = read_table(spark, sf001, "current_raw").toPandas()
    readings = raw.dropna(subset=["id", "dt", "temp"])[["id", "dt", "temp"]].drop_duplicates()
    for cid, g in readings.groupby("id"):
        temps = sorted(g.temp)
        n = len(temps)
        assert got.loc[cid, "readings"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got.loc[cid, col]
            positions = [i + 1 for i, t in enumerate(temps) if t == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_cities_per_day_within_five_percent(spark, sf001):
    got = O.approx_cities_per_day_job(spark, sf001).toPandas().set_index("date")
    raw = read_table(spark, sf001, "current_raw").toPandas().dropna(subset=["id", "dt"])
    raw["date"] = pd.to_datetime(raw["dt"], unit="s").dt.date
    exact = raw.groupby("date").agg(cities=("id", "nunique"), readings=("id", "size"))
    assert len(exact) == len(got)
    for d, row in exact.iterrows():
        assert abs(got.loc[d, "cities_estimate"] - row.cities) <= 0.05 * row.cities
        assert got.loc[d, "readings"] == row.readings


def test_payload_profile_matches_python(spark, sf001):
    import json

    from nimbus.plans import responses as R

    got = {r.path: (list(r.kinds), r.docs) for r in R.payload_field_profile_job(spark, sf001).collect()}
    bodies = read_table(spark, sf001, "current_responses").where("status = 200").select("body").toPandas().body
    want = {}

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "integer"
        if isinstance(v, float):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    def walk(v, prefix, seen):
        if isinstance(v, dict):
            for k, c in v.items():
                p = f"{prefix}.{k}" if prefix else k
                seen.setdefault(p, set()).add(kind(c))
                walk(c, p, seen)
        elif isinstance(v, list):
            for c in v:
                seen.setdefault(prefix + "[]", set()).add(kind(c))
                walk(c, prefix + "[]", seen)

    for text in bodies:
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        seen = {}
        walk(doc, "", seen)
        for p, ks in seen.items():
            kinds, docs = want.get(p, (set(), 0))
            want[p] = (kinds | ks, docs + 1)
    assert got == {p: (sorted(k), n) for p, (k, n) in want.items()}


@pytest.mark.parametrize("text", ["  São   Paulo ", "SAO PAULO", "são paulo", "Sao\tPaulo"])
def test_location_key_ignores_case_accents_and_spacing(spark, text):
    from nimbus.functions.text import location_key

    # List entries made up for the test.
    df = spark.createDataFrame([(text, " sp", "BR")], "city string, state string, country string")
    assert df.select(location_key("city", "state", "country")).first()[0] == "sao paulo|sp|br"


def test_request_plan_leaves_out_empty_parts(spark):
    import datetime as dt

    from nimbus.plans.locations import request_plan

    # List entries made up for the test.
    rows = [(1, "  Rio  Claro ", None, "BR"), (2, "Lima", " ", "PE")]
    df = spark.createDataFrame(rows, "location_id bigint, city string, state string, country string")
    got = {r.location_id: (r.query, r.landing_key, r.units, r.lang) for r in request_plan(df, dt.date(2025, 1, 2)).collect()}
    assert got == {
        1: ("Rio  Claro,BR", "rio_claro_20250102", "metric", "pt_br"),
        2: ("Lima,PE", "lima_20250102", "metric", "pt_br"),
    }


def test_payload_drift_matches_python(spark, sf001):
    import datetime as dt
    import json

    from nimbus.plans import responses as R

    got = {r.path: (r.first_seen, r.last_seen, r.days) for r in R.payload_drift_by_day_job(spark, sf001).collect()}
    pdf = read_table(spark, sf001, "current_responses").where("status = 200").select("body", "fetched_at").toPandas()

    def paths(v, prefix, out):
        if isinstance(v, dict):
            for k, c in v.items():
                p = f"{prefix}.{k}" if prefix else k
                out.add(p)
                paths(c, p, out)
        elif isinstance(v, list):
            for c in v:
                out.add(prefix + "[]")
                paths(c, prefix + "[]", out)

    days = {}
    for body, fetched in zip(pdf.body, pdf.fetched_at):
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        seen = set()
        paths(doc, "", seen)
        day = dt.datetime.fromtimestamp(fetched.timestamp(), dt.timezone.utc).date()
        for p in seen:
            days.setdefault(p, set()).add(day)
    want = {p: (min(ds), max(ds), len(ds)) for p, ds in days.items()}
    assert got == want
