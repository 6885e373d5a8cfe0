"""Nearest places against brute force, city timelines and response traces on small rows made up for the tests."""

import datetime as dt
import json

import numpy as np
import pytest
from nimbus.plans.timeline import city_timeline


def brute_force(places, k):
    ids = np.array([p[0] for p in places])
    lat, lon = np.radians(np.array([p[1:] for p in places], float)).T
    found = {}
    for i, place in enumerate(ids):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        km = np.round(2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1))), 6)
        found[int(place)] = [int(ids[j]) for j in np.lexsort((ids, km)) if j != i][:k]
    return found


def _uneven_places():
    rng = np.random.default_rng(3)
    spots = [(90.0, 0.0), (89.99, 170.0), (-89.9, -10.0), (-90.0, 45.0)]  # around the poles
    spots += [(float(a), float(b)) for a, b in zip(rng.uniform(-20, 20, 30), rng.choice([179.95, -179.95, 179.5], 30))]
    spots += [(10 + float(a), 20 + float(b)) for a, b in rng.normal(0, 0.01, (120, 2))]  # one dense town
    spots += [(0.0, 1.0), (0.0, -1.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0)]  # equally far from the last one
    spots += [(-33.5, -70.5)] * 9 + [(-33.6, -70.5)] * 9  # many ids at one place
    spots += [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60))]
    return [(int(i), *s) for i, s in zip(rng.permutation(len(spots)), spots)]


def _rows_made(plan):
    """Rows that each step of an executed plan gave."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_made(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_made(plan.plan())
    rows = plan.metrics().get("numOutputRows")
    below = [_rows_made(plan.children().apply(i)) for i in range(plan.children().size())]
    return [rows.get().value() if rows.isDefined() else 0, *(n for made in below for n in made)]


def _at(hour, minute=0):
    return dt.datetime(2025, 12, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_timeline_shows_what_was_known_then(spark):
    slot = lambda hour: int(_at(hour).timestamp())
    raw = spark.createDataFrame(
        [(1, slot(6), _at(7), 10.0, "Clear"), (1, slot(6), _at(9), 12.0, "Rain"), (1, slot(6), _at(9), 13.0, None), (1, slot(8), _at(9), None, "rain")],
        "id long, dt long, fetched_at timestamp, temp double, main string",
    )
    history = spark.createDataFrame(
        [(1, slot(9), _at(5), 20.0, "Clear"), (1, slot(12), _at(5), 21.0, "Rain"), (1, slot(12), _at(9), 22.0, "Clear"), (2, slot(12), _at(5), None, None)],
        "city_id long, dt long, issued_at timestamp, temp double, main string",
    )

    def known(as_of):
        return sorted((r["city_id"], r["time"].hour, r["source"], r["temp"], r["wet"]) for r in city_timeline(raw, history, as_of).collect())

    second = (2, 12, "forecast", None, False)
    before = [(1, 6, "observed", 10.0, False), (1, 9, "forecast", 20.0, False), (1, 12, "forecast", 21.0, True), second]
    assert known(_at(8)) == known(_at(8, 59)) == before
    after = [(1, 6, "observed", 12.5, True), (1, 8, "observed", None, False), (1, 12, "forecast", 22.0, False), second]
    assert known(_at(9)) == after


def _body(city, at, conditions):
    return json.dumps({"id": city, "dt": at, "weather": conditions and [{"id": c, "main": "Rain"} for c in conditions]})
