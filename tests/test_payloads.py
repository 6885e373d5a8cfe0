"""Parsing, routing and flattening of edge-case payloads.

Every body here is made up for the test.
"""

import datetime as dt
import json

import pytest
from nimbus.operators.parse import route_responses

FETCHED = dt.datetime(2023, 10, 31, 12, 0, tzinfo=dt.timezone.utc)
DAY = dt.date(2023, 10, 31)

TWO_CONDITIONS = {
    "name": "Alfa", "id": 1, "cod": 200, "dt": 1698753600, "timezone": -10800, "visibility": 9000, "base": "stations",
    "coord": {"lon": -50.5, "lat": -24.5},
    "main": {"temp": 20, "temp_max": 22.5, "temp_min": 18.25, "feels_like": 19.5, "humidity": 80, "pressure": 1012},
    "clouds": {"all": 75}, "wind": {"deg": 90, "speed": 3.5},
    "sys": {"id": 7, "country": "BR", "sunrise": 1698741000, "sunset": 1698787800},
    "weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"},
                {"id": 701, "main": "Mist", "description": "mist", "icon": "50d"}],
}


def body(**changes):
    doc = json.loads(json.dumps(TWO_CONDITIONS))
    for key, value in changes.items():
        if value is None:
            doc.pop(key, None)
        else:
            doc[key] = value
    return json.dumps(doc)


def no_station():
    doc = json.loads(body())
    doc["sys"].pop("id")
    return json.dumps(doc)


def fractional_humidity():
    doc = json.loads(body())
    doc["main"]["humidity"] = 80.5
    return json.dumps(doc)


CASES = [
    # response_id, status, body
    (1, 200, body()),
    (2, 200, body(weather=[])),
    (3, 200, body(weather=None)),
    (4, 200, no_station()),
    (5, 200, body()[:60]),
    (6, 200, fractional_humidity()),
    (7, 404, '{"cod":"404","message":"city not found"}'),
    (8, 429, '{"cod":429, "message": "slow down"}'),
    (9, None, None),
    (10, 500, "<html>oops</html>"),
    (11, 200, "[1, 2]"),
    (1, 200, body()),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(rid, 99, "Alfa", "PR", "BR", status, text, FETCHED, DAY) for rid, status, text in CASES]
    schema = (
        "response_id bigint, location_id bigint, city string, state string, country string, status int, body string, "
        "fetched_at timestamp, ingest_date date"
    )
    return spark.createDataFrame(rows, schema)


def test_route_reasons(responses):
    got = {(r.response_id, r.outcome, r.reason) for r in route_responses(responses).collect()}
    assert got == {
        (1, "accepted", None), (2, "accepted", None), (3, "accepted", None), (4, "accepted", None),
        (5, "rejected", "malformed"), (6, "rejected", "malformed"), (7, "rejected", "http_404"),
        (8, "rejected", "http_429"), (9, "rejected", "no_response"), (10, "rejected", "http_500"),
        (11, "rejected", "malformed"),
    }
    assert route_responses(responses).count() == len(CASES)


def with_condition(**changes):
    return body(weather=[{**TWO_CONDITIONS["weather"][0], **changes}])


@pytest.mark.parametrize("status, text, outcome", [
    (200, body() + ",0", "rejected"),
    (200, body() + ',"0"', "rejected"),
    (200, body() + ",0],[", "rejected"),
    (200, body() + ",{}", "rejected"),
    (200, body() + body(), "rejected"),
    (200, body() + '],"parts":[' + body(), "rejected"),
    (200, "null", "rejected"),
    (200, "", "rejected"),
    (200, body().replace('"', "'"), "rejected"),
    (200, body(name=5), "rejected"),
    (200, with_condition(icon=10), "rejected"),
    (200, with_condition(id=500.5), "rejected"),
    (200, "\n " + body() + " \n", "accepted"),
    (200, body(note={"main": 5, "icon": [1]}), "accepted"),
    (200, with_condition(source={"main": 5, "name": 7}), "accepted"),
    (200, with_condition(icon=None), "accepted"),
])
def test_one_complete_object_with_text_in_text_fields(spark, responses, status, text, outcome):
    row = spark.createDataFrame([(1, 99, "Alfa", "PR", "BR", status, text, FETCHED, DAY)], responses.schema)
    assert route_responses(row).first().outcome == outcome


FORECAST = {
    "cod": "200",
    "city": {"id": 1, "name": "Alfa", "country": "BR", "timezone": -10800, "coord": {"lat": -24.5, "lon": -50.5}},
    "list": [
        {"dt": 1698710400, "dt_txt": "2023-10-31 00:00:00", "pop": 0,
         "main": {"temp": 20, "temp_max": 22, "temp_min": 18, "humidity": 80},
         "weather": [{"id": 800, "main": "Clear"}]},
        {"dt": 1698721200, "dt_txt": "2023-10-31 03:00:00", "pop": 0.6, "rain": {"3h": 1.25},
         "main": {"temp": 19.5, "temp_max": 21, "temp_min": 17.5, "humidity": 90},
         "weather": [{"id": 500, "main": "Rain"}, {"id": 701, "main": "Mist"}]},
        {"dt": 1698732000, "dt_txt": "2023-10-31 06:00:00", "main": {"temp": 19}, "weather": []},
    ],
}
