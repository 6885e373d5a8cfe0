"""The distributed fetch: retries, failures kept as rows, and no access key in any column.

The transport and the list entries here are made up for the test.
"""

import sys

from pyspark import cloudpickle

from nimbus.functions.time import utc_date_of_ts
from nimbus.sources.provider import fetch_responses

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedTransport:
    """Answers 429 once for entry 1, never answers entry 2, answers 200 for the rest."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, params, timeout, record=None):
        n = self.calls.get(record.location_id, 0)
        self.calls[record.location_id] = n + 1
        assert "appid" not in params
        if record.location_id == 1 and n == 0:
            return 429, '{"cod": 429}'
        if record.location_id == 2:
            return None, None
        return 200, '{"id": %d, "q": "%s"}' % (record.location_id, params["q"])


def test_fetch_keeps_failures_and_retries(spark):
    rows = [(1, "Alfa", "PR", "BR"), (2, "Beta", None, "CL"), (3, "Gama ", "SP", "BR")]
    locations = spark.createDataFrame(rows, "location_id bigint, city string, state string, country string")
    out = fetch_responses(locations, "current", ScriptedTransport(), partitions=2, retries=1, backoff=0.0)
    got = {r.location_id: r for r in out.collect()}
    assert got[1].status == 200
    assert got[2].status is None and got[2].body is None
    assert got[3].status == 200 and '"q": "Gama,SP,BR"' in got[3].body
    assert len({r.response_id for r in got.values()}) == 3
    assert out.where("ingest_date IS NULL OR fetched_at IS NULL").count() == 0
    assert out.where(utc_date_of_ts("fetched_at") != out["ingest_date"]).count() == 0
    for r in got.values():
        assert "appid" not in " ".join(str(v) for v in r)
