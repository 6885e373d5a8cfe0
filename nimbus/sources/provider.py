"""Weather provider client, run as a distributed Spark job.

The location list is spread over ``partitions`` tasks and every task issues its
own requests, so the partition count sets request concurrency. Every request
ends as one response row: accepted, rejected with its HTTP status, or with a
null status when no response came. The access key is added by the transport at
request time and is never stored in any column.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from nimbus.functions.text import REQUEST_LANG, REQUEST_UNITS, request_query
from nimbus.schemas import RESPONSES

# Provider endpoints by feed.
ENDPOINTS = {
    "current": "https://api.openweathermap.org/data/2.5/weather",
    "forecast": "https://api.openweathermap.org/data/2.5/forecast",
}

# A transport takes (url, params, timeout seconds, request row) and returns
# (status, body); (None, None) means no response came. The request row lets a
# transport route or record by list entry; the HTTP transport ignores it.
Transport = Callable[[str, dict, float], tuple]

RETRY_STATUSES = {429, 500, 502, 503, 504}


class HttpTransport:
    """Plain HTTPS transport; reads the access key from an environment variable on the executor."""

    def __init__(self, key_env: str = "WEATHER_API_KEY"):
        self.key_env = key_env

    def __call__(self, url: str, params: dict, timeout: float, record=None):
        query = dict(params)
        query["appid"] = os.environ.get(self.key_env, "")
        full = f"{url}?{urllib.parse.urlencode(query)}"
        try:
            try:
                resp = urllib.request.urlopen(full, timeout=timeout)
            except urllib.error.HTTPError as err:
                resp = err
            with resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


def response_id(location_id: int, fetched_at: _dt.datetime, feed: str) -> int:
    """Stable 63-bit id of one fetch."""
    return xxhash.xxh64_intdigest(f"{feed}|{location_id}|{fetched_at.isoformat()}") >> 1


def _fetch_partition(feed: str, transport: Transport, timeout: float, retries: int, backoff: float):
    url = ENDPOINTS[feed]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                params = {"q": rec.query, "units": REQUEST_UNITS, "lang": REQUEST_LANG}
                status, body = None, None
                for attempt in range(retries + 1):
                    status, body = transport(url, params, timeout, rec)
                    if status is not None and status not in RETRY_STATUSES:
                        break
                    if attempt < retries:
                        time.sleep(backoff * (2**attempt))
                fetched_at = _dt.datetime.now(_dt.timezone.utc)
                rows.append(
                    {
                        "response_id": response_id(rec.location_id, fetched_at, feed),
                        "location_id": rec.location_id,
                        "city": rec.city,
                        "state": rec.state,
                        "country": rec.country,
                        "status": status,
                        "body": body,
                        "fetched_at": pd.Timestamp(fetched_at),
                        "ingest_date": fetched_at.date(),
                    }
                )
            out = pd.DataFrame(rows, columns=[f.name for f in RESPONSES.fields])
            out["status"] = out["status"].astype("Int32")
            yield out

    return run


def fetch_responses(
    locations: DataFrame,
    feed: str = "current",
    transport: Transport | None = None,
    partitions: int | None = None,
    timeout: float = 10.0,
    retries: int = 1,
    backoff: float = 1.0,
) -> DataFrame:
    """One response row per list entry for ``feed`` ('current' or 'forecast').

    Requests are spread over ``partitions`` tasks (default: the cluster's
    parallelism), which sets how many requests run at once. Extra columns of
    ``locations`` travel with the request row to the transport.
    """
    transport = transport or HttpTransport()
    requests = locations.withColumn("query", request_query("city", "state", "country"))
    partitions = partitions or locations.sparkSession.sparkContext.defaultParallelism
    requests = requests.repartition(partitions)
    return requests.mapInPandas(_fetch_partition(feed, transport, timeout, retries, backoff), schema=RESPONSES)


def with_landing_day(responses: DataFrame) -> DataFrame:
    """Recompute ``ingest_date`` as the UTC day of ``fetched_at``."""
    from nimbus.functions.time import utc_date_of_ts

    return responses.withColumn("ingest_date", utc_date_of_ts("fetched_at"))


__all__ = ["ENDPOINTS", "HttpTransport", "fetch_responses", "response_id", "with_landing_day"]
