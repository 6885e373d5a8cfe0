"""UTC time helpers built from integer arithmetic on epoch seconds.

They never depend on the session time zone, and filters written against the
stored epoch column (instead of a converted one) stay pushable to Parquet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400
HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value) -> Column:
    """A datetime or ISO text as a timestamp column, fractions of a second included; other values as ``epoch_of`` reads them."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime):
        return F.timestamp_micros(F.lit(epoch_of(value) * 10**6 + value.microsecond))
    return F.timestamp_seconds(F.lit(epoch_of(value)))


def epoch_of(value) -> int:
    """Epoch seconds of a Python datetime, date or ISO text; naive values are UTC."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp())
    if isinstance(value, _dt.date):
        return int(_dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc).timestamp())
    raise TypeError(f"cannot turn {value!r} into epoch seconds")


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def utc_date(epoch) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch) / DAY).cast("int"))


def utc_date_of_ts(ts) -> Column:
    """UTC calendar date of a timestamp column."""
    return utc_date(F.unix_seconds(_col(ts)))


def utc_hour_of_day(epoch) -> Column:
    """Hour 0-23 of epoch seconds read as UTC."""
    return F.floor(F.pmod(_col(epoch), F.lit(DAY)) / HOUR).cast("int")


def utc_text(epoch) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of epoch seconds in UTC."""
    e = _col(epoch)
    secs = F.pmod(e, F.lit(DAY))
    return F.when(
        e.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            F.date_format(utc_date(e), "yyyy-MM-dd"),
            F.floor(secs / HOUR).cast("int"),
            F.floor(F.pmod(secs, F.lit(HOUR)) / 60).cast("int"),
            F.pmod(secs, F.lit(60)).cast("int"),
        ),
    )


def ts_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp column in UTC."""
    return utc_text(F.unix_seconds(_col(ts)))
