"""Default parameters used when a question is run over a data folder as a job."""

import datetime as _dt

# A two-month analysis window [start, end) on slot time, in UTC.
WINDOW_START = _dt.datetime(2025, 10, 1, tzinfo=_dt.timezone.utc)
WINDOW_END = _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc)

# Inclusive date range of the daily questions.
FIRST_DATE = _dt.date(2025, 11, 1)
LAST_DATE = _dt.date(2025, 11, 30)

# Moment at which "current" and "upcoming" questions are asked.
AS_OF = _dt.datetime(2025, 12, 20, 12, 0, tzinfo=_dt.timezone.utc)

# First slot date that a forecast correction is applied to (earlier slots train it).
SPLIT_DATE = _dt.date(2025, 12, 1)

# Landing days that the backfill job parses again.
REPROCESS_DAYS = (_dt.date(2025, 10, 15), _dt.date(2025, 11, 20), _dt.date(2025, 12, 5))

# Condition groups that count as a wet reading or slot.
WET_GROUPS = ("Rain", "Drizzle", "Thunderstorm")


def fill_sql(text: str, **values) -> str:
    """Put parameter values into the ``{name}`` placeholders of a SQL text; other braces stay."""
    for name, value in values.items():
        text = text.replace("{" + name + "}", str(value))
    return text
