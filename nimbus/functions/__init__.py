"""Column-level helpers: UTC time arithmetic, exact rounded means and text keys."""

from nimbus.functions.numeric import exact_mean, rounded_mean, to_int_or_null
from nimbus.functions.time import epoch_of, utc_date, utc_date_of_ts, utc_hour_of_day, utc_text

__all__ = [
    "exact_mean",
    "rounded_mean",
    "to_int_or_null",
    "epoch_of",
    "utc_date",
    "utc_date_of_ts",
    "utc_hour_of_day",
    "utc_text",
]
