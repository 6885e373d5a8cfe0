"""Text keys for locations: normalised names, request text and landing keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Units and language every provider request asks for.
REQUEST_UNITS = "metric"
REQUEST_LANG = "pt_br"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fold(text):
    if text is None:
        return ""
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Trim, collapse white space, drop accents (NFD minus combining marks), lower-case."""
    return s.map(_fold)


def location_key(city, state, country) -> Column:
    """'city|state|country' with every part folded; a null part is empty."""
    return F.concat_ws("|", fold_text(_col(city)), fold_text(_col(state)), fold_text(_col(country)))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def request_query(city, state, country) -> Column:
    """Provider query text 'city,state,country' with empty or null parts left out."""
    parts = [_strip(_col(p)) for p in (city, state, country)]
    return F.concat_ws(",", *[F.when(p != "", p) for p in parts])


def landing_key(city, fetch_day) -> Column:
    """City slug plus the fetch day, e.g. 'sao_paulo_20251101'."""
    slug = F.regexp_replace(F.lower(_strip(_col(city))), r"\s+", "_")
    return F.concat(slug, F.lit("_"), F.date_format(F.lit(fetch_day).cast("date"), "yyyyMMdd"))
