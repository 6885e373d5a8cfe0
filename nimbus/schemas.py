"""Declared schemas of the provider payloads and of the stored tables.

Bodies are always parsed against these schemas, never inferred, so every batch
gets the same column types and an absent field simply reads as null.
"""

from pyspark.sql import types as T

#: Not a field of any body: filled in the marks that enclose a body while it is parsed.
MARK_FIELD = "_mark"


def _s(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEATHER_ELEMENT = _s(
    ("id", T.IntegerType()),
    ("main", T.StringType()),
    ("description", T.StringType()),
    ("icon", T.StringType()),
)

# Current-weather body. Integer fields reject fractions, so a reading with a
# fractional humidity is flagged as malformed. sea_level, grnd_level and rain
# are not among the declared fields; they are read as text, whatever they
# hold, so that they can never make a body malformed.
CURRENT_BODY = _s(
    ("name", T.StringType()),
    ("id", T.LongType()),
    ("cod", T.IntegerType()),
    ("dt", T.LongType()),
    ("timezone", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("base", T.StringType()),
    ("coord", _s(("lon", T.DoubleType()), ("lat", T.DoubleType()))),
    (
        "main",
        _s(
            ("temp", T.DoubleType()),
            ("feels_like", T.DoubleType()),
            ("temp_min", T.DoubleType()),
            ("temp_max", T.DoubleType()),
            ("pressure", T.IntegerType()),
            ("humidity", T.IntegerType()),
            ("sea_level", T.StringType()),
            ("grnd_level", T.StringType()),
        ),
    ),
    ("clouds", _s(("all", T.IntegerType()))),
    ("wind", _s(("speed", T.DoubleType()), ("deg", T.IntegerType()))),
    (
        "sys",
        _s(
            ("id", T.IntegerType()),
            ("country", T.StringType()),
            ("sunrise", T.LongType()),
            ("sunset", T.LongType()),
        ),
    ),
    ("weather", T.ArrayType(WEATHER_ELEMENT)),
    ("rain", T.StringType()),
    (MARK_FIELD, T.StringType()),
)

FORECAST_SLOT = _s(
    ("dt", T.LongType()),
    ("dt_txt", T.StringType()),
    ("pop", T.DoubleType()),
    ("visibility", T.IntegerType()),
    (
        "main",
        _s(
            ("temp", T.DoubleType()),
            ("feels_like", T.DoubleType()),
            ("temp_min", T.DoubleType()),
            ("temp_max", T.DoubleType()),
            ("pressure", T.IntegerType()),
            ("sea_level", T.IntegerType()),
            ("grnd_level", T.IntegerType()),
            ("humidity", T.IntegerType()),
            ("temp_kf", T.DoubleType()),
        ),
    ),
    ("weather", T.ArrayType(WEATHER_ELEMENT)),
    ("clouds", _s(("all", T.IntegerType()))),
    ("wind", _s(("speed", T.DoubleType()), ("deg", T.IntegerType()), ("gust", T.DoubleType()))),
    ("rain", _s(("3h", T.DoubleType()))),
    ("sys", _s(("pod", T.StringType()))),
)

# Forecast body; ``cod`` is text in this feed.
FORECAST_BODY = _s(
    ("cod", T.StringType()),
    ("list", T.ArrayType(FORECAST_SLOT)),
    (
        "city",
        _s(
            ("id", T.LongType()),
            ("name", T.StringType()),
            ("coord", _s(("lat", T.DoubleType()), ("lon", T.DoubleType()))),
            ("country", T.StringType()),
            ("population", T.LongType()),
            ("timezone", T.IntegerType()),
            ("sunrise", T.LongType()),
            ("sunset", T.LongType()),
        ),
    ),
    (MARK_FIELD, T.StringType()),
)

# Landed response rows, as written by the fetch jobs.
RESPONSES = _s(
    ("response_id", T.LongType()),
    ("location_id", T.LongType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("ingest_date", T.DateType()),
)

# Columns of the raw current-weather table, in stored order, with declared types.
RAW_COLUMNS = [
    ("name", "string"),
    ("temp", "double"),
    ("temp_max", "double"),
    ("temp_min", "double"),
    ("clouds", "int"),
    ("cod", "int"),
    ("dt", "bigint"),
    ("timezone", "int"),
    ("main_feels_like", "double"),
    ("humidity", "int"),
    ("pressure", "int"),
    ("country", "string"),
    ("sunrise", "bigint"),
    ("sunset", "bigint"),
    ("deg", "int"),
    ("speed", "double"),
    ("id", "bigint"),
    ("main", "string"),
    ("description", "string"),
    ("icon", "string"),
    ("weather_id", "int"),
    ("visibility", "int"),
    ("lon", "double"),
    ("lat", "double"),
]

# Raw columns that the declared schema narrows from bigint to int.
RAW_INT_COLUMNS = ["clouds", "cod", "timezone", "humidity", "pressure", "deg", "weather_id", "visibility"]

# Trusted column order.
TRUSTED_COLUMNS = [
    "city",
    "country",
    "lat",
    "lon",
    "temp",
    "temp_max",
    "temp_min",
    "main_weather",
    "description",
    "clouds",
    "cod",
    "date_hour",
    "timezone",
    "main_feels_like",
    "humidity",
    "pressure",
    "sunrise",
    "sunset",
    "deg",
    "speed",
    "id",
    "icon",
    "weather_id",
    "visibility",
]

# Flattened forecast columns, in stored order.
FORECAST_COLUMNS = [
    "dt_txt",
    "dt",
    "feels_like",
    "grnd_level",
    "humidity",
    "pressure",
    "sea_level",
    "temp",
    "temp_kf",
    "temp_max",
    "temp_min",
    "pop",
    "rain",
    "sys_pod",
    "visibility",
    "clouds",
    "deg",
    "gust",
    "speed",
    "description",
    "icon",
    "id",
    "main",
    "coord",
    "country",
    "city_id",
    "name",
    "population",
    "sunrise",
    "sunset",
    "timezone",
    "issued_at",
]
