"""nimbus: weather time-series ingestion and analytics on Apache Spark.

The library fetches current conditions and 5-day forecasts for a list of
locations, lands the raw responses, flattens and curates them into typed
tables that can be rerun without adding duplicates, and answers questions
about temperature, humidity, rain and forecast quality as lazy DataFrame
functions.

Layout:

* ``sources``   -- reading and writing tables, the landing zone, the provider client
* ``functions`` -- column-level helpers (UTC time, exact rounded means, text keys)
* ``operators`` -- reusable DataFrame operators (parsing, flattening, curation,
  extremes, neighbours in a time series, nearest-time matching)
* ``plans``     -- the analytical questions, one function per question
* ``jobs``      -- batch pipelines that write tables (landing, raw, trusted, history)
* ``streaming`` -- Structured Streaming versions of the pipelines
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python helpers (UDF bodies, the provider client) to the
# executors by value, so workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
