"""Every question that SQL can state, compared with its DuckDB twin over the sf0.01 tables."""

import pytest

from nimbus.functions.time import epoch_of
from nimbus.jobs import current, forecast, refined
from nimbus.plans import history, locations, observed, responses, skill, timeline, trace
from nimbus.plans import params as P

from .helpers import assert_same, duck

PARAMS = {
    "start": epoch_of(P.WINDOW_START),
    "end": epoch_of(P.WINDOW_END),
    "first": P.FIRST_DATE.isoformat(),
    "last": P.LAST_DATE.isoformat(),
    "as_of": epoch_of(P.AS_OF),
    "fetch_day": locations.FETCH_DAY.strftime("%Y%m%d"),
}



def test_flatten_forecast_matches_duckdb(spark, sf001):
    got = responses.flatten_forecast_job(spark, sf001)
    assert_same(got, duck(sf001, forecast.FLATTEN_FORECAST_SQL))


def _sql(module, name):
    """The SQL twin sits beside the question's code; jobs that write reuse their question's twin."""
    text = getattr(module, f"{name.upper()}_SQL", None)
    return text if text is not None else getattr(responses, f"{name.upper()}_SQL")


@pytest.mark.parametrize(
    "module,name",
    [(observed, "observation_gaps"), (observed, "hourly_gap_fill"), (current, "route_responses"),
     (current, "flatten_current"), (skill, "forecast_skill_by_lead"), (current, "promote_incremental"),
     (timeline, "city_timeline"), (trace, "trace_responses")],
)
def test_matches_duckdb_on_odd_rows(spark, odd, module, name):
    got = getattr(module, f"{name}_job")(spark, odd)
    want = duck(odd, P.fill_sql(_sql(module, name), **PARAMS))
    assert_same(got, want)
