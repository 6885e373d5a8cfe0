"""What became of each landed response on its way to the trusted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.operators.parse import with_route
from nimbus.plans.responses import ACCEPTED_CURRENT_SQL
from nimbus.session import job
from nimbus.sources.tables import read_table


def offered_rows(responses: DataFrame) -> DataFrame:
    """One row per response and trusted key that it offers; a response that offers none has a null ``offer``.

    Bodies are parsed once and dropped before anything is shuffled.
    """
    routed = with_route(responses)
    keys = F.transform("doc.weather", lambda c: F.struct(F.col("doc.id").alias("id"), F.col("doc.dt").alias("dt"), c["id"].alias("weather_id")))
    usable = (F.col("outcome") == "accepted") & F.col("doc.id").isNotNull() & F.col("doc.dt").isNotNull()
    lean = routed.select(
        "response_id", "location_id", "ingest_date", "fetched_at", "outcome", F.when(usable, F.array_distinct(keys)).alias("offers")
    )
    return lean.dropDuplicates(["response_id"]).select("*", F.explode_outer("offers").alias("offer")).drop("offers")


def trace_responses(responses: DataFrame) -> DataFrame:
    """Per response: rejected, no usable rows, superseded by other fetches, or the number of its rows in trusted.

    The trusted table keeps, per city, reading time and condition, the row of
    the latest fetch and then of the larger response id.
    """
    offers = offered_rows(responses)
    # Responses without an offer compete with nobody; their own id keeps them spread over the tasks.
    alone = F.when(F.col("offer").isNull(), F.col("response_id"))
    rivals = Window.partitionBy("offer.id", "offer.dt", "offer.weather_id", alone)
    winner = F.max(F.struct("fetched_at", "response_id")).over(rivals)["response_id"]
    judged = offers.withColumn("won", F.col("offer").isNotNull() & (winner == F.col("response_id")))
    per_response = judged.groupBy("response_id", "location_id", "ingest_date", "outcome").agg(
        F.count(F.when(F.col("won"), 1)).alias("trusted_rows"), F.count("offer").alias("offered")
    )
    outcome = (
        F.when(F.col("outcome") == "rejected", "rejected")
        .when(F.col("trusted_rows") > 0, "in_trusted")
        .when(F.col("offered") == 0, "no_rows")
        .otherwise("superseded")
    )
    return per_response.select("response_id", "location_id", "ingest_date", outcome.alias("outcome"), "trusted_rows")


@job
def trace_responses_job(spark, data_dir):
    return trace_responses(read_table(spark, data_dir, "current_responses"))


TRACE_RESPONSES_SQL = f"""
WITH {ACCEPTED_CURRENT_SQL},
r AS (SELECT response_id, any_value(location_id) AS location_id, any_value(ingest_date) AS ingest_date
      FROM current_responses GROUP BY response_id),
k AS (SELECT DISTINCT response_id, fetched_at, CAST(json_extract(body, '$.id') AS BIGINT) AS id,
             CAST(json_extract(body, '$.dt') AS BIGINT) AS dt, CAST(json_extract(e, '$.id') AS INTEGER) AS weather_id FROM cond),
won AS (SELECT response_id FROM k WHERE id IS NOT NULL AND dt IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, dt, weather_id ORDER BY fetched_at DESC, response_id DESC) = 1),
w AS (SELECT response_id, count(*) AS n FROM won GROUP BY response_id),
o AS (SELECT DISTINCT response_id FROM k WHERE id IS NOT NULL AND dt IS NOT NULL)
SELECT r.response_id, r.location_id, r.ingest_date,
       CASE WHEN r.response_id NOT IN (SELECT response_id FROM acc) THEN 'rejected' WHEN w.n > 0 THEN 'in_trusted'
            WHEN o.response_id IS NULL THEN 'no_rows' ELSE 'superseded' END AS outcome,
       coalesce(w.n, 0) AS trusted_rows
FROM r LEFT JOIN w ON w.response_id = r.response_id LEFT JOIN o ON o.response_id = r.response_id
"""
