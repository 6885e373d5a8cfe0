"""Neighbours in a per-key time series without putting a whole key in one task.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task,
and one city can hold a large share of all readings. Here the series is cut
into time buckets: neighbours inside a bucket come from a window over
``(key, bucket)``; the first (or last) row of a bucket takes its neighbour from
a small per-bucket table (one row per key and bucket), ordered over buckets.
The result is exact, and no task sees more than one key's bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket in seconds. One hour keeps even a key that holds a
# large share of all rows spread over many tasks, while the per-bucket edge
# table stays small (one row per key and hour with data).
BUCKET = 3600


def with_neighbour(df: DataFrame, keys, t: str, values=(), direction: str = "next", bucket: int = BUCKET) -> DataFrame:
    """Add ``<direction>_<t>`` and ``<direction>_<v>`` for each value: the adjacent row in ``t`` order.

    ``t`` must be unique within a key (aggregate duplicates first). The last
    (first) row of a key gets nulls.
    """
    keys = list(keys)
    values = list(values)
    forward = direction == "next"
    b = "_bucket"
    data = df.withColumn(b, F.floor(F.col(t) / bucket))
    w = Window.partitionBy(*keys, b).orderBy(F.col(t))
    step = F.lead if forward else F.lag
    near = data.select(
        "*",
        step(F.col(t)).over(w).alias("_n_t"),
        *[step(F.col(v)).over(w).alias(f"_n_{v}") for v in values],
    )
    # Edge row of each bucket: first row when looking forward, last when looking back.
    edge_t = F.min(F.col(t)) if forward else F.max(F.col(t))
    edge_vals = [
        (F.min_by(F.col(v), F.col(t)) if forward else F.max_by(F.col(v), F.col(t))).alias(f"_e_{v}") for v in values
    ]
    edges = data.groupBy(*keys, b).agg(edge_t.alias("_e_t"), *edge_vals)
    wb = Window.partitionBy(*keys).orderBy(F.col(b))
    carry = edges.select(
        *keys,
        b,
        step(F.col("_e_t")).over(wb).alias("_c_t"),
        *[step(F.col(f"_e_{v}")).over(wb).alias(f"_c_{v}") for v in values],
    )
    joined = near.join(carry, [*keys, b], "left")
    use_carry = F.col("_n_t").isNull()
    out = joined.select(
        *[F.col(c) for c in df.columns],
        F.when(use_carry, F.col("_c_t")).otherwise(F.col("_n_t")).alias(f"{direction}_{t}"),
        *[
            F.when(use_carry, F.col(f"_c_{v}")).otherwise(F.col(f"_n_{v}")).alias(f"{direction}_{v}")
            for v in values
        ],
    )
    return out
