"""Nearest-in-time matching of two keyed series (an as-of join in both directions).

Each probe row (a forecast slot) is matched with the target row (an
observation) of the same key whose time is nearest, within ``tolerance``
seconds; on equal distance the earlier target wins.

Both sides are bucketed by time (six hours by default) and unioned; a window
over ``(key, bucket)`` ordered by time finds, for each probe, the last
target at or before it and the first one after it. Targets within
``tolerance`` of a bucket edge are copied into the neighbouring bucket, so the
answer is exact while no task ever holds more than one key's bucket. The work
is linear in the input: no candidate pairs are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket width in seconds; it must be at least the match tolerance. Six hours
# copies at most half of the targets into a neighbouring bucket.
BUCKET = 6 * 3600


def nearest_match(
    probes: DataFrame,
    targets: DataFrame,
    probe_key: str,
    target_key: str,
    probe_t: str,
    target_t: str,
    target_values,
    tolerance: int = 5400,
    bucket: int = BUCKET,
) -> DataFrame:
    """Probe rows with ``match_t`` and ``match_<v>`` of their nearest target; unmatched probes dropped.

    ``targets`` must hold one row per (key, time); resolve ties between
    targets at the same time beforehand.
    """
    if tolerance > bucket:
        raise ValueError("tolerance must not exceed the bucket width")
    target_values = list(target_values)
    probe_cols = probes.columns

    b = F.floor(F.col("_t") / bucket)
    tgt = targets.select(
        F.col(target_key).alias("_k"),
        F.col(target_t).alias("_t"),
        F.struct(F.col(target_t).alias("t"), *[F.col(v).alias(v) for v in target_values]).alias("_tgt"),
    ).withColumn("_b", b)
    # Copies of targets near a bucket edge, for the neighbouring bucket.
    offset = F.col("_t") - F.col("_b") * bucket
    shifts = F.array(
        F.lit(0),
        F.when(offset < tolerance, F.lit(-1)),
        F.when(bucket - offset <= tolerance, F.lit(1)),
    )
    tgt = tgt.select("_k", "_t", "_tgt", "_b", F.explode(F.array_compact(shifts)).alias("_shift")).select(
        "_k", "_t", "_tgt", (F.col("_b") + F.col("_shift")).alias("_b")
    )

    probe_struct = F.struct(*[F.col(c) for c in probe_cols]).alias("_probe")
    probe = probes.select(F.col(probe_key).alias("_k"), F.col(probe_t).alias("_t"), probe_struct).withColumn("_b", b)

    both = tgt.select("_k", "_b", "_t", F.lit(0).alias("_kind"), "_tgt", F.lit(None).cast(probe.schema["_probe"].dataType).alias("_probe")).unionByName(
        probe.select("_k", "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(tgt.schema["_tgt"].dataType).alias("_tgt"), "_probe")
    )
    order = Window.partitionBy("_k", "_b").orderBy("_t", "_kind")
    before = F.last("_tgt", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A running frame over the descending order; one from the current row to the end is recomputed for every row.
    reverse = Window.partitionBy("_k", "_b").orderBy(F.desc("_t"), F.desc("_kind"))
    after = F.last("_tgt", ignorenulls=True).over(reverse.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cand = both.select("_kind", "_t", "_probe", before.alias("_prev"), after.alias("_next")).where(F.col("_kind") == 1)

    d_prev = F.col("_t") - F.col("_prev.t")
    d_next = F.col("_next.t") - F.col("_t")
    take_prev = F.col("_prev").isNotNull() & (F.col("_next").isNull() | (d_prev <= d_next))
    chosen = F.when(take_prev, F.col("_prev")).otherwise(F.col("_next"))
    matched = cand.select("_probe", "_t", chosen.alias("_m")).where(
        F.col("_m").isNotNull() & (F.abs(F.col("_t") - F.col("_m.t")) <= tolerance)
    )
    return matched.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        F.col("_m.t").alias(f"match_{target_t}"),
        *[F.col(f"_m.{v}").alias(f"match_{v}") for v in target_values],
    )
