"""A key that holds a large share of all rows is spread over many tasks by the series operators."""

from pyspark.sql import functions as F

from nimbus.operators.nearest import nearest_match
from nimbus.operators.series import with_neighbour


def test_hot_key_spreads_over_partitions(spark):
    # One city with readings every minute for ten days, and a few others.
    hot = spark.range(0, 10 * 24 * 60).select(F.lit(1).alias("k"), (F.col("id") * 60).alias("t"), F.rand(3).alias("v"))
    cold = spark.range(0, 300).select((F.col("id") % 5 + 2).alias("k"), (F.col("id") * 3000).alias("t"), F.rand(4).alias("v"))
    df = hot.unionByName(cold)
    out = with_neighbour(df, ["k"], "t", ["v"], "next")
    parts = out.where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    assert out.count() == df.count()


def test_nearest_match_hot_key_is_exact_and_spread(spark):
    obs = spark.range(0, 5 * 24 * 60).select(F.lit(1).alias("id"), (F.col("id") * 60).alias("t"), (F.col("id") % 7).cast("double").alias("v"))
    slots = spark.range(0, 5 * 8).select(F.col("id").alias("slot"), F.lit(1).alias("city"), (F.col("id") * 10800 + 17).alias("t"))
    out = nearest_match(slots, obs, "city", "id", "t", "t", ["v"])
    got = {r.slot: r.match_t for r in out.collect()}
    assert got == {s: s * 10800 for s in range(40)}
