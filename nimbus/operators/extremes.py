"""Highest and lowest rows of a small per-group result, decided in one aggregate.

Instead of sorting and taking a first row twice (and pairing the results with a
cross join), both ends are found in a single global aggregate over structs:
``min(struct(-measure, name))`` is the largest measure with ties to the name
that sorts first. The aggregate is partial per partition, so it scales with
the number of groups, and null measures never compete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _when_present(measure: Column, *fields: Column) -> Column:
    return F.when(measure.isNotNull(), F.struct(*fields))


def high_low(per_group: DataFrame, measure: str, name: str = "name", high_measure: str | None = None) -> DataFrame:
    """One row: ``high_name, high_value, low_name, low_value``; no row when nothing competes.

    ``high_measure`` ranks the high side by another column (e.g. mean maximum
    temperature on one side, mean minimum on the other).
    """
    hi_col = F.col(high_measure or measure)
    lo_col = F.col(measure)
    agg = per_group.agg(
        F.min(_when_present(hi_col, (-hi_col).alias("k"), F.col(name).alias("n"), hi_col.alias("v"))).alias("hi"),
        F.min(_when_present(lo_col, lo_col.alias("k"), F.col(name).alias("n"), lo_col.alias("v"))).alias("lo"),
    )
    return agg.where(F.col("hi").isNotNull() & F.col("lo").isNotNull()).select(
        F.col("hi.n").alias("high_name"),
        F.col("hi.v").alias("high_value"),
        F.col("lo.n").alias("low_name"),
        F.col("lo.v").alias("low_value"),
    )


def top_row(df: DataFrame, order: list, columns: list) -> DataFrame:
    """The single row that sorts first by ``order`` (columns, ascending); zero rows for empty input.

    Use ``-x`` in ``order`` for descending numeric keys.
    """
    best = F.min(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in columns]))
    return df.agg(best.alias("b")).where(F.col("b").isNotNull()).select(*[F.col(f"b.{c}").alias(c) for c in columns])
