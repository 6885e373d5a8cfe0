"""Near-duplicate vectors: all vectors that may link are compared in blocks, and no pair leaves its block.

Equal vectors are compared once and count as often as they occur. A block gives
the number of links of each vector and one edge to the component it has within
the block, so a large group of near copies yields few rows.

Where a label has too many vectors to compare each with all others, random
hyperplanes cut them into cells, and only members of a cell are compared. This
is done anew as many times as it takes for any given link to lie within a cell
at least once, but for a chance of ``MISSED``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from nimbus.llm.components import connected_components, join_roots
from nimbus.llm.frames import stored, whole_groups
from nimbus.session import job
from nimbus.sources.tables import read_table

LINK_FROM = 0.93
BLOCK = 2048
SLAB = 256
MISSED = 1e-9
#: The chance that a random hyperplane leaves two vectors at the limit of a link on the same side.
TOGETHER = 1 - float(np.arccos(LINK_FROM)) / np.pi


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each cut, the sides of its ``depth`` hyperplanes on which a vector lies, as one number."""
    for batch in batches:
        for (size, depth, cuts), rows in batch.groupby(["size", "depth", "cuts"]):
            planes = np.random.default_rng(11).standard_normal((size, cuts * depth))
            for start in range(0, len(rows), SLAB):
                part = rows[start : start + SLAB]
                sides = (_units(part["vector"]) @ planes > 0).reshape(len(part), cuts, depth)
                yield part.assign(codes=list(sides @ (1 << np.arange(depth))))


def _with_codes(vectors: DataFrame, block: int) -> DataFrame:
    """Add ``codes``, the cell of each vector in every cut of its label; a single cell where cuts save no work."""
    slices = F.ceil(F.col("rows") / block)
    depth = F.ceil(F.log2(F.col("rows") / block)).cast("int")
    cuts = F.ceil(np.log(MISSED) / F.log(1 - F.pow(F.lit(TOGETHER), "depth"))).cast("int")
    kinds = vectors.groupBy("kind").agg(F.count("*").alias("rows")).withColumn("depth", depth).withColumn("cuts", cuts)
    cut = (F.col("depth") > 0) & (F.col("cuts") < slices)
    kinds = kinds.select("kind", F.when(cut, F.col("depth")).otherwise(0).alias("depth"), F.when(cut, F.col("cuts")).otherwise(1).alias("cuts"))
    rows = vectors.join(kinds, "kind")
    coded = stored(rows.mapInPandas(_codes, StructType([*rows.schema, StructField("codes", ArrayType(LongType()))])), "coded-vectors")

    cells = coded.select("kind", F.posexplode("codes").alias("cut", "code")).groupBy("kind", "cut", "code").agg(F.count("*").alias("rows"))
    work = cells.groupBy("kind").agg(F.sum(F.col("rows") * slices).alias("work"), F.sum(F.when(F.col("cut") == 0, F.col("rows"))).alias("rows"))
    whole = work.select("kind", (F.col("work") >= F.col("rows") * slices).alias("whole"))
    codes = F.when(F.col("whole"), F.array(F.lit(0).cast("long"))).otherwise(F.col("codes"))
    return coded.join(whole, "kind").select(*vectors.columns, codes.alias("codes"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each vector between the two slices of its block, and a vector of its component there.

    A link is counted in the first cut that has both its ends in one cell.
    """
    for rows, groups in whole_groups(batches, ["cell", "slice_a", "slice_b"]):
        ids, copies, own, out = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["own"].to_numpy(), []
        for group in groups:
            unit, times, size = _units(rows["vector"][group]), copies[group], group.stop - group.start
            one, other = (np.flatnonzero(own[group] == rows[side][group.start]) for side in ("slice_a", "slice_b"))
            codes, cut = np.stack(rows["codes"][group]), rows["cut"][group.start]
            links, root = np.zeros(size, np.int64), np.arange(size)
            for start in range(0, len(one), SLAB):
                i, j = np.nonzero(unit[one[start : start + SLAB]] @ unit[other].T >= LINK_FROM)
                i, j = one[start + i], other[j]
                if rows["slice_a"][group.start] == rows["slice_b"][group.start]:
                    i, j = i[i < j], j[i < j]
                for earlier in range(cut):
                    new = codes[i, earlier] != codes[j, earlier]
                    i, j = i[new], j[new]
                np.add.at(links, i, times[j])
                np.add.at(links, j, times[i])
                root = join_roots(root, i, j)
            linked = links > 0
            out.append(pd.DataFrame({"id": ids[group][linked], "links": links[linked], "near": ids[group][root[linked]]}))
        yield pd.concat(out)


def _linked(vectors: DataFrame, block: int) -> DataFrame:
    """(id, links, near) from comparing all members of each cell, cut into slices of about ``block``."""
    cells = vectors.select("id", "kind", F.posexplode("codes").alias("cut", "code"))
    cells = cells.select("id", "cut", F.xxhash64("kind", "cut", "code").alias("cell"))
    counts = cells.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    rows = cells.join(counts.select("cell", F.ceil(F.col("members") / block).alias("slices")), "cell")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.col("slices")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    rows = rows.select("cell", F.least("own", "other").alias("slice_a"), F.greatest("own", "other").alias("slice_b"), "cut", "id", "own")
    keys = ["cell", "slice_a", "slice_b"]
    rows = rows.join(vectors.select("id", "vector", "copies", "codes"), "id").repartition(*keys).sortWithinPartitions(*keys)
    return rows.mapInPandas(_compare, "id long, links long, near long")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, label, vector, size) of the rows that can link; of rows that share an id, the smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null")
    rows = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r"))
    return one.select(F.col("vec_id").alias("id"), "r.label", F.col("r.embedding").alias("vector"), F.size("r.embedding").alias("size"))


def near_duplicate_vectors(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, label, embedding).

    Vectors of one label and length link at a cosine of at least 0.93. Rows
    without a label, or with a vector that is null, zero, or has a null or
    non-finite part, link with nothing. Equal vectors link like any others.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    usable = stored(usable_vectors(rows), "vectors")
    equal = usable.groupBy("label", "size", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    equal = stored(_with_codes(equal.withColumn("kind", F.xxhash64("label", "size")), block), "distinct-vectors")
    linked = stored(_linked(equal, block), "vector-links")

    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(linked.select(F.col("id").alias("a"), F.col("near").alias("b")))
    found = equal.join(links, "id", "left").join(parts, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    found = usable.join(found, ["label", "vector"]).select(F.col("id").alias("vec_id"), "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


@job
def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicates among all rows of the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
