"""Nearest vectors by inner product, found along several shifted Hilbert curves.

Vectors are projected to a few dimensions and laid out along a space-filling
curve, once for each of several random projections and shifts, so that vectors
parted by the border of one curve lie side by side on another. Spark sorts every
curve by range; a question is compared with all vectors within a window around
its own place on each curve, and the windows' best are merged.

How wide the windows are is measured, not guessed: a bounded sample of questions
is compared with all rows, and the width is that which reaches ``RECALL`` of
their true neighbours. Vectors without any structure need windows that hold most
of the table; clustered ones need short windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.frames import numbered, stored
from nimbus.session import job
from nimbus.sources.tables import read_table

CURVES = 3
DIMENSIONS = 4
BITS = 15
#: Vectors in a block at least; wider windows have blocks of their own width, so that none covers more than three.
BLOCK = 4096
#: Questions that a task holds; a block with more is searched in parts.
ASKED_AT_ONCE = 1 << 15
BLOCK_KEY = ["curve", "block", "part"]
#: Questions that measure the windows' width, and the share of their neighbours to be found.
AUDITED = 256
RECALL = 0.97


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below 2**bits.

    From the highest bit down, each step turns the remaining lower bits so that
    the curve enters a cell where it left the one before; Gray decoding then
    gives the order of the cells.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def _places(points: np.ndarray, curves: int) -> np.ndarray:
    """Position of unit vectors on each curve, one column per curve."""
    size, out = points.shape[1], []
    for curve in range(curves):
        random = np.random.default_rng([curve, size])
        axes = np.linalg.qr(random.standard_normal((size, min(DIMENSIONS, size))))[0]
        # A coordinate of a random unit vector has a spread of 1/sqrt(size); tanh evens it out over 0 to 1.
        even = (1 + np.tanh(0.8 * np.sqrt(size) * (points @ axes))) / 2
        shifted = (even + random.random(axes.shape[1])) / 2
        out.append(hilbert_index((shifted * (1 << BITS)).astype(np.int64), BITS))
    return np.stack(out, 1)


def _with_places(longest_norm: float, curves: int):
    """Add the places of each vector as a candidate and, where it is a question, as a question.

    One more coordinate gives all candidates the same length, so that the largest
    inner product is the smallest angle. Questions have it at zero.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            vectors = np.stack(rows["vector"]).astype(np.float64)
            scaled = vectors / longest_norm
            rest = np.sqrt(np.maximum(1 - (scaled**2).sum(1, keepdims=True), 0))
            asking = vectors / np.abs(vectors).max(1, keepdims=True)
            asking /= np.linalg.norm(asking, axis=1, keepdims=True)
            found = rows[["id", "mark", "asks", "vector"]].assign(places=list(_places(np.hstack([scaled, rest]), curves)))
            found["asked"] = list(_places(np.hstack([asking, np.zeros_like(rest)]), curves))
            yield found

    return run


def _best(ids: np.ndarray, vectors: np.ndarray, asking: pd.DataFrame, keep: int) -> Iterator[pd.DataFrame]:
    """The ``keep`` candidates with the largest inner product for each question, smaller ids first on ties."""
    for start in range(0, len(asking), 256):
        part = asking[start : start + 256]
        questions = np.stack(part["vector"]).astype(np.float64)
        rough = questions @ vectors.T
        rows = []
        cut = np.sort(rough, axis=1)[:, -keep] if len(ids) > keep else np.full(len(part), -np.inf)
        for question, scores, least, name in zip(questions, rough, cut, part["id"]):
            # Products of a matrix may differ in the last bits from those of the vectors alone.
            near = np.flatnonzero(~(scores < least - 1e-9 * abs(least)))
            exact = np.einsum("ij,j->i", vectors[near], question)
            order = np.lexsort((ids[near], -exact))[:keep]
            rows.append(pd.DataFrame({"question": name, "site": ids[near][order], "score": exact[order]}))
        yield pd.concat(rows)


def _compare_with_all(asking: pd.DataFrame, keep: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield from _best(rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64), asking, keep)

    return run


def _search_blocks(keep: int):
    """The best candidates of each block for each of its questions.

    The questions come first and stay in memory with their best so far; the
    candidates stream past them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, asking, best = None, [], None
        for batch in batches:
            for number, rows in batch.groupby(BLOCK_KEY):
                if number != group:
                    if best is not None:
                        yield best
                    group, asking, best = number, [], None
                asking.append(rows[rows["asks"]])
                new = rows[~rows["asks"]]
                if len(new) and any(map(len, asking)):
                    asking = [pd.concat(asking)]
                    found = _best(new["id"].to_numpy(), np.stack(new["vector"]).astype(np.float64), asking[0], keep)
                    both = pd.concat([*found] if best is None else [best, *found]).drop_duplicates(["question", "site"])
                    best = both.sort_values(["score", "site"], ascending=[False, True]).groupby("question").head(keep)
        if best is not None:
            yield best

    return run


def _merged(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` sites of each question over all windows that found them."""
    once = found.repartition("question").groupBy("question", "site").agg(F.max("score").alias("score"))
    order = Window.partitionBy("question").orderBy(F.desc("score"), "site")
    return once.withColumn("at", F.row_number().over(order)).where(F.col("at") <= keep).drop("at")


def _usable(vectors: DataFrame, asks: Column) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
        F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("mark"),
    )


def _norm(vector: Column) -> Column:
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    return largest * F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x / largest, 2)))


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 20, curves: int = CURVES, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows of (vec_id, embedding) nearest to each row that ``asks``.

    ``score`` is the inner product in double precision; ties go to the smaller
    id. Rows without an id, and vectors that are null, zero, shorter than the
    longest, or hold null or non-finite entries take no part. Equal vectors are
    searched once, and all of them can be found. Of rows that share an id, one
    takes part.
    """
    usable = _usable(vectors, asks)
    longest = usable.agg(F.max(F.struct(F.size("vector"), _norm(F.col("vector"))))).first()[0]
    size, norm = longest or (0, 1.0)
    usable = usable.where(F.size("vector") == size)
    kind = usable.schema["vector"].dataType.simpleString()
    schema = f"id long, mark struct<col1: long, col2: long>, asks boolean, vector {kind}, places array<long>, asked array<long>"
    placed = usable.mapInPandas(_with_places(norm, curves), schema)
    placed = placed.groupBy("id").agg(F.min(F.struct("mark", "asks", "vector", "places", "asked")).alias("r"))
    placed = stored(placed.select("id", "r.*"), "vector-places")

    # No more than k + 1 of equal vectors can be among the nearest: the smallest ids. The first stands for all.
    smallest = F.row_number().over(Window.partitionBy("mark").orderBy("id"))
    equal = placed.select("mark", "id").withColumn("at", smallest).where(F.col("at") <= k + 1)
    equal = equal.groupBy("mark").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    equal = stored(equal.select("mark", F.get("ids", F.lit(0)).alias("site"), "ids"), "equal-vectors")
    asking = placed.where("asks").select("mark", F.col("id").alias("query_id")).join(equal.select("mark", "site"), "mark").drop("mark")
    sites = placed.join(equal.select(F.col("site").alias("id")), "id")
    asked = sites.join(asking.select(F.col("site").alias("id")), "id", "left_semi")
    on_curves = sites.select("id", F.lit(False).alias("asks"), F.posexplode("places").alias("curve", "place")).unionByName(
        asked.select("id", F.lit(True).alias("asks"), F.posexplode("asked").alias("curve", "place"))
    )
    laid = numbered(on_curves, "vector-curves", ["curve", "place", "id", "asks"])

    width = _window_width(sites.select("id", "vector"), laid, k + 1)
    block = max(block, width)
    first, last = F.floor((F.col("position") - width) / block), F.floor((F.col("position") + width) / block)
    reach = F.when(F.col("asks"), F.sequence(first, last)).otherwise(F.array(F.floor(F.col("position") / block)))
    blocks = laid.select("id", "asks", "curve", F.explode(reach).alias("block"))
    most = blocks.where("asks").groupBy("curve", "block").count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-most // ASKED_AT_ONCE))
    every = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    part = F.when(F.col("asks"), F.array(F.pmod(F.xxhash64("id"), F.lit(parts)))).otherwise(every)
    rows = placed.select("id", "vector").join(blocks.select("*", F.explode(part).alias("part")), "id")
    rows = rows.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY, F.desc("asks"))
    found = _merged(rows.mapInPandas(_search_blocks(k + 1), "question long, site long, score double"), k + 1)

    members = equal.select("site", F.explode("ids").alias("vec_id"))
    answers = asking.withColumnRenamed("site", "question").join(found, "question").join(members, "site").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _window_width(sites: DataFrame, laid: DataFrame, keep: int) -> int:
    """Distance along the curves within which ``RECALL`` of the sampled questions' true neighbours lie.

    What reaches the driver is bounded by ``AUDITED`` questions and ``keep`` neighbours of each.
    """
    sample = laid.where("asks and curve = 0").select("id").orderBy(F.xxhash64("id"), "id").limit(AUDITED)
    asking = sites.join(F.broadcast(sample), "id").toPandas()
    if asking.empty:
        return 0
    near = _merged(sites.mapInPandas(_compare_with_all(asking, keep), "question long, site long, score double"), keep)
    near = near.select("question", "site").toPandas()
    names = sites.sparkSession.createDataFrame([(int(i),) for i in {*near["question"], *near["site"]}], "id long")
    there = laid.join(F.broadcast(names), "id").select("id", "asks", "curve", "position").toPandas()
    asked = there[there["asks"]].rename(columns={"id": "question", "position": "from"})
    pairs = near.merge(asked, on="question").merge(there[~there["asks"]].rename(columns={"id": "site"}), on=["site", "curve"])
    gaps = (pairs["position"] - pairs["from"]).abs().groupby([pairs["question"], pairs["site"]]).min()
    return int(np.ceil(np.quantile(gaps, RECALL)))


@job
def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
