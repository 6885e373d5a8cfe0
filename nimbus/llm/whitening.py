"""Whitening of embeddings: projections with unit variance and no correlation, by distributed block matrices.

The centred rows form a ``BlockMatrix`` whose product with its own transpose is
the scatter matrix. That small matrix is decomposed on the driver, and a second
product projects all rows at once.

Entries are first turned into whole numbers, so sums and deviations are exact
and the same on every run.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.frames import numbered, stored
from nimbus.session import job
from nimbus.sources.tables import read_table

STEPS = 1024
OFFSET = 100_000
COMPONENTS = 8
#: Rows of a block; larger tables have larger blocks, so that the driver never plans for more than ``MOST_BLOCKS``.
BLOCK_ROWS = 1024
MOST_BLOCKS = 1 << 16


def _blocks(rows: DataFrame, column: str, n: int, size: int) -> BlockMatrix:
    """The matrix whose row ``position`` is the array in ``column``."""
    vectors = rows.select("position", array_to_vector(column).alias("row"))
    height = max(BLOCK_ROWS, -(-n // MOST_BLOCKS))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "row"), n, size).toBlockMatrix(height, size)


def _covariance(rows: DataFrame, column: str, n: int, size: int) -> np.ndarray:
    """Covariance of centred rows, with divisor ``n``.

    The Python method has no way to split the long side, over which a product
    sums up; without it, one task would multiply all blocks.
    """
    matrix = _blocks(rows, column, n, size)
    parts = min(matrix.numRowBlocks, 4096)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    scatter = BlockMatrix(product, size, size).toLocalMatrix().toArray()
    return (scatter + scatter.T) / 2 / n


def _projected(rows: DataFrame, column: str, n: int, axes: np.ndarray) -> DataFrame:
    """(position, projected): every row times ``axes``."""
    size, count = axes.shape
    block = ((0, 0), Matrices.dense(size, count, axes.ravel(order="F")))
    weights = BlockMatrix(rows.sparkSession.sparkContext.parallelize([block], 1), size, count, size, count)
    product = _blocks(rows, column, n, size).multiply(weights).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return found.select(F.col("index").alias("position"), vector_to_array("vector").alias("projected"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of (vec_id, embedding) and component: its whitened value and the table's figures.

    Components are numbered by falling variance. ``deviation`` is the exact sum
    of squares of n times the row less the sums (null beyond the range of a
    long), ``explained`` the component's share of the variance, and
    ``identity_error`` the largest departure of the result's covariance from
    the identity. A component without variance has null ``whitened`` values.
    Rows whose vector is null, empty, shorter than the longest, or holds null or
    non-finite entries are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("long") + OFFSET)
    rows = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("steps"))
    size = rows.agg(F.max(F.size("steps"))).first()[0]
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = numbered(rows.where(F.size("steps") == size), "whole-vectors")
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.get("steps", F.lit(i))) for i in range(size)]).first()

    total = F.array(*[F.lit(s).cast("long") for s in sums])
    apart = F.zip_with("steps", total, lambda x, s: x * n - s)
    square = F.aggregate("apart", F.lit(0).cast("long"), lambda a, x: F.try_add(a, F.try_multiply(x, x)))
    centred = rows.select("vec_id", "position", apart.alias("apart"))
    centred = centred.select("vec_id", "position", square.alias("deviation"), F.transform("apart", lambda x: x / n).alias("centred"))

    covariance = _covariance(centred, "centred", n, size)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    spread = variances > size * np.finfo(float).eps * max(variances[0], np.finfo(float).tiny)
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, variances, 1)), 0)
    white = stored(_projected(centred, "centred", n, axes * scale), "whitened-vectors")

    means = white.agg(*[F.avg(F.get("projected", F.lit(i))) for i in range(len(scale))]).first()
    again = white.select("position", F.zip_with("projected", F.array(*map(F.lit, means)), lambda x, m: x - m).alias("centred"))
    error = float(np.abs(_covariance(again, "centred", n, len(scale)) - np.diag(spread.astype(float))).max())

    shares = variances.clip(0) / np.trace(covariance) if spread.any() else np.zeros(len(scale))
    figures = F.array(*[F.struct(F.lit(float(e)).alias("explained"), F.lit(bool(s)).alias("spread")) for e, s in zip(shares, spread)])
    listed = centred.select("vec_id", "position", "deviation").join(white, "position")
    listed = listed.select("vec_id", "deviation", F.posexplode(F.arrays_zip("projected", figures.alias("figures"))).alias("at", "c"))
    return listed.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.when(F.col("c.figures.spread"), F.col("c.projected")).alias("whitened"),
        F.col("c.figures.explained").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


@job
def whitened_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 8 whitened components of every row of the ``embeddings`` table."""
    return whiten(read_table(spark, data_dir, "embeddings"))
