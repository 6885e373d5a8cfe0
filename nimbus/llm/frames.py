"""Helpers shared by the corpus operators: stored intermediates and bounded label samples."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.sources.tables import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Cuts the lineage with files that every executor can reach, so a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
    """``df`` with ``position``, counted from 0 without gaps, in the given order if there is one.

    The rows are sorted by range and stored with their place in their own task;
    the small table of rows per task then gives every task its start.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(df.withColumn("position", F.monotonically_increasing_id()), name)
    task, place = F.shiftright("position", 33), F.col("position").bitwiseAND((1 << 33) - 1)
    starts, total = [], 0
    for number, count in sorted(rows.groupBy(task.alias("task")).agg(F.count("*")).collect()):
        starts.append((number, total))
        total += count
    starts = df.sparkSession.createDataFrame(starts, "task long, start long")
    placed = rows.withColumn("task", task).join(F.broadcast(starts), "task")
    return placed.select(*df.columns, (F.col("start") + place).alias("position"))


def fold_of(doc_id) -> "F.Column":
    """Fold 0 to 4 of a document, from the CRC-32 of its id as text; fold 0 is held out from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def held_out(doc_id: int | None) -> bool:
    """Python twin of ``fold_of(doc_id) == 0``; a document without an id is never held out."""
    return doc_id is not None and zlib.crc32(str(int(doc_id)).encode()) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list:
    """Up to ``rows`` documents with a non-null 0/1 ``label``, as (text, label) rows.

    The rows with the smallest hashed ids are taken, so the sample is the same
    on every run and its size never grows with the corpus.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return text.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()


def per_text(text, make: Callable[[], Callable[[list], pd.DataFrame]], schema: str):
    """A struct column of ``schema`` computed from column ``text`` in Arrow batches.

    ``make`` runs once in each task and returns the function that turns a list
    of texts (null as None) into a DataFrame with one row for each.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        apply = make()
        for batch in batches:
            yield apply(batch.tolist())

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, schema).asNondeterministic()(text)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, list[slice]]]:
    """Batches cut so that no group is divided, each with the slices of its groups.

    The rows of a group follow each other. Only the group at the end of a batch
    is held back, so memory is bounded by a batch and the largest group.
    """

    def cuts(rows: pd.DataFrame) -> list[int]:
        values = rows[keys].to_numpy()
        return [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist()]

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        starts = cuts(batch)
        if held and (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all() and len(starts) == 1:
            held.append(batch)
            continue
        if held or len(starts) > 1:
            rows = pd.concat([*held, batch[: starts[-1]]], ignore_index=True)
            begins = cuts(rows)
            yield rows, [slice(a, b) for a, b in zip(begins, [*begins[1:], len(rows)])]
        held = [batch[starts[-1] :]]
    if held:
        rows = pd.concat(held, ignore_index=True)
        yield rows, [slice(0, len(rows))]
