"""Similarity join of whole texts on their sets of word runs, with count vectors indexed in R-trees.

Every distinct set of five-word shingles is hashed into groups, and the number
of shingles per group is a point. The summed coordinate minima of two points
bound the overlap of their sets, and so do those of the upper corners of two
R-tree leaves. Only pairs within the bound are compared in full.

Bounds alone would mean looking at all pairs, so trees are built within blocks:
texts that agree in one of ``BANDS`` keys of ``ROWS`` min-hashes each. A pair at
the similarity limit shares no block with probability below 1e-8. Within a
block each text is first compared with its smallest id, which joins most copies
at once; trees then only have to find links between what is still apart.

No step lists pairs that don't link. A block ties each text to one that the
bounds leave open, and texts tied together form a cluster. A cluster's sets meet
in its own tasks, which compare what the bounds leave open and give one link for
any two parts they join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.components import connected_components, join_roots
from nimbus.llm.frames import stored, whole_groups
from nimbus.llm.textblock import TextBlock, chunks, mix
from nimbus.session import job
from nimbus.sources.tables import read_table

WORDS = 5
PERCENT = 75
ROWS = 4
BANDS = 50
GROUPS = 256
LEAF = 64
TREE_ROWS = 2048
TREE_SHINGLES = 1 << 21
TOP = (1 << 16) - 1
_SEEDS = np.random.default_rng(7).integers(0, 2**32, (2, ROWS * BANDS), dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: list) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word runs; a shorter text is one run, an empty one none."""
    block = TextBlock(texts, lower=True)
    starts, ends = block.words()
    words = block.hashes(starts, ends)
    first = np.searchsorted(starts, block.starts)
    last = np.append(first[1:], len(starts))
    runs = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        runs = mix(runs + words[k : k + len(runs)] * np.uint64(2 * k + 1))
    sets = []
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for at in range(a, b):
                short = mix(short + words[at : at + 1])
            sets.append(short)
    return sets


def group_counts(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shingles of each set in each group, for sets of these sizes that follow each other in ``runs``."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * GROUPS + (runs >> np.uint64(56)).astype(np.int64), minlength=len(sizes) * GROUPS)
    return np.minimum(counts, TOP).astype("<u2").reshape(-1, GROUPS)


def signatures(texts: list) -> pd.DataFrame:
    """Set size, set key, group counts and block keys of each text."""
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    out = pd.DataFrame({"n_shingles": sizes, "set_key": None, "counts": None, "blocks": None})
    if not len(full):
        return out
    runs = np.concatenate([sets[i] for i in full])
    at = np.append(0, np.cumsum(sizes[full]))[:-1]
    counts = group_counts(runs, sizes[full])
    short = runs.astype(np.uint32)
    keys = np.zeros((BANDS, len(full)), np.uint64)
    for band in range(BANDS):
        for row in range(band * ROWS, band * ROWS + ROWS):
            turned = short * _SEEDS[0, row]
            turned ^= turned >> np.uint32(15)
            turned *= _SEEDS[1, row]
            keys[band] = mix(keys[band] + np.minimum.reduceat(turned, at))
        keys[band] = mix(keys[band] + np.uint64(band))
    sums = np.stack([np.add.reduceat(runs, at), np.add.reduceat(mix(runs), at)], 1)
    for column, values in (("set_key", [s.tobytes() for s in sums]), ("counts", [c.tobytes() for c in counts]), ("blocks", list(keys.T.view(np.int64)))):
        filled = np.full(len(sets), None, object)
        filled[full] = np.fromiter(values, object, len(full))
        out[column] = filled
    return out


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts, rows=2048):
            yield signatures(texts[part]).assign(doc_id=batch["doc_id"].array[part])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            sets = [s.view(np.int64) for s in shingle_sets(texts[part])]
            yield pd.DataFrame({"id": batch["doc_id"].array[part], "shingles": sets})


def needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least overlap at which sets of these sizes are similar enough."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most common shingles of each row of ``a`` with each of ``b``; counts at the top of their range are open."""
    least = np.minimum(a[:, None, :], b[None, :, :])
    return np.where((least == TOP).any(2), np.iinfo(np.int64).max, least.sum(2, dtype=np.int64))


def pairs_within_bound(counts: np.ndarray, sizes: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of different ``part`` whose count vectors allow enough overlap, in one batch for each leaf.

    The points, best ordered by size, fill the leaves of an R-tree. Leaves are
    compared by their upper corners and least sizes before their points are.
    """
    cuts = np.arange(0, len(sizes), LEAF)
    corners = np.maximum.reduceat(counts, cuts)
    least = np.minimum.reduceat(sizes, cuts)
    for i, at in enumerate(cuts):
        near, found = slice(at, at + LEAF), []
        others = i + np.flatnonzero(_bound(corners[i : i + 1], corners[i:])[0] >= needed(least[i], least[i:]))
        for start in cuts[others]:
            far = slice(start, start + LEAF)
            apart = part[near, None] != part[None, far]
            if apart.any():
                close = apart & (_bound(counts[near], counts[far]) >= needed(sizes[near, None], sizes[None, far]))
                a, b = np.nonzero(close)
                found.append(np.stack([a + at, b + start])[:, a + at < b + start])
        if found:
            yield tuple(np.concatenate(found, 1))


def _tie_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text of a block that may be similar to others there, with one that such pairs lead to.

    Pairs with the block's centre are left out, as they are compared already.
    """
    for rows, groups in whole_groups(batches, ["block", "slice_a", "slice_b"]):
        counts = np.frombuffer(b"".join(rows["counts"]), "<u2").reshape(-1, GROUPS)
        ids, sizes, part, center = (rows[c].to_numpy() for c in ("id", "n_shingles", "part", "center"))
        out = []
        for group in groups:
            own, root = ids[group], np.arange(group.stop - group.start)
            for a, b in pairs_within_bound(counts[group], sizes[group], part[group]):
                new = (own[a] != center[group.start]) & (own[b] != center[group.start])
                root = join_roots(root, a[new], b[new])
            tied = np.flatnonzero(root != np.arange(len(root)))
            out.append(np.stack([own[tied], own[root[tied]]], 1))
        yield pd.DataFrame(np.concatenate(out), columns=["a", "b"])


def links_between_parts(sets: list[np.ndarray], part: np.ndarray, own: np.ndarray) -> list[tuple[int, int]]:
    """Index pairs of similar sets that join all parts which such pairs join, and no more pairs than that takes.

    Where ``own`` has several values, only sets that differ in it are compared.
    """
    sizes = np.array([len(s) for s in sets])
    runs = np.concatenate(sets).view(np.uint64)
    codes, starts = np.unique(runs, return_inverse=True)[1], np.append(0, np.cumsum(sizes))
    marked, one_slice, links = np.zeros(len(runs), bool), (own == own[0]).all(), []
    parts, part = np.unique(part, return_inverse=True)
    root = np.arange(len(parts))
    for a, b in pairs_within_bound(group_counts(runs, sizes), sizes, part):
        for i in np.unique(a):
            others = b[a == i]
            others = others[(root[part[others]] != root[part[i]]) & (one_slice | (own[others] != own[i]))]
            if not len(others):
                continue
            low, high = others.min(), others.max() + 1
            mine = codes[starts[i] : starts[i + 1]]
            marked[mine] = True
            common = np.add.reduceat(marked[codes[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
            marked[mine] = False
            similar = others[common[others - low] >= needed(sizes[i], sizes[others])]
            similar = similar[np.unique(root[part[similar]], return_index=True)[1]]
            links += [(i, j) for j in similar]
            root = join_roots(root, np.full(len(similar), part[i]), part[similar])
    return links


def _link_clusters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the parts that meet in two slices of a cluster."""
    for rows, groups in whole_groups(batches, ["cluster", "slice_a", "slice_b"]):
        ids, part, own, sets = (rows[c].to_numpy() for c in ("id", "part", "own", "shingles"))
        links = [ids[group][pair] for group in groups for pair in map(list, links_between_parts(list(sets[group]), part[group], own[group]))]
        yield pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])


def _by_slices(rows: DataFrame, key: str) -> DataFrame:
    """The members of each ``key``, cut into ``slices``, once for every pair of slices that holds them; in order of size."""
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), "slices"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    rows = rows.withColumn("slice_a", F.least("own", "other")).withColumn("slice_b", F.greatest("own", "other")).drop("other", "slices")
    keys = [key, "slice_a", "slice_b"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "n_shingles", "part")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets reach the similarity."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b") - common
    return pairs.join(a, "a").join(b, "b").where(100 * common >= PERCENT * both).select("a", "b")


def similar_text_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document: the smallest id that links reach from it.

    Texts link when their sets of five-word runs, with A-Z in lower case, have
    a Jaccard similarity of at least 0.75. A null or empty text links with
    nothing. Equal sets are compared once. Rows that share an id count as one
    document; a row without an id takes the component of its text, if any.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(
        docs.mapInPandas(_sign, "doc_id long, n_shingles long, set_key binary, counts binary, blocks array<long>"), "signatures"
    )
    holders = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    holders = stored(holders.where("id is not null"), "distinct-texts")
    single = signed.join(holders.select("set_key", F.col("id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    keyed = single.select(F.col("doc_id").alias("id"), F.explode("blocks").alias("block"))
    shared = keyed.groupBy("block").agg(F.min("id").alias("center"), F.count("*").alias("rows")).where("rows > 1")
    members = stored(keyed.join(shared, "block"), "shared-blocks")

    wanted = members.select("id").distinct()
    texts = docs.join(wanted, docs["doc_id"] == wanted["id"], "left_semi")
    sets = stored(texts.mapInPandas(_sets, "id long, shingles array<long>"), "shingle-sets")
    stars = members.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_similar(stars, sets), "similar-texts")
    parts = connected_components(links)

    placed = members.join(parts, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    divided = placed.groupBy("block").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = placed.join(divided.select("block"), "block", "left_semi").where("rows > 2")
    points = single.select(F.col("doc_id").alias("id"), "n_shingles", "counts").dropDuplicates(["id"])
    placed = placed.withColumn("slices", F.ceil(F.col("rows") / TREE_ROWS)).join(points, "id")
    placed = placed.select("block", "slices", "id", "center", "part", "n_shingles", "counts")
    ties = _by_slices(placed, "block").mapInPandas(_tie_blocks, "a long, b long")

    tied = connected_components(ties).withColumnRenamed("component_id", "cluster").join(parts, "id", "left")
    tied = tied.join(sets, "id").select("id", "cluster", F.coalesce("component_id", "id").alias("part"), F.size("shingles").alias("n_shingles"), "shingles")
    volume = F.greatest(F.count("*") / TREE_ROWS, F.sum("n_shingles") / TREE_SHINGLES)
    clusters = tied.groupBy("cluster").agg(F.ceil(volume).alias("slices"))
    found = _by_slices(tied.join(clusters, "cluster"), "cluster").mapInPandas(_link_clusters, "a long, b long")
    links = links.unionByName(found)

    groups = holders.join(connected_components(links), "id", "left").select(
        "set_key", F.coalesce("component_id", "id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


@job
def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the similar texts of the ``documents`` table."""
    return similar_text_groups(read_table(spark, data_dir, "documents"))
