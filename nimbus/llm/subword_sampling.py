"""Distinct sampled segmentations of whole texts into subword pieces, and their decoding.

A text is a lattice of vocabulary pieces. Each segmentation's log-probability
gets Gumbel noise, and the segmentations with the largest sums are a sample
without replacement. They are found best first: the best path is drawn piece by
piece, every branch it leaves aside gets the largest noisy value below that
branch, and the best open branch is followed next. The noise depends only on
the row's key and the place in the text, so a row gives the same sample anywhere.

Pieces never reach over the start of a word, so the lattice is computed once
for each distinct word, and kept for the texts that follow.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cache
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from nimbus.llm.textblock import chunks
from nimbus.session import job
from nimbus.sources.tables import read_table

SPACE = "▁"
#: Stands for a mark that the text itself holds; no valid text has this code point.
OWN_SPACE = "\udc81"
SAMPLES = 2
CHUNK = 1 << 22
#: Words whose lattices a Python process keeps for later texts.
CACHE_WORDS = 200_000
#: Branches less likely than e to this power can't win and are left aside.
UNLIKELY = -50.0
UNKNOWN_LOGP = -16.0
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
SCHEMA = "doc_id long, sample int, n_pieces long, ids_crc32 long, log_prob double, log_inclusion double"


@dataclass
class Lattice:
    """The pieces of many words as arcs, by source node and then from long to short.

    ``reach`` sums the chances of a node's arcs up to each of them.
    """

    first_node: np.ndarray
    last_node: np.ndarray
    first_arc: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    logp: np.ndarray
    reach: np.ndarray

    def joined(self, more: Lattice) -> Lattice:
        """This lattice with further words behind it."""
        nodes, arcs = len(self.first_arc) - 1, len(self.source)
        moved = {"first_node": nodes, "last_node": nodes, "source": np.int32(nodes), "target": np.int32(nodes), "first_arc": arcs}
        before = {"first_arc": self.first_arc[:-1]}
        names = [f.name for f in fields(self)]
        return Lattice(*(np.concatenate([before.get(n, getattr(self, n)), getattr(more, n) + moved[n] if n in moved else getattr(more, n)]) for n in names))


class PieceVocabulary:
    """Pieces of a SentencePiece model with log-probabilities that follow Zipf's law in the order of the pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        self.text = [model.id_to_piece(i) for i in range(self.size)]
        usable = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte = {int(self.text[i][3:-1], 16): i for i in range(self.size) if model.is_byte(i)}
        self.content = [t.replace(SPACE, " ").encode("utf-8", "surrogatepass") for t in self.text]
        for value, i in self.byte.items():
            self.content[i] = bytes([value])
        self.logp = np.full(self.size, -np.inf)
        rank = np.arange(len(usable)) + 10.0
        self.logp[usable] = -np.log(rank) - np.log((1 / rank).sum())
        letters = sorted({c for i in usable for c in self.text[i]})
        self.width = len(letters) + 1
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, self.width)
        nodes, self.piece = {}, [-1]
        for i in usable:
            node = 0
            for c in self.text[i]:
                key = node * self.width + int(self.letter[ord(c)])
                if key not in nodes:
                    nodes[key] = len(self.piece)
                    self.piece.append(-1)
                node = nodes[key]
            self.piece[node] = i
        self.piece = np.array(self.piece)
        self.edges = np.array(sorted(nodes))
        self.child = np.array([nodes[k] for k in self.edges.tolist()])
        self.root = np.full(self.width, -1)
        self.root[self.edges[self.edges < self.width]] = self.child[self.edges < self.width]
        self._forget()

    def _arcs(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece at every position; a character without a piece is one arc."""
        letters = self.letter[codes]
        at, node = np.arange(len(codes)), self.root[letters]
        lone = (node < 0) | (self.piece[node] < 0)
        found = [(at[lone], at[lone] + 1, self.size + codes[lone].astype(np.int64))]
        size = 1
        at, node = at[node >= 0], node[node >= 0]
        while len(at):
            whole = self.piece[node] >= 0
            found.append((at[whole], at[whole] + size, self.piece[node[whole]]))
            more = at + size < ends[at]
            at, node = at[more], node[more]
            key = node * self.width + letters[at + size]
            place = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            good = self.edges[place] == key
            at, node, size = at[good], self.child[place[good]], size + 1
        return tuple(np.concatenate(x) for x in zip(*reversed(found)))

    def _forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.lattice: Lattice | None = None

    def numbers(self, texts: list) -> list[np.ndarray]:
        """The numbers of each text's words, new words included; starts anew once too many are known."""
        if len(self.known) > CACHE_WORDS:
            self._forget()
        marked = (SPACE + (text or "").replace(SPACE, OWN_SPACE).replace(" ", SPACE) for text in texts)
        return [np.array(list(map(self.known.__getitem__, WORD.findall(text)))) for text in marked]

    def learn(self) -> Lattice:
        """The lattice of all known words; only those new to ``known`` are looked up."""
        done = 0 if self.lattice is None else len(self.lattice.first_node)
        if new := list(islice(self.known, done, None)):
            more = self.lattice_of(new)
            self.lattice = more if self.lattice is None else self.lattice.joined(more)
        return self.lattice

    def lattice_of(self, words: list[str]) -> Lattice:
        """Nodes are character positions; each word has one more node than characters."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        start, end, piece = self._arcs(codes, (starts + sizes)[word])
        order = np.argsort(start, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        source, target = start + word[start], end + word[start]
        known = piece < self.size
        weight = np.where(known, self.logp[np.where(known, piece, 0)], UNKNOWN_LOGP)
        first, last = starts + np.arange(len(words)), starts + sizes + np.arange(len(words))
        total = np.zeros(len(codes) + len(words))
        left = (starts + sizes)[word[start]] - start
        by_left = np.argsort(left, kind="stable")
        cuts = np.append(0, np.cumsum(np.bincount(left)[1:]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            arcs = by_left[a:b]
            value, own = weight[arcs] + total[target[arcs]], source[arcs]
            heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            top = np.maximum.reduceat(value, heads)
            spread = np.diff(np.append(heads, len(arcs)))
            total[own[heads]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, spread)), heads))
        logp = weight + total[target] - total[source]
        first_arc = np.append(0, np.cumsum(np.bincount(source, minlength=len(total))))
        summed = np.cumsum(np.exp(logp))
        base = np.append(0, summed)[first_arc[source]]
        reach = summed - base
        reach[first_arc[1:][np.diff(first_arc) > 0] - 1] = 1.0
        return Lattice(first, last, first_arc, source.astype(np.int32), target.astype(np.int32), piece.astype(np.int32), logp, reach)

    def decode(self, ids) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]

    def ids_of(self, pieces: np.ndarray) -> np.ndarray:
        """Vocabulary ids; a character without a piece becomes the ids of its UTF-8 bytes."""
        lone = np.flatnonzero(pieces >= self.size)
        if not len(lone):
            return pieces
        widths, spelled = np.ones(len(pieces), np.int64), {}
        for p in np.unique(pieces[lone]).tolist():
            letter = SPACE if p - self.size == ord(OWN_SPACE) else chr(p - self.size)
            spelled[p] = [self.byte[b] for b in letter.encode("utf-8", "surrogatepass")]
            widths[pieces == p] = len(spelled[p])
        ids, at = np.repeat(pieces, widths), np.cumsum(widths) - widths
        for p, letter_ids in spelled.items():
            for i, one in enumerate(letter_ids):
                ids[at[lone[pieces[lone] == p]] + i] = one
        return ids


@cache
def vocabulary_of(path: str) -> PieceVocabulary:
    """One vocabulary for all tasks of a Python process, so that later tasks know the words of earlier ones."""
    return PieceVocabulary(path)


def _walk(lattice: Lattice, words: np.ndarray, node: int, noise) -> tuple[np.ndarray, np.ndarray]:
    """Draw a path through the words, from ``node`` in the first one; returns arcs and the place of their word."""
    nodes, last = lattice.first_node[words], lattice.last_node[words]
    nodes[0] = node
    place, places, arcs = np.flatnonzero(nodes < last), [], []
    nodes = nodes[place]
    while len(place):
        arc, drawn = lattice.first_arc[nodes], noise.random(len(place))
        later = np.flatnonzero(lattice.reach[arc] <= drawn)
        while len(later):
            arc[later] += 1
            later = later[lattice.reach[arc[later]] <= drawn[later]]
        places.append(place)
        arcs.append(arc)
        nodes = lattice.target[arc]
        on = nodes < last[place]
        place, nodes = place[on], nodes[on]
    if not arcs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, arcs = np.concatenate(places), np.concatenate(arcs)
    order = np.argsort(places, kind="stable")
    return arcs[order], places[order]


def _branches(lattice: Lattice, arcs: np.ndarray, before: np.ndarray, value: float, noise) -> tuple:
    """Arcs beside those taken: step, arc, log-probability, and the largest noisy value below each.

    None of those values exceeds that of the path itself.
    """
    nodes = lattice.source[arcs]
    first, count = lattice.first_arc[nodes], lattice.first_arc[nodes + 1] - lattice.first_arc[nodes]
    step = np.repeat(np.arange(len(arcs)), count)
    beside = np.arange(len(step)) + np.repeat(first - np.cumsum(count) + count, count)
    other = beside != arcs[step]
    step, beside = step[other], beside[other]
    logp = before[step] + lattice.logp[beside]
    waited = np.log(noise.standard_exponential(len(step)))
    return step, beside, logp, -np.logaddexp(-value, waited - logp)


def sample_paths(lattice: Lattice, words: np.ndarray, key: int, samples: int) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``samples`` distinct (arcs, log-probability, log inclusion), by falling noisy value.

    The inclusion score is the logarithm of a segmentation's chance to be
    sampled, given the noisy value of the best one left out.
    """
    noise = np.random.default_rng(key % 2**64)
    open_ = [(float(noise.gumbel()), 0.0, np.zeros(0, np.int64), 0, int(lattice.first_node[words[0]]))]
    found: list[tuple[np.ndarray, float]] = []
    while open_ and len(found) < samples:
        best = max(range(len(open_)), key=lambda i: open_[i][0])
        value, logp, prefix, place, node = open_.pop(best)
        arcs, places = _walk(lattice, words[place:], node, noise)
        before = logp + np.append(0, np.cumsum(lattice.logp[arcs]))
        found.append((np.concatenate([prefix, arcs]), float(before[-1])))
        near = int(np.searchsorted(-before[:-1], -UNLIKELY))
        step, beside, chance, reached = _branches(lattice, arcs[:near], before, value, noise)
        for i in np.argsort(-reached)[:samples].tolist():
            taken = np.concatenate([prefix, arcs[: step[i]], beside[i : i + 1]])
            at = place + int(places[step[i]])
            open_.append((float(reached[i]), float(chance[i]), taken, at, int(lattice.target[beside[i]])))
    limit = max((o[0] for o in open_), default=-np.inf)
    return [(arcs, logp, _log_inclusion(logp - limit)) for arcs, logp in found]


def _log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))), also where the inner term vanishes."""
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))


def sample_texts(vocabulary: PieceVocabulary, texts: list, keys: list[int], samples: int = SAMPLES) -> list[list[tuple]]:
    """For each text its sampled (piece ids, log-probability, log inclusion). A null text counts as empty."""
    words = vocabulary.numbers(texts)
    lattice = vocabulary.learn()
    return [
        [(vocabulary.ids_of(lattice.piece[arcs]), logp, chance) for arcs, logp, chance in sample_paths(lattice, w, k, samples)]
        for w, k in zip(words, keys)
    ]


def sample_documents(docs: DataFrame, model_file: str | None = None, samples: int = SAMPLES, with_ids: bool = False) -> DataFrame:
    """``samples`` distinct segmentations of every document, fewer where a text has fewer.

    Each is decoded again and fails the job if that isn't its text. A null text
    counts as empty; rows with equal doc_id and text get equal samples. Branches
    less likely than e to the power ``UNLIKELY`` are left aside. With
    ``with_ids`` the piece ids follow as ``ids array<int>``.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = vocabulary_of(path)
        for batch in batches:
            texts = batch["text"].tolist()
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for part in chunks(texts, CHUNK):
                rows = []
                for doc_id, text, found in zip(
                    ids[part], texts[part], sample_texts(vocabulary, texts[part], [i or 0 for i in ids[part]], samples)
                ):
                    for rank, (pieces, logp, chance) in enumerate(found):
                        if vocabulary.decode(pieces.tolist()) != (text or ""):
                            raise ValueError(f"pieces of document {doc_id} don't give its text")
                        crc = zlib.crc32(pieces.astype("<u4").tobytes())
                        rows.append((doc_id, rank, len(pieces), crc, logp, chance, *([pieces.astype(np.int32)] * with_ids)))
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    schema = SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInPandas(run, schema)


@job
def sampled_segmentations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample segmentations of every document of the ``documents`` table."""
    return sample_documents(read_table(spark, data_dir, "documents"))
