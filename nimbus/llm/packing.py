"""Packing of tokenized documents into fixed windows by best-fit decreasing.

Documents longer than a window are first cut into full windows. The pieces
that remain are placed, longest first, into the open window with the least room
that still holds them; a segment tree over remaining room finds that window.
Each task packs its own documents, in groups of about ``GROUP_TOKENS`` tokens,
so memory is bounded and nothing is shuffled.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from nimbus.session import job
from nimbus.sources.tables import read_table

WINDOW = 4096
END_ID = 2
GROUP_TOKENS = 1 << 21
CACHE_WORDS = 400_000
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: Characters at which Python splits words and the vocabulary doesn't.
NOT_BLANK = "\x1c\x1d\x1e\x1f"

#: Where the vocabulary splits a normalized word.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Token ids of a text by a vocabulary that marks word ends, with the ids of each known word kept.

    A new word is cut into the pieces that the vocabulary never joins, and only
    pieces that are new too are encoded, many per call; the word-end marks tell
    where one piece's ids end and the next one's begin.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.control_texts = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.path = path

    @cached_property
    def control(self):
        """The tokenizer as its file has it, loaded once a text spells out a control token."""
        from tokenizers import Tokenizer

        control = Tokenizer.from_file(self.path)
        control.no_truncation()
        return control

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        known, split = self.known, list(map(PIECES.findall, words))
        pieces = [p for p in dict.fromkeys(chain.from_iterable(split)) if p not in known]
        ids = self._ids(" ".join(pieces))
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(pieces):
            known.update((w, self._ids(w).tobytes()) for w in words)
            return
        data, at = ids.tobytes(), 0
        for piece, cut in zip(pieces, (cuts * 4).tolist()):
            known[piece] = data[at:cut]
            at = cut
        for word, parts in zip(words, split):
            if len(parts) != 1:
                known[word] = b"".join([known[p] for p in parts])

    def encode(self, text: str, control: bool = False) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; with ``control``, spelled-out control tokens get their own ids."""
        if control and any(t in text for t in self.control_texts):
            return np.array(self.control.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if any(c in text for c in NOT_BLANK):
            return self._ids(self.normalizer.normalize_str(text)).tobytes()
        words = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            self._learn([w for w in dict.fromkeys(words) if w not in self.known])
            return b"".join(map(self.known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


class RoomTree:
    """Segment tree over remaining room (0 to ``size``): the least room of at least n with an open window."""

    def __init__(self, size: int):
        self.width = 1 << size.bit_length()
        self.count = [0] * (2 * self.width)

    def change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += by
            node >>= 1

    def tightest(self, room: int) -> int | None:
        node = room + self.width
        if self.count[node]:
            return room
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.width:
                    node *= 2
                    node += not self.count[node]
                return node - self.width
            node >>= 1
        return None


def best_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(window, offset) of each piece; no piece is longer than ``size``. Equal lengths keep their order."""
    tree, open_at, placed, windows = RoomTree(size), defaultdict(list), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.tightest(lengths[i]) if windows else None
        if room is None:
            window, room, windows = windows, size, windows + 1
        else:
            window = open_at[room].pop()
            tree.change(room, -1)
        placed[i] = (window, size - room)
        if left := room - lengths[i]:
            open_at[left].append(window)
            tree.change(left, 1)
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
    with_ids: bool = False,
    control_tokens: bool = True,
) -> DataFrame:
    """One row per piece of a document: where its ids start, its window and its offset there.

    A null or empty text is the end id alone. Repeated rows are packed each
    for itself. A control token that a text spells out, such as an end mark,
    gets that token's id as the tokenizer has it; without ``control_tokens`` it
    is plain text, for texts that nobody vouches for. ``with_ids`` adds the piece's ids as ``ids array<int>``. Only
    doc_id and text are read, whatever other columns there are; an empty table
    gives no rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def flush(pieces: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        spots = best_fit([p[2] for p in pieces], window)
        out = pd.DataFrame([p[:5] for p in pieces], columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        out["doc_id"] = pd.array([p[0] for p in pieces], "Int64")
        out["sequence_id"] = [first + w for w, _ in spots]
        out["offset"] = [o for _, o in spots]
        if with_ids:
            out["ids"] = [np.frombuffer(p[5], "<i4") for p in pieces]
        return out, first + max(w for w, _ in spots) + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        pieces, held, next_id = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = encoder.encode(text or "", control_tokens) + end
                total, doc_id = len(ids) // 4, None if pd.isna(doc_id) else int(doc_id)
                for start in range(0, total, window):
                    part = ids[4 * start : 4 * (start + window)]
                    pieces.append((doc_id, start, len(part) // 4, zlib.crc32(part), total, part if with_ids else None))
                held += total
                if held >= GROUP_TOKENS:
                    out, next_id = flush(pieces, next_id)
                    yield out
                    pieces, held = [], 0
        if pieces:
            yield flush(pieces, next_id)[0]

    schema = SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInPandas(pack, schema)


@job
def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the ``documents`` table."""
    return pack_documents(read_table(spark, data_dir, "documents"))
