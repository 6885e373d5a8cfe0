"""Many texts as one byte array, so that words, lines and n-grams are found and hashed in numpy.

Offsets and hashes refer to the UTF-8 bytes. Words are runs of bytes other
than the ASCII blanks 0x20 and 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` positions."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class TextBlock:
    """The texts joined by line feeds; ``starts`` and ``ends`` bound each text in ``data``."""

    def __init__(self, texts: Iterable[str | None], lower: bool = False):
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1].astype(np.int64)
        self.ends = self.starts + lengths
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        if lower:
            self.data = LOWER[self.data]

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.concatenate([[False], ~BLANK[self.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Every line of every text, without its line feed."""
        ends = np.flatnonzero(self.data == 10)
        return np.concatenate([[0], ends[:-1] + 1]), ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range; ranges are in order and don't overlap."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        powers, inverses = _power_tables(len(self.data))
        terms = np.append(_BYTE_VALUE[self.data] * powers[: len(self.data)], np.uint64(0))
        bounds = np.stack([starts, ends], 1).ravel()
        sums = np.add.reduceat(terms, bounds)[::2]
        sums[starts == ends] = 0
        return mix(sums * inverses[starts] + (ends - starts).astype(np.uint64) * _BASE)

    def per_text(self, positions: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Number (or summed weight) of the positions that lie in each text."""
        return np.bincount(self.text_of(positions), weights, minlength=len(self))


def chunks(texts: list, size: int = 1 << 20, rows: int = 1 << 14) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``size`` characters and at most ``rows`` texts.

    A longer text has a slice of its own.
    """
    start = total = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > start and (total + n > size or i - start >= rows):
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(texts):
        yield slice(start, len(texts))
