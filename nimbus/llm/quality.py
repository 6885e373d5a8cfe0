"""Quality rules: counts over whole texts, and a logistic regression on hashed word and character n-grams.

The model is trained on at most ``TRAIN_ROWS`` labelled documents, its scores
are turned into probabilities on a part kept out of the fit, and a document
stays when it passes the two length and repetition rules and the probability of
good quality reaches ``KEEP_FROM``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.frames import labelled_sample, per_text
from nimbus.llm.textblock import CONTINUATION, TextBlock, chunks, mix
from nimbus.session import job
from nimbus.sources.tables import read_table

TRAIN_ROWS = 2000
KEEP_FROM = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BITS = 17
EPOCHS = 120
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


def _earlier_equal(keys: np.ndarray) -> np.ndarray:
    """For each key, whether an equal one stands before it."""
    _, first = np.unique(keys, return_index=True)
    seen = np.ones(len(keys), bool)
    seen[first] = False
    return seen


def _of_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return mix(keys + mix(text.astype(np.uint64) + np.uint64(1)))


def text_counts(block: TextBlock) -> pd.DataFrame:
    """The rule counts of each text of the block."""
    starts, ends = block.words()
    owner = block.text_of(starts)
    lines = np.stack(block.lines(), 1)
    first_word = np.searchsorted(starts, lines[:, 0])
    has_word = first_word < np.searchsorted(starts, lines[:, 1])
    lines = lines[has_word]
    line_owner = block.text_of(lines[:, 0])
    repeated_line = _earlier_equal(_of_text(block.hashes(lines[:, 0], lines[:, 1]), line_owner))

    words = block.hashes(starts, ends)
    repeats = np.zeros(len(words), bool)
    if len(words) > 2:
        threes = mix(mix(words[:-2]) + np.uint64(3) * words[1:-1]) + mix(words[2:] + np.uint64(7))
        inside = owner[:-2] == owner[2:]
        at = np.flatnonzero(inside)
        _, which, count = np.unique(_of_text(threes[at], owner[at]), return_inverse=True, return_counts=True)
        twice = at[count[which] > 1]
        for shift in range(3):
            repeats[twice + shift] = True

    points = np.cumsum(np.append(0, ~CONTINUATION[block.data]))
    n = len(block)
    return pd.DataFrame(
        {
            "n_words": np.bincount(owner, minlength=n),
            "word_chars": np.bincount(owner, points[ends] - points[starts], minlength=n).astype(np.int64),
            "n_symbols": block.per_text(np.flatnonzero(SYMBOLS[block.data])),
            "n_dup_lines": np.bincount(line_owner, repeated_line, minlength=n).astype(np.int64),
            "n_repeat_words": np.bincount(owner, repeats, minlength=n).astype(np.int64),
        }
    )


def hashed_ngrams(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature number and text of every word, word pair, and run of four bytes; one entry for each sort."""
    starts, ends = block.words()
    owner = block.text_of(starts)
    words = block.hashes(starts, ends)
    pairs = mix(words[:-1] + np.uint64(5) * words[1:])
    near = owner[:-1] == owner[1:]
    data = block.data.astype(np.uint32)
    runs = (data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24) * np.uint32(0x9E3779B1)
    at = np.arange(len(runs))
    text = np.repeat(np.arange(len(block)), block.ends - block.starts + 1)[: len(runs)]
    whole = at + 4 <= block.ends[text] if len(runs) else np.zeros(0, bool)
    size, shift = 1 << BITS, np.uint64(64 - BITS)
    return [
        ((words >> shift).astype(np.int64), owner),
        ((pairs[near] >> shift).astype(np.int64) + size, owner[:-1][near]),
        ((runs[whole] >> np.uint32(32 - BITS)).astype(np.int64) + 2 * size, text[whole]),
    ]


@dataclass
class QualityModel:
    """Weights of the hashed n-grams, and the line that turns a score into log odds of good quality."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, block: TextBlock) -> np.ndarray:
        total = np.zeros(len(block))
        for feature, text in hashed_ngrams(block):
            count = np.maximum(np.bincount(text, minlength=len(block)), 1)
            total += np.bincount(text, self.weights[feature], minlength=len(block)) / count
        return total

    def probability(self, block: TextBlock) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.scores(block) + self.offset, -30, 30)))


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic fit with softened targets, by Newton steps."""
    good, bad = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([score, np.ones(len(score))], 1)
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0]))
    return float(beta[0]), float(beta[1])


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the rest. Without rows of both labels all is good."""
    y = np.array(labels, float)
    weights = np.zeros(3 << BITS)
    if len(y) < 10 or y.min() == y.max():
        return QualityModel(weights, 1.0, 10.0 if not len(y) or y.mean() > 0 else -10.0)
    feature, text, value, first = [], [], [], 0
    for part in chunks(texts):
        block = TextBlock(texts[part])
        for ids, owner in hashed_ngrams(block):
            count = np.bincount(owner, minlength=len(block))
            pair, times = np.unique(owner * (3 << BITS) + ids, return_counts=True)
            owner, ids = np.divmod(pair, 3 << BITS)
            feature.append(ids.astype(np.int32))
            text.append((owner + first).astype(np.int32))
            value.append((times / count[owner]).astype(np.float32))
        first += len(block)
    feature, text, value = map(np.concatenate, (feature, text, value))
    fitted = np.arange(len(y)) % 5 > 0
    use = fitted[text]
    f, t, v = feature[use], text[use], value[use]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) * fitted
    squares, bias = np.full(len(weights), 1e-8), 0.0
    for _ in range(EPOCHS):
        z = np.bincount(t, weights[f] * v, minlength=len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * balance
        gradient = np.bincount(f, error[t] * v, minlength=len(weights)) / len(y)
        squares += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squares)
        bias -= error.mean()
    score = np.bincount(text, weights[feature] * value, minlength=len(y))
    return QualityModel(weights, *_calibrate(score[~fitted], y[~fitted]))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents with a quality label (1 good, 0 bad)."""
    sample = sorted(labelled_sample(docs, labels, "quality", rows), key=lambda r: (r["doc_id"], r["text"]))
    return fit_quality([r["text"] for r in sample], [r["label"] for r in sample])


def quality_of(text, model: QualityModel, keep_from: float = KEEP_FROM):
    """Struct column with the rule counts, the quality probability and the verdict of column ``text``.

    A null text counts as empty and fails.
    """

    def judge(texts: list) -> pd.DataFrame:
        parts = [pd.DataFrame(columns=[c.split()[0] for c in VERDICT.split(", ")])]
        for part in chunks(texts):
            block = TextBlock(texts[part])
            out = text_counts(block)
            out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
                100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]
            )
            out["quality"] = model.probability(block)
            out["kept"] = ~out["base_failed"] & (out["quality"] >= keep_from)
            parts.append(out)
        return pd.concat(parts[1:] or parts, ignore_index=True)

    return per_text(text, lambda: judge, VERDICT)


def judge_quality(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Rule counts, quality probability and verdict of every document; repeated rows are judged alike."""
    judged = docs.select("doc_id", quality_of(F.col("text"), model, keep_from).alias("verdict"))
    return judged.select("doc_id", "verdict.*")


@job
def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table by a model trained on ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
