"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed three-byte runs, scaled to length one. The
training texts of each language are clustered, and a text takes the language of
the centroid with the largest cosine. It is not accepted when it lies farther
from that centroid than nearly all of the centroid's own training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.frames import fold_of, per_text
from nimbus.llm.textblock import TextBlock, chunks
from nimbus.session import job
from nimbus.sources.tables import read_table

TRAIN_ROWS = 4000
BINS = 1 << 11
CENTROIDS = 3
ROUNDS = 10
FARTHEST = 0.005
UNKNOWN = "und"
#: Damped weight of a count; larger counts weigh like the last one.
WEIGHT = np.log1p(np.arange(1 << 16, dtype=np.float32))
PREDICTION = "lang_pred string, score double, accepted boolean"


def run_counts(texts: list) -> np.ndarray:
    """How often each hashed three-byte run occurs in each lower-cased text."""
    block = TextBlock([(t or "").lower() for t in texts])
    data = block.data.astype(np.uint32)
    runs = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(21)
    text = np.repeat(np.arange(len(block)), block.ends - block.starts + 1)[: len(runs)]
    whole = np.arange(len(runs)) + 3 <= block.ends[text] if len(runs) else np.zeros(0, bool)
    counts = np.bincount(text[whole] * BINS + runs[whole], minlength=len(block) * BINS)
    return np.minimum(counts, len(WEIGHT) - 1).astype(np.uint16).reshape(-1, BINS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    nearest_allowed: np.ndarray

    def cosines(self, texts: list) -> np.ndarray:
        weighted = WEIGHT[run_counts(texts)] * self.idf
        length = np.sqrt(np.einsum("ij,ij->i", weighted, weighted))
        return weighted @ self.centroids.T / np.maximum(length, 1e-12)[:, None]

    def predict(self, texts: list) -> pd.DataFrame:
        parts = [pd.DataFrame({"lang_pred": [], "score": [], "accepted": []})]
        for part in chunks(texts, rows=1024):
            cosine = self.cosines(texts[part])
            best = cosine.argmax(1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
            letters = np.array([any(map(str.isalpha, t or "")) for t in texts[part]])
            parts.append(
                pd.DataFrame(
                    {
                        "lang_pred": np.where(letters, self.languages[best], UNKNOWN),
                        "score": np.where(letters, score, 0.0),
                        "accepted": letters & (score >= self.nearest_allowed[best]),
                    }
                )
            )
        return pd.concat(parts[1:] or parts, ignore_index=True)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids by k-means on cosines; the first centres are rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(ROUNDS):
        own = (rows @ centres.T).argmax(1)
        centres = _unit(np.stack([rows[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit_languages(texts: list[str], languages: list[str], per_language: int = CENTROIDS) -> LanguageModel:
    """Cluster the texts of each language. Without any text every prediction is ``und``."""
    if not texts:
        return LanguageModel(np.ones(BINS, np.float32), np.zeros((1, BINS), np.float32), np.array([UNKNOWN], object), np.ones(1))
    counts = np.vstack([run_counts(texts[part]) for part in chunks(texts, rows=1024)])
    idf = (np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    rows, names = _unit(WEIGHT[counts] * idf), np.array(languages, object)
    centroids, owner, allowed = [], [], []
    for name in sorted(set(languages)):
        own = rows[names == name]
        centres = _cluster(own, per_language)
        cosine = own @ centres.T
        nearest = cosine.argmax(1)
        for i in range(len(centres)):
            inside = cosine[nearest == i, i]
            allowed.append(np.quantile(inside, FARTHEST) if len(inside) else 1.0)
        centroids.append(centres)
        owner += [name] * len(centres)
    return LanguageModel(idf, np.vstack(centroids), np.array(owner, object), np.array(allowed))


def train_languages(docs: DataFrame, rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` documents outside the held-out fold that have a text and a language."""
    usable = docs.where((fold_of(F.col("doc_id")) != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    sample = usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["lang"], r["text"]))
    return fit_languages([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language, cosine score and acceptance of every document.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows
    get equal predictions.
    """
    found = per_text(F.col("text"), lambda: model.predict, PREDICTION)
    held = F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held, found.alias("found")).select("doc_id", "held_out", "found.*")


@job
def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document by a model trained on the ``documents`` table itself."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, train_languages(docs))
