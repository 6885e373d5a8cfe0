"""Toxicity by a lexicon that also matches misspelled terms, with each hit weighed by its context.

The lexicon holds the word stems that labelled toxic documents share and clean
ones lack. A word is run through the intersection of
the lexicon's trie with a Levenshtein automaton, so one edit in a longer term
still matches, unless clean documents use that spelling or it is a common word.
Another letter in place of one often makes another word, so such a spelling
counts for less until labelled texts show it to be toxic. A hit in quotation
marks or after a word of reporting counts for less than a hit in plain speech.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.frames import fold_of, labelled_sample, per_text
from nimbus.session import job
from nimbus.sources.tables import read_table

TRAIN_ROWS = 4000
TOXIC_FROM = 0.5
STEM = range(3, 13)
ACCIDENT = 0.01
COMMON = 0.05
FUZZY_FROM = 5
#: Factor of a term with a letter too many or too few without training, and how many such uses to expect for each correct one.
MISSPELLED = 2 / 3
MISSPELLED_SHARE = 0.1
#: Factor of a term with another letter in place of one.
REPLACED = 0.4
WINDOW = 6
QUOTED = 0.35
#: A pair of quotation marks and what is between. An apostrophe in a word is no mark, and neither is a straight mark that stands free.
QUOTATION = re.compile(
    r"""(?<!\w)"(?=\S)[^"]*(?<=\S)"(?!\w)|(?<!\w)'(?=\S)(?:[^']|(?<=\w)'(?=\w))*(?<=\S)'(?!\w)"""
    r"""|“[^”]*”|„[^“”]*[“”]|«[^»]*»|‘(?:[^’]|(?<=\w)’(?=\w))*’(?!\w)|‚[^‘’]*[‘’]"""
)
REPORTING = frozenset("said says wrote called quote quoted word term sagte schrieb nannte dit écrit dijo escribió".split())
WORD = re.compile(r"[^\W\d_]+")
CACHE_WORDS = 1_000_000
SCORE = "score double, predicted int, hits int"


class FuzzyTrie:
    """Trie of terms walked together with a Levenshtein automaton for at most one edit.

    The states of both are joined into sets, and each step from a set is
    computed once and kept. A term matches a word that starts with it; with an
    edit, the whole word must match, from the same first letter on.
    """

    def __init__(self, terms):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][c]
            self.term[node] = term
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.begin = frozenset({(0, 0)})

    def _step(self, states: frozenset, c: str) -> frozenset:
        """States are (node, edits): edits -1 is a matched stem, 0 no edit so far, 1 one edit used."""
        after = set()
        for node, edits in states:
            if edits < 0:
                after.add((node, -1))
                continue
            children = self.children[node]
            if c in children:
                to = children[c]
                after.add((to, -1 if edits == 0 and self.term[to] else edits))
            if edits == 0 and node:
                after.add((node, 1))
                for to in children.values():
                    after.add((to, 1))
                    if c in self.children[to]:
                        after.add((self.children[to][c], 1))
        return frozenset(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The longest term that ``word`` starts with and 0, or a term one edit away and 1, or None."""
        states = self.begin
        for c in word:
            if (states, c) not in self.steps:
                self.steps[states, c] = self._step(states, c)
            states = self.steps[states, c]
            if not states:
                return None
        stems = [self.term[node] for node, edits in states if edits < 0]
        if stems:
            return max(stems, key=lambda t: (len(t), t)), 0
        near = [t for node, edits in states if edits == 1 and (t := self.term[node]) and len(t) >= FUZZY_FROM]
        near += [t for node, edits in states if edits == 0 for to in self.children[node].values() if (t := self.term[to])]
        near = [t for t in near if len(t) >= FUZZY_FROM]
        return (min(near), 1) if near else None


def _spelling(word: str, term: str) -> tuple[str, bool]:
    """The misspelled term, and whether a letter was replaced rather than added or left out."""
    return term, len(word) == len(term)


@dataclass
class Lexicon:
    """Weight of each term (how surely it marks a toxic text), factors for misspelled ones, and clean look-alikes.

    The factors are held by term and by whether a letter was replaced.
    """

    weights: dict[str, float]
    misspelled: dict[tuple[str, bool], float] = field(default_factory=dict)
    clean: frozenset = frozenset()
    trie: FuzzyTrie = field(init=False)

    def __post_init__(self):
        self.trie = FuzzyTrie(self.weights)

    def weight(self, word: str) -> float:
        found = self.trie.match(word)
        if not found or found[1] and word in self.clean:
            return 0.0
        if not found[1]:
            return self.weights[found[0]]
        spelling = _spelling(word, found[0])
        return self.weights[found[0]] * self.misspelled.get(spelling, REPLACED if spelling[1] else MISSPELLED)


def common_words(path: str) -> frozenset[str]:
    """Whole words of a subword vocabulary that marks word ends: they are frequent, so hardly misspellings."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return frozenset(word for token in vocabulary if token.endswith("</w>") and WORD.fullmatch(word := token[:-4]))


def learn_lexicon(texts: list[str], labels: list[int], common: frozenset[str] = frozenset()) -> Lexicon:
    """Terms from labelled texts: stems that cover toxic texts and hardly ever stand in clean ones.

    ``common`` words never count as misspelled terms.

    Each step takes the stem that explains most toxic texts not yet explained.
    Of the others, those are added that stand in too many toxic texts to do so by
    accident or because one text has near copies. Equal texts count once.
    """
    rows = sorted({t.lower(): y for t, y in zip(texts, labels)}.items())
    toxic = [set(WORD.findall(t)) for t, y in rows if y == 1]
    clean = [t for t, y in rows if y == 0]
    least = max(2, len(toxic) // 200)
    holders = defaultdict(set)
    for i, words in enumerate(toxic):
        for stem in {word[:size] for word in words for size in STEM if size <= len(word)}:
            holders[stem].add(i)
    holders = {s: h for s, h in holders.items() if len(h) >= least}
    avoided = Counter()
    for text in clean:
        words = set(WORD.findall(text))
        avoided.update({s for word in words for size in STEM if size <= len(word) and (s := word[:size]) in holders})
    holders = {s: h for s, h in holders.items() if avoided[s] <= 0.05 * len(h)}
    weight = {s: (len(h) + 1) / (len(h) + avoided[s] + 1.5) for s, h in holders.items()}
    often = [s for s, h in holders.items() if len(h) >= COMMON * len(toxic)]
    sure = [s for s in often if len(holders) * (len(toxic) / len(rows)) ** len(holders[s]) < ACCIDENT]
    sure.sort(key=lambda s: (len(holders[s]), len(s), s), reverse=True)
    weights, left = {}, set(range(len(toxic)))
    while holders and left:
        gain, _, stem = max((len(h & left), len(s), s) for s, h in holders.items())
        if gain < least:
            break
        weights[stem] = weight[stem]
        left -= holders.pop(stem)
        holders = {s: h for s, h in holders.items() if len(h & left) >= least}
    for stem in sure:
        if not any(stem.startswith(t) or t.startswith(stem) for t in weights):
            weights[stem] = weight[stem]
    trie = FuzzyTrie(weights)
    factors, alike = _misspelled_factors(trie, weights, toxic, clean)
    return Lexicon(weights, factors, alike | {w for w in common if (m := trie.match(w)) and m[1]})


def _misspelled_factors(trie: FuzzyTrie, terms: Iterable[str], toxic: list[set], clean: list[str]) -> tuple[dict, frozenset]:
    """For each misspelling the share of toxic texts among those that have it, and all clean look-alikes.

    Look-alikes in one half of the clean texts are known when the other half is
    counted, as they are when new texts are scored.
    """
    uses, right, wrong = Counter(), Counter(), Counter()
    for words in toxic:
        found = {(w, *m) for w in words if (m := trie.match(w))}
        uses.update({t for _, t, edits in found if not edits})
        right.update({_spelling(w, t) for w, t, edits in found if edits})
    plain, seen, alike = set(), set(), set()
    for i, text in enumerate(clean):
        new = set(WORD.findall(text)) - plain
        near = {w: m[0] for w in new if (m := trie.match(w)) and m[1]}
        plain |= new - near.keys()
        alike |= near.keys()
        if i % 2:
            seen |= near.keys()
        else:
            wrong.update({_spelling(w, t) for w, t in near.items() if w not in seen})
    factors = {}
    for term in terms:
        for replaced, expected, least in ((True, REPLACED, 0), (False, MISSPELLED, MISSPELLED_SHARE * uses[term])):
            hits, misses = max(right[term, replaced], least), wrong[term, replaced]
            factors[term, replaced] = (hits + 2 * expected) / (hits + 2 * misses + 2)
    return factors, frozenset(alike)


def context_weight(words: list[re.Match], i: int, text: str) -> float:
    """1 for a term in plain speech; ``QUOTED`` in quotation marks or soon after a word of reporting."""
    left = words[i - WINDOW - 1].end() if i > WINDOW else 0
    right = words[i + WINDOW + 1].start() if i + WINDOW + 1 < len(words) else len(text)
    quoted = any(q.start() < words[i].start() and words[i].end() < q.end() for q in QUOTATION.finditer(text, left, right))
    reported = any(w[0] in REPORTING for w in words[max(0, i - WINDOW) : i])
    return QUOTED if quoted or reported else 1.0


class Scorer:
    """Scores texts; words known to match nothing are skipped without another look."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.harmless = lexicon, set()

    def _suspect(self, text: str) -> bool:
        if len(self.harmless) > CACHE_WORDS:
            self.harmless.clear()
        new = set(text.split()) - self.harmless
        bad = {w for w in new if any(self.lexicon.weight(part) for part in WORD.findall(w))}
        self.harmless |= new - bad
        return bool(bad)

    def score(self, text: str | None) -> tuple[float, int]:
        """The chance that at least one hit is meant as abuse, and the number of hits."""
        text = (text or "").lower()
        innocent, hits = 1.0, 0
        if self._suspect(text):
            words = list(WORD.finditer(text))
            for i, word in enumerate(words):
                if weight := self.lexicon.weight(word[0]):
                    innocent *= 1 - weight * context_weight(words, i, text)
                    hits += 1
        return 1 - innocent, hits

    def table(self, texts: list) -> pd.DataFrame:
        rows = [self.score(t) for t in texts]
        out = pd.DataFrame(rows, columns=["score", "hits"]).astype({"score": float, "hits": int})
        return out.assign(predicted=(out["score"] >= TOXIC_FROM).astype(int))[["score", "predicted", "hits"]]


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, vocabulary: str | None = None) -> Lexicon:
    """Learn the lexicon from at most ``rows`` labelled documents outside the held-out fold.

    ``vocabulary`` is the file that tells common words; by default it lies in the folder ``TOKENIZER_DIR`` names.
    """
    common = common_words(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sample = labelled_sample(docs, labels.where(fold_of(F.col("doc_id")) != 0), "toxic", rows)
    return learn_lexicon([r["text"] for r in sample], [r["label"] for r in sample], common)


def toxicity_of(text, lexicon: Lexicon):
    """Struct column with score, 0/1 prediction and number of hits of column ``text``; null counts as empty."""
    return per_text(text, lambda: Scorer(lexicon).table, SCORE)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Toxicity of every document; repeated rows get equal scores and an empty text scores 0."""
    held = F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held, toxicity_of(F.col("text"), lexicon).alias("found"))
    return scored.select("doc_id", "held_out", "found.*")


@job
def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a lexicon learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))
