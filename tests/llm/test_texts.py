"""Whole-text operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from nimbus.llm import language, packing, quality, toxicity
from nimbus.llm.textblock import TextBlock
from nimbus.sources.tables import read_table

ODD_TEXTS = [None, "", "a", "\n\n", " é é é é\n é é é é", "a\r\nb\r\na\r\n", "x y z " * 40, "日本 \U0001f600 ▁ end", "w" * 30000]
SCHEMA = "doc_id long, text string, hits int, spans string"


@pytest.fixture()
def odd_docs(spark):
    """Null ids, repeated rows, a very long word, and columns that clash with results."""
    rows = [(i if i else None, t, 7, "own") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-2:], SCHEMA)


def plain_counts(text):
    words, seen, repeated = re.findall(r"[^ \t-\r]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^ \t-\r]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_rule_counts_match_plain_python():
    texts = [t or "" for t in ODD_TEXTS]
    counted = quality.text_counts(TextBlock(texts))
    assert [tuple(map(int, row)) for row in counted.to_numpy()] == [plain_counts(t) for t in texts]


def test_quality_model_tells_symbols_from_prose():
    rng = np.random.default_rng(1)
    words = ["river", "stone", "light", "house", "green", "walks", "under", "open"]
    good = [" ".join(rng.choice(words, 60)) for _ in range(60)]
    bad = [" ".join(w + "###" for w in rng.choice(words, 60)) for _ in range(60)]
    model = quality.fit_quality(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert model.probability(TextBlock(good[40:])).min() > 0.5 > model.probability(TextBlock(bad[40:])).max()


def test_common_words_are_no_misspelled_terms(spark, sf001):
    """The sentences are made up for the test."""
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    scorer = toxicity.Scorer(toxicity.train_toxicity(docs, labels))
    texts = ["The moon is bright tonight.", "her lover came", "the crown of the king", "an idiom of the language"]
    assert scorer.table(texts)["predicted"].tolist() == [0] * len(texts)


def test_control_tokens_follow_the_tokenizer_or_stay_text(spark):
    from tokenizers import Tokenizer

    text = "one <|endoftext|> two"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    path = __import__("os").path.join(__import__("os").environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.pack_documents(docs, with_ids=True).first().ids == [*expected, packing.END_ID]
    assert len(packing.pack_documents(docs, with_ids=True, control_tokens=False).first().ids) > len(expected) + 1


def test_misspelled_and_quoted_terms():
    words = "river stone light house green walks under open".split()
    texts = [f"{a} {b} {end}" for a in words for b in words for end in ("moron", "friend")]
    scorer = toxicity.Scorer(toxicity.learn_lexicon(texts, [int(t.endswith("moron")) for t in texts]))
    plain, misspelled, quoted = (scorer.score(t)[0] for t in ("you moron there", "you morron there", 'he said "moron" to her'))
    assert plain > misspelled > 0.5 > quoted > 0 == scorer.score("a kind word")[0]


def test_every_term_comes_from_the_labels():
    """The sentences are made up for the test."""
    words = "river stone light house green walks under open".split()
    pairs = [f"{a} {b}" for a in words for b in words]
    texts = [f"{p} {term}" for p in pairs for term in ("trash blockhead", "dolt blockhead", "the trash", "a clown")]
    scorer = toxicity.Scorer(toxicity.learn_lexicon(texts, [int("blockhead" in t) for t in texts]))
    found = scorer.table(["take out the trash", "a clown came", "a clownfish", "you blockhead", "you dolt"])
    assert found["predicted"].tolist() == [0, 0, 0, 1, 1]


def test_misspelled_terms_count_after_training(spark, sf001):
    """The sentences are made up for the test."""
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    scorer = toxicity.Scorer(toxicity.train_toxicity(docs, labels))
    texts = ["you morron there", "such a worthles thing", "what an iddiot", "what an idea"]
    assert scorer.table(texts)["predicted"].tolist() == [1, 1, 1, 0]


def test_only_a_pair_of_quotation_marks_quotes():
    """The sentences are made up for the test."""
    scorer = toxicity.Scorer(toxicity.Lexicon({"idiot": 0.9}))
    plain = ["you're an idiot and you don't know it", "you’re an idiot and you don’t know it", '"go" you idiot "now"', "the dogs' idiot, the cats' idiot"]
    quoted = ['"idiot" is rude', "'you're an idiot' is rude", "so “you’re an idiot” is rude", "« idiot » est impoli", "„idiot“ ist grob", "‘you’re an idiot’ is rude"]
    assert scorer.table(plain)["predicted"].tolist() == [1] * len(plain)
    assert scorer.table(quoted)["predicted"].tolist() == [0] * len(quoted)


def test_held_out_accuracy(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    found = language.identify_languages(docs, language.train_languages(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.9
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["toxic"] == r["predicted"] for r in scored]) > 0.9


def test_best_fit_never_overfills():
    lengths = np.random.default_rng(3).integers(1, 101, 2000).tolist()
    filled = Counter()
    for (window, offset), length in sorted(zip(packing.best_fit(lengths, 100), lengths)):
        assert offset == filled[window]
        filled[window] += length
    assert max(filled.values()) <= 100 and sum(lengths) / (100 * len(filled)) > 0.99


def test_packed_ids_are_the_tokenizers(odd_docs):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(odd_docs, with_ids=True).where("doc_id is not null").dropDuplicates(["doc_id", "start"]).collect()
    path = __import__("os").path.join(__import__("os").environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(ODD_TEXTS[1:], 1):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum((p["ids"] for p in pieces), []) == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
