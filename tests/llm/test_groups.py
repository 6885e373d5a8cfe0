"""Joins and groupings against brute force, on small rows made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from corpus_pipeline import keep_one_of_similar
from nimbus.llm.reply_trees import best_branches, format_turns, read_turns
from nimbus.llm.similar_texts import links_between_parts, shingle_sets, similar_text_groups
from nimbus.llm.similar_vectors import BLOCK, near_duplicate_vectors
from nimbus.llm.web_archive import read_pages, store_pages, warc_records


def smallest_reachable(ids, linked):
    part = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and part[b] < part[a]:
                    part[a], changed = part[b], True
    return part


def test_similar_texts_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    texts = {0: None, 1: "", 2: "one two", 3: "ONE two", 4: " ".join(base)}
    for i in range(5, 45):
        words = list(base)
        for at in rng.integers(0, 120, rng.integers(1, 7)):
            words[at] = f"x{i}-{at}"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * max(len(sets[a] | sets[b]), 1)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    found = {r["doc_id"]: r["component_id"] for r in similar_text_groups(docs).collect()}
    assert found == smallest_reachable(list(texts), linked)


def two_page_templates(copies):
    """Near copies of two texts that are just too different to link, and a text halfway between them."""
    words = [f"w{i}" for i in range(200)]
    other = [*words[:168], *(f"v{i}" for i in range(32))]
    halfway = [*words[:184], *other[184:]]
    texts = [" ".join([*base, f"end{i}"]) for i in range(copies) for base in (words, other)]
    return texts, " ".join(halfway)


def test_large_groups_that_are_almost_similar(spark):
    texts, halfway = two_page_templates(1000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in similar_text_groups(docs).collect()}
    assert groups == {i: i % 2 for i in range(2000)}
    docs = docs.union(spark.createDataFrame([(5000, halfway)], docs.schema))
    assert {r["component_id"] for r in similar_text_groups(docs).collect()} == {0}


def test_parts_are_joined_by_as_few_links_as_it_takes():
    texts, halfway = two_page_templates(150)
    sets = [s.view(np.int64) for s in shingle_sets([*texts, halfway])]
    part, own = np.array([*([7, -3] * 150), 9]), np.zeros(301, int)
    assert links_between_parts(sets[:-1], part[:-1], own[:-1]) == []
    links = links_between_parts(sets, part, own)
    assert len(links) == 2 and {part[i] for pair in links for i in pair} == {7, -3, 9}
    own[:300] = 1
    assert len(links_between_parts(sets, part, own)) == 2
    own[:] = np.arange(301) % 2  # each template in a slice of its own, the text between them with the first
    assert {part[i] for pair in links_between_parts(sets, part, own) for i in pair} == {-3, 9}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    vectors = np.vstack([centres[i % 12] + 0.12 * rng.standard_normal(16) for i in range(90)])
    rows = [(i, vectors[i].tolist(), i % 2) for i in range(90)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, vectors[0].tolist(), None), (93, [float("nan")] * 16, 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = lambda a, b: a != b and max(a, b) < 90 and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    part = smallest_reachable(list(range(94)), linked)
    assert {r["vec_id"]: r["component_id"] for r in found} == part
    assert {r["vec_id"]: r["n_links"] for r in found} == {a: sum(linked(a, b) for b in range(94)) for a in range(94)}


def test_texts_that_share_an_id_are_kept(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, other), (1, other), (2, other), (3, third), (4, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, other), (3, third), (None, one)], key=str)


@pytest.mark.parametrize("copies, noise", [(12, 0), (300, 0), (300, 1e-3)])
def test_neighbouring_groups_of_copies_link(spark, copies, noise):
    rng = np.random.default_rng(7)
    one, other = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    centres = np.repeat([one, 0.95 * one + np.sqrt(1 - 0.95**2) * other], copies, axis=0)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(centres + noise * rng.standard_normal(centres.shape))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(2 * copies - 1, 0)}
    assert [r["vec_id"] for r in found if r["kept"]] == [0]


@pytest.mark.parametrize("block", [BLOCK, 256])
def test_every_isolated_pair_of_many_vectors_is_found(spark, block):
    """In one comparison of all vectors, and in cells where blocks are small."""
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((30_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    one, aside = vectors[:600], rng.standard_normal((600, 64))
    aside -= (aside * one).sum(1, keepdims=True) * one
    vectors[-600:] = 0.94 * one + np.sqrt(1 - 0.94**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = pd.DataFrame({"vec_id": range(30_000), "embedding": list(vectors), "label": 1})
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(table, block).where("n_links > 0").toPandas().set_index("vec_id")
    assert (found["n_links"] == 1).all() and len(found) == 1200
    assert (found["component_id"][range(29_400, 30_000)] == range(600)).all()


def test_archive_gives_records_back(spark, scratch_dir):
    rows = [(3, "http://a.example/", "<p>é</p>"), (1, "http://b.example/", "<p>é</p>"), (2, None, None), (4, "u\nv", "\r\n\r\n")]
    stored = store_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/archive")
    pages = {r["page_id"]: r for r in read_pages(*stored).collect()}
    assert (pages[3]["record_type"], pages[3]["refers_to"]) == ("revisit", 1)
    assert {i for i in pages if pages[i]["record_type"] == "response"} == {1, 2, 4}
    for record in (bytes(r["record"]) for r in warc_records(*stored).collect()):
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert len(block) == int(fields["Content-Length"])


def test_best_branch_of_a_tree(spark):
    nodes = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", "more", 0.0)]
    nodes += [(2, 1, 9, "user", None, None)]
    table = spark.createDataFrame(nodes, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    found = sorted((r["tree_id"], r["position"], r["text"]) for r in best_branches(table).collect())
    assert found == [(1, 1, "q"), (1, 2, "good"), (1, 3, "more"), (2, 1, None)]
    assert best_branches(table.limit(0)).count() == 0


def test_control_strings_survive_formatting():
    texts = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s> \\", "", None]
    formatted, starts, ends = format_turns(["user", "assistant", "a b]", "assistant"], texts)
    assert read_turns(formatted) == list(zip(["user", "assistant", "a b]", "assistant"], [t or "" for t in texts]))
    assert len(starts) == len(ends) == 2


def test_ids_that_are_hashes_and_values_of_any_size(spark):
    """Ids near the ends of their range, and vectors whose squares leave the range of doubles."""
    high, low = 2**63 - 5, -(2**63) + 5
    near = [1.0, 0.1, 0.0]
    rows = [(high, [1e200 * x for x in near], 1), (high - 1, [1e-200 * x for x in near], 1), (low, [0.0, 0.0, 1e200], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == {high: high - 1, high - 1: high - 1, low: low}
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(high, text), (high - 1, text + " end"), (low, "alone")], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in similar_text_groups(docs).collect()}
    assert groups == {high: high - 1, high - 1: high - 1, low: low}


def test_own_columns_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, "x"), (2, "a b c", 8, "y")], "doc_id long, text string, row_key int, Row_Key_ string")
    assert [tuple(r) for r in keep_one_of_similar(spark, docs, "").collect()] == [(1, "a b c", 7, "x")]
