"""Nearest vectors and whitening against numpy, infilling against a plain walk over the lines; all rows are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from nimbus.llm.infilling import Infilling, infilling_parts, with_infilling
from nimbus.llm.nearest_vectors import hilbert_index, nearest_vectors
from nimbus.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, rank int, score double"


def test_hilbert_curve_visits_every_cell_and_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def exact_nearest(rows, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = np.einsum("ij,j->i", vectors, np.array(v))
            out[i] = [int(ids[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return out


def found_nearest(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0, 0.0) for i, v in rows], VECTORS)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    return found


def test_nearest_vectors_with_copies_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.standard_normal(8) * rng.uniform(0.2, 3)).tolist()) for i in range(80)]
    rows += [(i, rows[3][1]) for i in range(80, 180)]  # a hundred copies
    rows += [(i, np.eye(8)[i % 8].tolist()) for i in range(180, 220)]  # equal products
    odd = [(220, None), (240, [0.0] * 8), (260, [float("nan")] * 8), (280, [1.0, None] * 4), (300, [1.0]), (None, [1.0] * 8), rows[0], (2**62 + 1, [1e-200] * 8)]
    usable = [*rows, odd[-1]]
    assert found_nearest(spark, rows + odd, k=5) == exact_nearest(usable, 5)
    assert found_nearest(spark, rows[:3], k=5) == exact_nearest(rows[:3], 5)
    assert found_nearest(spark, []) == found_nearest(spark, [(20, None)]) == {}


def test_short_windows_find_clustered_neighbours(spark):
    """Blocks far smaller than the table, and clusters that hold each question's neighbours."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((150, 16))
    vectors = np.repeat(centres, 40, axis=0) + 0.1 * rng.standard_normal((6000, 16))
    rows = list(enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()))
    found, exact = found_nearest(spark, rows, block=256), exact_nearest(rows, 20)
    assert np.mean([len(set(found[i]) & set(exact[i])) / 20 for i in exact]) >= 0.9


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))
    rows = [(i * 2**40, v.tolist(), 1, 0.0) for i, v in enumerate(vectors)]
    odd = [(1, None, 1, 0.0), (2, [1.0, None] * 6, 1, 0.0), (3, [float("inf")] * 12, 1, 0.0), (4, [1.0], 1, 0.0), (5, [], 1, 0.0)]
    found = whiten(spark.createDataFrame(rows + odd, VECTORS), 4).toPandas()
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    apart = 300 * x - x.sum(0)
    covariance = np.cov((apart / 300).T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    white = (apart / 300) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (300, 4)
    assert np.allclose(np.abs(table), np.abs(white), atol=1e-9)
    assert np.allclose(np.cov(table.T, bias=True), np.eye(4), atol=1e-9)
    assert found.groupby("vec_id")["deviation"].first().tolist() == (apart**2).sum(1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), variances[::-1][:4] / variances.sum())
    assert set(found["n"]) == {300} and found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows, whitened", [([], []), ([(1, [2.0, 3.0], 0, 0.0)], [None, None]), ([(1, [0.0, 1.0], 0, 0.0), (2, [0.0, 3.0], 0, 0.0)], [1.0, 1.0, None, None])])
def test_components_without_variance_have_no_values(spark, rows, whitened):
    found = whiten(spark.createDataFrame(rows, VECTORS)).orderBy("component").collect()
    assert [None if r["whitened"] is None else abs(r["whitened"]) for r in found] == pytest.approx(whitened)


TEXTS = ["", None, "\n", "one", "a\nb\n\nc", "é𝄞\r\n\u2028x\ny", "has <S> in it\nsecond", "<\nP>\n<", "$1 \\1\n{2}\n", "line\n" * 50_000, "x" * 300_000]


def test_infilling_cuts_lines_and_restores_texts(spark):
    rows = [(i, text, "n", -1) for i in range(12) for text in TEXTS] + [(None, "a\nb", "n", -1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, infilling_n string, n int")
    done = with_infilling(table).withColumn("parts", infilling_parts(F.col("infilling.output"), F.col("infilling.form"))).collect()
    assert len(done) == len(rows) and {r["n"] for r in done} == {-1}
    forms = set()
    for r in done:
        text, made, parts = r["text"] or "", r["infilling"], r["parts"]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        draws = hashlib.sha256(f"7:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        a, b = sorted(int(draws[i : i + 8], 16) % (len(lines) + 1) for i in (0, 8))
        assert made["n"] == len(lines)
        forms.add(made["form"])
        if made["form"] == "plain":
            assert (text == "" or "<S>" in text) and made["output"] == text and parts is None
        else:
            cut = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
            assert tuple(parts) == cut
            assert made["output"] == ("<S>{2}<P>{0}<M>{1}" if made["form"] == "spm" else "<P>{0}<S>{2}<M>{1}").format(*cut)
    assert forms == {"plain", "spm", "psm"}


def test_other_marks_and_shares(spark):
    how = Infilling(prefix="$1[", suffix="\\2[", middle="{3[", spm_percent=0, percent=50)
    table = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(200)], "doc_id long, text string")
    done = with_infilling(table, how=how).select("infilling.*", infilling_parts(F.col("infilling.output"), F.col("infilling.form"), how).alias("p")).collect()
    assert 60 < sum(r["form"] == "psm" for r in done) < 140 and all(r["form"] != "spm" for r in done)
    assert {"".join((r["p"]["prefix"], r["p"]["middle"], r["p"]["suffix"])) for r in done if r["p"]} == {"a\nb\nc\n"}
    with pytest.raises(ValueError):
        Infilling(prefix="<a", suffix="b<", middle="c")
