"""Bucketed neighbour lookups and nearest-time matching against brute force on random rows."""

import random

import pandas as pd
import pytest

from nimbus.operators.nearest import nearest_match
from nimbus.operators.series import with_neighbour


def _points(seed, keys=4, n=300, span=1000):
    rng = random.Random(seed)
    seen = set()
    out = []
    while len(out) < n:
        k, t = rng.randrange(keys), rng.randrange(span)
        if (k, t) not in seen:
            seen.add((k, t))
            out.append((k, t, rng.uniform(-5, 35)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_with_neighbour_matches_sorting(spark, seed):
    pts = _points(seed)
    df = spark.createDataFrame(pts, "k long, t long, v double")
    got = {
        (r.k, r.t): (r.next_t, r.next_v, r.prev_t)
        for r in with_neighbour(with_neighbour(df, ["k"], "t", ["v"], "next", bucket=50), ["k"], "t", [], "prev", bucket=37).collect()
    }
    pdf = pd.DataFrame(pts, columns=["k", "t", "v"]).sort_values(["k", "t"])
    for _, g in pdf.groupby("k"):
        ts, vs = list(g.t), list(g.v)
        for i, t in enumerate(ts):
            nt, nv, pt = got[(g.k.iloc[0], t)]
            assert nt == (ts[i + 1] if i + 1 < len(ts) else None)
            assert nv == (vs[i + 1] if i + 1 < len(ts) else None)
            assert pt == (ts[i - 1] if i > 0 else None)


@pytest.mark.parametrize("seed", [4, 5])
def test_nearest_match_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    refs = {}
    for _ in range(200):
        refs[(rng.randrange(3), rng.randrange(2000))] = rng.uniform(0, 10)
    probes = [(i, rng.randrange(4), rng.randrange(2000)) for i in range(300)]
    ref_df = spark.createDataFrame([(k, t, v) for (k, t), v in refs.items()], "id long, t long, v double")
    probe_df = spark.createDataFrame(probes, "pid long, city long, t long")
    got = {r.pid: (r.match_t, r.match_v) for r in nearest_match(probe_df, ref_df, "city", "id", "t", "t", ["v"], tolerance=40, bucket=100).collect()}
    want = {}
    for pid, city, t in probes:
        cands = [(abs(rt - t), rt, v) for (k, rt), v in refs.items() if k == city and abs(rt - t) <= 40]
        if cands:
            _, rt, v = min(cands)
            want[pid] = (rt, v)
    assert got == want
