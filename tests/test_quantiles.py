"""The distributed exact quantile against a sort in Python, on skewed groups."""

from __future__ import annotations

import math
import random

from reelstat.operators import approx_quantiles, lower_quantile


def _lower(values, q):
    s = sorted(values)
    return s[max(math.ceil(q * len(s)), 1) - 1]


def _data(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None, "c ", "C"])
        v = None if i % 41 == 0 else rnd.choice([rnd.randint(0, 50) * 1.5, rnd.random() * 1000])
        rows.append((g, v))
    rows.append(("single", 42.0))
    rows.append(("only_null", None))
    return rows


def test_lower_quantile_matches_sort_per_group(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.01, 1.0):
        got = {r.g: (r.value, r.n) for r in lower_quantile(df, "v", q, ["g"], partitions=7).collect()}
        groups = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        assert got == {g: (_lower(vs, q), len(vs)) for g, vs in groups.items()}


def test_lower_quantile_without_groups_and_even_count(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,), (None,)], "y int")
    assert [tuple(r) for r in lower_quantile(df, "y", 0.5).collect()] == [(20, 4)]


def test_approx_quantiles_rank_error_within_one_percent(spark):
    rows = _data(n=5000, seed=3)
    df = spark.createDataFrame(rows, "g string, v double")
    out = approx_quantiles(df, "v", [0.5, 0.9], ["g"], names=["p50", "p90"]).collect()
    for r in out:
        vals = sorted(v for g, v in rows if g == r.g and v is not None)
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in vals
            below = sum(1 for v in vals if v < est)
            at_most = sum(1 for v in vals if v <= est)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n
