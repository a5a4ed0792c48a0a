from __future__ import annotations

import re
from collections import Counter, defaultdict

from reelstat.llm.collocations import collocations


def plain_collocations(rows, least=10, top=2000):
    """Count everything in memory and go through all cuts."""
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        scored = []
        for p, a in frequent.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_equal_a_plain_count(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = sorted(map(tuple, collocations(docs).collect()))
    assert found == plain_collocations(docs.select("lang", "text").collect()) and len(found) > 1000


def test_odd_texts(spark):
    # made up: control characters, ties, repeated rows, a language of its own for NULL
    rows = [("en", "A b c " * 12), ("en", None), (None, "A\x01b\tc;" * 11), ("x", ""), ("en", "a  b, c é\x00 É!\vA b" * 10), ("en", "z y. " * 12), ("en", "q y. " * 12)] * 2
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    assert sorted(map(tuple, collocations(docs).collect())) == plain_collocations(rows)
    assert [r["rank"] for r in collocations(docs.where("lang = 'en'"), top=2).orderBy("rank").collect()] == [1, 2]
    assert collocations(docs.limit(0)).count() == 0


def test_large_counts_are_exact(spark, monkeypatch):
    """Products of the counts pass 64 bits."""
    from reelstat.llm import collocations as module

    big = 3_000_000_000_000
    counts = [("en", "", 9 * big), ("en", "a", 2 * big + 1), ("en", "b", big + 1), ("en", "a b", big)]
    monkeypatch.setattr(module, "phrase_counts", lambda _, lengths, *__, **___: spark.createDataFrame(counts if 0 in lengths else [], module.COUNTS))
    row = collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert row.score == 10**6 * big * big // ((2 * big + 1) * (big + 1))
