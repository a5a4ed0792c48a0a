"""Operators that relate documents to each other or to a list: each is compared with a plain
version in Python on rows that the test builds."""

from __future__ import annotations

import corpus_pipeline
import datetime as dt
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import contamination, exact_copies, jaccard_join, source_mixing, token_files, url_lists

DOCS = "doc_id long, text string"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = "".join(rng.choices("xyz", k=5))
    return out


@pytest.fixture(scope="module")
def documents() -> list[tuple[int, str | None]]:
    """Made-up texts: groups of near copies at all distances, exact copies, and odd rows."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "...", "one", "One!", "two words", "long " * 50_000]
    for _ in range(12):
        base = sentence(rng, rng.randint(40, 200))
        texts += [" ".join(edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, 6, 15]))) for _ in range(rng.randint(1, 25))]
    texts += [" ".join(sentence(rng, 60)) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def plain_join(documents, threshold=0.8):
    sets = {}
    for i, text in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        n = min(5, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    links, root = Counter(), {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links.update((a, b))
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


@pytest.mark.parametrize("block", [1000, 4])
def test_similarity_join_finds_every_link(spark, documents, block):
    frame = spark.createDataFrame(documents, DOCS).withColumn("links", F.lit("clash")).withColumn("node", F.lit(1))
    found = jaccard_join.similarity_join(frame, block_documents=block, broadcast_candidates=block)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == plain_join(documents)
    kept = jaccard_join.one_of_each_class(frame, found)
    assert kept.columns == frame.columns and kept.count() == len({c for c, _ in plain_join(documents).values()})


def test_similarity_join_of_nothing(spark):
    assert jaccard_join.similarity_join(spark.createDataFrame([], DOCS)).count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    assert jaccard_join.prefix_length(24, 8, 0.8, 0.9999) == 5
    assert jaccard_join.prefix_length(24, 8, 0.8, 0.5) == 8
    with pytest.raises(ValueError):
        jaccard_join.prefix_length(2, 8, 0.5, 0.9999)


def test_prefixes_are_as_short_as_the_texts_that_met_need(spark, scratch_dir, monkeypatch):
    rng = random.Random(5)
    lengths = []
    compare = jaccard_join._compare_nodes
    monkeypatch.setattr(jaccard_join, "_compare_nodes", lambda texts, tries, folder, *a: (lengths.append(int(folder.rsplit("_")[-1])), compare(texts, tries, folder, *a)))

    def searched(most_edits):
        lengths.clear()
        base = [sentence(rng, 400) for _ in range(5)]
        rows = list(enumerate(" ".join(edited(rng, b, e)) for b in base for e in range(most_edits)))
        found = jaccard_join.similarity_join(spark.createDataFrame(rows, DOCS)).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in found} == plain_join(rows)
        return list(lengths)

    assert searched(2) == [8]  # closest texts only: whole signatures do
    assert searched(9)[-1] == 5  # some near the threshold
    assert searched(1) == [8, 5]  # nothing met, so links at the threshold are still possible


def test_connected_components_of_a_long_chain(spark, scratch_dir):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (200, 200)]
    found = jaccard_join.connected_components(spark.createDataFrame(chain, "a long, b long"), f"{scratch_dir}/c")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}


@pytest.mark.parametrize("clashing", [False, True])
def test_exact_copies(spark, clashing):
    rng = random.Random(5)
    long = " ".join(sentence(rng, 3000)) + ". "
    texts = [None, "", " \t\n\x0b\x0c\r", "a b", "ab", "a\nb ", "a b", "é", "é", long, long.replace(" ", "  "), long + "x", long * 3, "ab"]
    texts += [long[:600] + "." + c for c in "uvw"]
    identify = (lambda c: F.struct(F.length(c).alias("a"))) if clashing else exact_copies._identifier
    rows = exact_copies.exact_copy_groups(spark.createDataFrame(list(enumerate(texts)), DOCS), identify=identify).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g
    }
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert exact_copies.exact_copy_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_contamination_counts(spark):
    rng = random.Random(8)
    items = [(i, " ".join(sentence(rng, n))) for i, n in enumerate([12, 10, 30, 3, 1])] + [(5, None), (6, "?!"), (0, "extra words of a repeated item id here and there too")]
    quote = lambda i, a, b: ", ".join(items[i][1].split()[a:b]).upper()
    docs = [
        (1, f"before {quote(0, 0, 12)} after {quote(2, 5, 16)}"),
        (2, f"{quote(0, 0, 9)} only nine"),
        (3, f"{quote(3, 0, 3)} {quote(4, 0, 1)} {quote(4, 0, 1)}"),
        (4, None),
        (5, quote(1, 0, 5)),
        (6, quote(1, 5, 10)),
        (7, quote(2, 0, 30) * 500),
    ]
    frames = spark.createDataFrame(docs, DOCS).coalesce(1), spark.createDataFrame(items, "item_id long, text string")
    whole = {r.doc_id: tuple(r)[1:] for r in contamination.contamination_report(*frames).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert whole[1] == (25, 23, 2, digest("0,2"), True)
    assert whole[2] == (11, 0, 0, digest(""), False)
    assert whole[3] == (5, 5, 2, digest("3,4"), True)
    assert whole[4] == (0, 0, 0, digest(""), False)
    assert not whole[5][-1] and not whole[6][-1]  # the item runs across two documents of one block
    assert whole[7][1] > 0.9 * whole[7][0]
    sliced = contamination.contamination_report(*frames, slice_chars=100)
    assert {r.doc_id: tuple(r)[1:] for r in sliced.collect()} == whole
    assert not any(r.contaminated for r in contamination.contamination_report(frames[0], frames[1].limit(0)).collect())


@pytest.mark.parametrize("slice_chars", [20_000_000, 300])
def test_contamination_equals_a_plain_search(spark, slice_chars):
    """Made-up texts of few different words, so that windows overlap, repeat and almost match."""
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices("abc", k=n))
    items = [(str(i % 50), text(rng.choice([0, 2, 7, 10, 11, 14]))) for i in range(60)]
    docs = [(i, text(rng.choice([0, 1, 9, 30, 400]))) for i in range(60)]
    expected = {}
    for doc_id, doc in docs:
        words, hit, found = doc.split(), set(), set()
        for item_id, item in items:
            item = item.split()
            n = min(10, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == item[k : k + n]:
                        hit.update(range(at, at + n))
                        found.add(item_id)
        expected[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string")
    report = contamination.contamination_report(*frames, slice_chars=slice_chars)
    assert {r.doc_id: tuple(r)[1:] for r in report.collect()} == expected


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b x c d e"), (3, "a b x y z c d e")], DOCS)
    tests = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    found = contamination.passage_matches(docs, tests, slop=1).collect()
    assert {r.doc_id: [m.exact for m in r.matches] for r in found} == {1: [True], 2: [False], 3: []}


def test_raked_weights_meet_all_margins(spark):
    rng = random.Random(2)
    cells = spark.createDataFrame(
        [(s, l, rng.randint(1, 1000) * (50 if s == "a" else 1)) for s in ["a", "b", None] for l in ["x", "y"]] + [("b", "z", 0)],
        "source string, lang string, tokens long",
    )
    targets = {
        "source": spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "lang string, share double"),
    }
    rows = source_mixing.rake(cells, targets, tolerance=1e-6).collect()
    total = sum(r.tokens * r.weight for r in rows)
    share = lambda k, v: sum(r.tokens * r.weight for r in rows if r[k] == v) / total
    assert [share("source", v) for v in ("a", "b", None)] == pytest.approx([0.25, 0.5, 0.25], abs=1e-4)
    assert [share("lang", v) for v in ("x", "y", "z")] == pytest.approx([0.3, 0.7, 0], abs=1e-4)


def test_sample_follows_its_probabilities(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else None, 0.5) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, share double")
    mixed = source_mixing.sample_to_mix(docs, {"source": 0.0})
    sums = {r.source: r.n for r in mixed.where("kept").groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert sums["big"] / sums[None] == pytest.approx(1, abs=0.1)
    assert mixed.count() == len(rows) and mixed.where("probability > 1").count() == 0
    assert source_mixing.sample_to_mix(docs.limit(0), {"source": 0.5}).count() == 0


def test_a_tiny_source_is_kept_whole_and_thins_out_no_other(spark):
    rows = [(i, "w " * 20, "big" if i % 4 else "small") for i in range(8_000)] + [(8_000, "w " * 10, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.sample_to_mix(docs, {"source": 0.7}, keep=0.7)
    found = {r.source: r for r in mixed.groupBy("source").agg(F.avg("probability").alias("p"), F.sum("n_tokens").alias("n")).collect()}
    assert found["tiny"].p == 1
    assert sum(r.p * r.n for r in found.values()) / sum(r.n for r in found.values()) == pytest.approx(0.7, abs=1e-6)
    assert found["small"].p / found["big"].p == pytest.approx(3**0.3, rel=1e-2)
    assert mixed.where("kept").count() / len(rows) == pytest.approx(0.7, abs=0.02)
    assert source_mixing.sample_to_mix(docs, {"source": 0.7}, keep=1).where("NOT kept").count() == 0
    assert source_mixing.sample_to_mix(docs.limit(0), {"source": 0.7}, keep=0.7).count() == 0


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    entries = [
        ("spam", "Bad.example", "add", day(5)),
        ("spam", "bad.example", "add", day(5)),
        ("spam", "bad.example", "remove", day(10)),
        ("spam", "bad.example", "add", day(20)),
        ("paths", "https://ok.example/ads/", "add", day(1)),
        ("spam", "same.example", "add", day(3)),
        ("spam", "same.example", "remove", day(3)),
        ("spam", None, "add", day(1)),
        ("spam", "never.example", "add", None),
    ]
    captures = [
        ("http://www.bad.example/x", 4, []),
        ("http://www.bad.example/x", 5, ["spam"]),
        ("http://www.bad.example/x", 5, ["spam"]),
        ("http://BAD.example:80?q", 9, ["spam"]),
        ("http://bad.example", 10, []),
        ("http://bad.example", 25, ["spam"]),
        ("http://notbad.example", 25, []),
        ("http://ok.example/ads/1.html", 2, ["paths"]),
        ("http://ok.example/adsense", 2, []),
        ("http://same.example", 4, []),
        ("http://never.example", 4, []),
        ("no url", 4, []),
        (None, 4, []),
        ("http://bad.example", None, []),
    ]
    frame = spark.createDataFrame([(u, d and day(d), i) for i, (u, d, _) in enumerate(captures)], "url string, fetched_at timestamp, entry int")
    rows = url_lists.judge_captures(frame, spark.createDataFrame(entries, "list_name string, entry string, action string, listed_at timestamp"))
    assert {r.entry: (r.lists, r.blocked) for r in rows.collect()} == {i: (x, bool(x)) for i, (_, _, x) in enumerate(captures)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [None, "", "  Two  words\n", "a\x1cb c", "it's 12,5 über 中文", "<|endoftext|> x<|endoftext|>", "é ́", "Straße ÉTÉ naïve, señor. Œuvre ÿ×ø", "long words " * 30_000]
    docs = [(97 - 7 * i, t) for i, t in enumerate(texts)]
    token_files.write_token_files(spark.createDataFrame(docs, DOCS).repartition(3), f"{scratch_dir}/t", path, end_id=2)
    files = token_files.read_token_files(spark, f"{scratch_dir}/t")
    rows = files.withColumn("crc", token_files.ids_crc32(F.col("ids"))).orderBy("start").collect()
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row, (doc_id, text) in zip(rows, sorted(docs), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{scratch_dir}/t", [97, 5]).collect()] == [97]
    token_files.write_token_files(spark.createDataFrame([], DOCS), f"{scratch_dir}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_every_letter_before_a_mark_has_the_tokenizers_ids():
    """Some letters end in a combining mark once they are normalised, and tokenizers join that to a full stop."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = token_files.WordEncoder(tokenizer, 2)
    assert encoder.latin and token_files.WordEncoder.applies_to(tokenizer)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    for form in ("{}.", "a{},", "{}a.b"):
        texts = [form.format(c) for c in letters]
        whole = [e.ids + [2] for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids, lengths = encoder.encode(pa.array(texts))
        assert lengths.tolist() == list(map(len, whole)) and ids.tolist() == [i for x in whole for i in x]


def test_columns_named_like_results(spark):
    docs = spark.createDataFrame([(i, "a word", "web", "en", 5.0, "x") for i in range(9)], "doc_id long, text string, source string, lang string, weight double, kept string")
    mixed = source_mixing.sample_to_mix(docs, {"source": 1.0}, keep=1.0)
    assert mixed.where("kept").count() == 9 and mixed.columns.count("weight") == 1
    assert sorted(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()))[0] == (0, "a word", "web", "en", 5.0, "x")
    captures = spark.createDataFrame([("https://a.com/x", dt.datetime(2024, 5, 1), 1, "own")], "url string, fetched_at timestamp, entries int, lists string")
    entries = spark.createDataFrame([("spam", "a.com", "add", dt.datetime(2024, 1, 1))], "list_name string, entry string, action string, listed_at timestamp")
    row = url_lists.judge_captures(captures, entries).first()
    assert row.blocked and (row.lists, row.entries) == (["spam"], ["a.com"])


def test_contradicting_targets_give_a_warning(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    share = lambda column, rows: spark.createDataFrame(rows, f"{column} string, share double")
    with pytest.warns(UserWarning, match="contradict"):
        source_mixing.rake(cells, {"source": share("source", [("a", 0.9), ("b", 0.1)]), "lang": share("lang", [("x", 0.1), ("y", 0.9)])}, most_rounds=2)


def test_pipeline_stages(spark, scratch_dir):
    """Made up: exact and near copies, a benchmark passage and clean texts go through every stage in turn."""
    rng = random.Random(1)
    clean = {i: " ".join(rng.choices(["the", "and", "thing", "with", "cat", "other", "that", "this", "then", "there"], k=60)) for i in range(1, 9)}
    passage = " ".join(f"question{i}" for i in range(12))
    texts = {**clean, 20: clean[1], 21: clean[2] + " more", 30: clean[3][::-1] + " " + passage, 40: None}
    spark.createDataFrame([(str(1), passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in texts.items()], "doc_id long, text string, lang string, source string, extra int")
    left = lambda frame: {r.doc_id for r in frame.collect()}
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert left(known) == texts.keys() - {40}
    single = corpus_pipeline.keep_one_of_near_copies(spark, known, scratch_dir)
    assert left(single) == clean.keys() | {30}
    unseen = corpus_pipeline.drop_contaminated(spark, single, scratch_dir)
    assert left(unseen) == clean.keys() and unseen.columns == docs.columns
    mixed = corpus_pipeline.mix_sources(spark, unseen, scratch_dir)
    assert left(mixed) <= clean.keys() and mixed.columns == docs.columns
    placed = corpus_pipeline.write_tokens(spark, unseen, scratch_dir).orderBy("start").collect()
    assert [r.doc_id for r in placed] == sorted(clean) and placed[1].start == placed[0].n_tokens
