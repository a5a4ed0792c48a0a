"""Benchmark passages inside training documents, found through a positional inverted index.

The training side is stored once as index blocks: each block holds some whole documents and,
per term, the sorted positions at which it occurs. A search takes windows of consecutive test
words, starts from the posting list of each window's rarest term in the block and intersects it
with the offset-adjusted lists of the others, so common words are only probed, never scanned. All
windows of a block are looked up together.

A document lies in exactly one block, so building and searching are both narrow: nothing is
shuffled, and a passage that a third of all documents share costs no more per document than any
other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import words_of
from reelstat.session import run_folder

INDEX_SCHEMA = "doc_ids array<bigint>, doc_ends array<int>, terms array<binary>, term_ends array<int>, positions array<int>"
MATCH_SCHEMA = "doc_id bigint, n_words bigint, matches array<struct<item_id:string,start:bigint,end:bigint,exact:boolean>>"


def build_index(
    documents: DataFrame,
    path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: set[bytes] | None = None,
    block_words: int = 1_000_000,
) -> DataFrame:
    """Write the positional index of ``documents`` to ``path`` and return it.

    A block closes once it holds ``block_words`` words; a longer document is a block of its
    own. With a ``vocabulary`` only those terms get posting lists, which loses nothing for
    searches that use no other terms. A NULL text has no words.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        ends: list[int] = []
        parts: list[np.ndarray] = []
        total = 0
        codes = {t: i for i, t in enumerate(sorted(vocabulary))} if vocabulary is not None else {}

        def close() -> pa.RecordBatch:
            code = np.concatenate(parts) if parts else np.empty(0, np.int32)
            at = np.flatnonzero(code >= 0)
            order = np.argsort(code[at], kind="stable")
            used, counts = np.unique(code[at], return_counts=True)
            names = list(codes)
            row = {
                "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "doc_ends": _one_list(np.array(ends, np.int32)),
                "terms": pa.array([[names[i] for i in used]], pa.list_(pa.binary())),
                "term_ends": _one_list(np.cumsum(counts).astype(np.int32)),
                "positions": _one_list(at[order].astype(np.int32)),
            }
            return pa.RecordBatch.from_arrays(list(row.values()), names=list(row))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = words_of(text.as_py())
                if vocabulary is None:
                    for w in words:
                        codes.setdefault(w, len(codes))
                if ids and total + len(words) > block_words:
                    yield close()
                    ids, ends, parts, total = [], [], [], 0
                    if vocabulary is None:
                        codes = {}
                        for w in words:
                            codes.setdefault(w, len(codes))
                parts.append(np.fromiter((codes.get(w, -1) for w in words), np.int32, len(words)))
                total += len(words)
                ids.append(doc_id.as_py())
                ends.append(total)
        if ids:
            yield close()

    documents.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(blocks, INDEX_SCHEMA).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _one_list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


class _Tests:
    """Windows of test items: positions in one array of term numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        numbers: dict[bytes, int] = {}
        ids: dict[str | None, int] = {}
        codes: list[np.ndarray] = []
        places: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        total = 0
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            n = min(window, len(words))
            count = len(words) - n + 1
            codes.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
            places.setdefault(n, []).append(np.arange(total, total + count, dtype=np.int32))
            owners.setdefault(n, []).append(np.full(count, ids.setdefault(item_id, len(ids)), np.int32))
            total += len(words)
        self.terms, self.items = list(numbers), pa.array(list(ids), pa.string())
        self.codes = np.concatenate(codes) if codes else np.empty(0, np.int32)
        self.windows = [(n, np.concatenate(places[n]), np.concatenate(owners[n])) for n in places]


class _Block:
    """Posting lists of one index block."""

    def __init__(self, row: dict[str, pa.Scalar], tests: _Tests):
        self.doc_ids = row["doc_ids"].values
        self.doc_ends = row["doc_ends"].values.to_numpy(zero_copy_only=False).astype(np.int64)
        positions = row["positions"].values.to_numpy(zero_copy_only=False).astype(np.int64)
        ends = row["term_ends"].values.to_numpy(zero_copy_only=False)
        counts = np.diff(ends, prepend=0)
        #: all posting lists in one sorted array: the term's number in the high half, the position in the low
        self.postings = (np.repeat(np.arange(len(ends), dtype=np.int64), counts) << 32) + positions
        here = {t: i for i, t in enumerate(row["terms"].values.to_pylist())}
        self.term = np.fromiter((here.get(t, -1) for t in tests.terms), np.int64, len(tests.terms))
        # a last entry of 0 stands for terms that the block lacks
        self.starts, self.counts = np.append(ends - counts, 0), np.append(counts, 0)

    def find(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the terms of each row of ``windows`` (term numbers of the block) occur in order: the
        row, the start position, and whether it is an exact phrase. With a ``slop`` every other
        term may lie that far from its place relative to the rarest one."""
        order = np.argsort(self.counts[windows], axis=1, kind="stable")
        rarest = windows[np.arange(len(windows)), order[:, 0]]
        counts = self.counts[rarest]
        row = np.repeat(np.arange(len(windows)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + self.starts[rarest][row]
        found = (self.postings[at] & 0xFFFFFFFF) - order[row, 0]
        exact = np.ones(len(row), bool)
        for k in order.T[1:]:
            place = (windows[row, k[row]] << 32) + found + k[row]
            near = np.minimum(np.searchsorted(self.postings, place - slop), len(self.postings) - 1)
            hit = (self.postings[near] >= place - slop) & (self.postings[near] <= place + slop)
            if slop:
                there = np.minimum(np.searchsorted(self.postings, place), len(self.postings) - 1)
                exact &= self.postings[there] == place
            row, found, exact = row[hit], found[hit], exact[hit]
        return row, found, exact

    def matches(self, tests: _Tests, slop: int, at_once: int = 2_000_000) -> pa.RecordBatch:
        """One row per document of the block with the places where test items occur in it."""
        parts = [np.empty((5, 0), np.int64)]
        for n, places, owners in tests.windows:
            for lo in range(0, len(places), 100_000):
                windows = self.term[tests.codes[places[lo : lo + 100_000, None] + np.arange(n)]]
                complete = np.flatnonzero((windows >= 0).all(axis=1))
                windows, owner = windows[complete], owners[lo + complete]
                work = np.cumsum(self.counts[windows].min(axis=1))
                cuts = np.searchsorted(work, np.arange(0, work[-1] if len(work) else 0, at_once), side="left")
                for a, b in zip(cuts, [*cuts[1:], len(windows)]):
                    row, start, exact = self.find(windows[a:b], slop)
                    doc = np.searchsorted(self.doc_ends, start, side="right")
                    first = np.append(0, self.doc_ends)[doc]
                    inside = (start >= first) & (start + n <= np.append(self.doc_ends, 0)[doc])
                    start = start - first
                    parts.append(np.stack([doc, owner[a:b][row], exact, start, start + n])[:, inside])
        doc, item, exact, start, end = np.concatenate(parts, axis=1)
        order = np.lexsort((start, exact, item, doc))
        doc, item, exact, start, end = (v[order] for v in (doc, item, exact, start, end))
        # windows of one item that touch become one span
        changes = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(exact) != 0)
        group = np.cumsum(np.append(False, changes)[: len(doc)]) << 32
        reach = np.maximum.accumulate(group + end)
        opens = np.flatnonzero(np.append(True, (group + start)[1:] > reach[:-1])[: len(doc)])
        closes = np.append(opens[1:], len(doc))[: len(opens)] - 1
        spans = pa.StructArray.from_arrays(
            [
                tests.items.take(pa.array(item[opens])),
                pa.array(start[opens]),
                pa.array((reach - group)[closes]),
                pa.array(exact[opens].astype(bool)),
            ],
            names=["item_id", "start", "end", "exact"],
        )
        per_doc = np.searchsorted(doc[opens], np.arange(len(self.doc_ends) + 1)).astype(np.int32)
        columns = [self.doc_ids, pa.array(np.diff(self.doc_ends, prepend=0)), pa.ListArray.from_arrays(pa.array(per_doc), spans)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "matches"])


def search_index(index: DataFrame, items: list[tuple[str | None, str | None]], *, window: int = 10, slop: int = 0) -> DataFrame:
    """Every indexed document with the places where test items occur in it.

    An item occurs where ``window`` consecutive words of it do; an item with fewer words counts
    as one window, one without words never occurs. ``matches`` lists word spans ``[start,
    end)``, overlapping windows of one item merged. With a ``slop`` above 0, proximity matches
    are listed too, marked ``exact = false``. ``items`` is one slice of the tests, small enough
    to ship to every task.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = _Tests(items, window)
        for batch in batches:
            for i in range(batch.num_rows):
                yield _Block({name: batch.column(name)[i] for name in batch.schema.names}, tests).matches(tests, slop)

    return index.mapInArrow(search, MATCH_SCHEMA)


def passage_matches(
    documents: DataFrame,
    tests: DataFrame,
    *,
    window: int = 10,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    slice_chars: int = 20_000_000,
) -> DataFrame:
    """Index ``documents`` once and search it for ``tests``: doc_id, n_words, matches.

    The tests are searched in slices of about ``slice_chars`` characters, so that what a task
    holds of them stays bounded however large the benchmark suite is. Tests in one slice (the
    usual case) also restrict the index to their own terms. Repeated test rows change nothing;
    rows with a NULL text match nothing; an empty table of either side gives no matches.
    """
    spark = documents.sparkSession
    tests = tests.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    total = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / slice_chars))
    parts = [tests.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == i) for i in range(slices)]
    first = [tuple(r) for r in parts[0].collect()]
    vocabulary = {w for _, text in first for w in words_of(text)} if slices == 1 else None
    index = build_index(documents, f"{run_folder(spark, 'word_index')}/blocks", id_col=id_col, text_col=text_col, vocabulary=vocabulary)
    found = search_index(index, first, window=window, slop=slop)
    if slices == 1:
        return found
    for part in parts[1:]:
        found = found.unionByName(search_index(index, [tuple(r) for r in part.collect()], window=window, slop=slop))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    )


def contamination_report(documents: DataFrame, tests: DataFrame, **options) -> DataFrame:
    """Per document how much of it test items cover: ``n_words``, ``n_hit`` (words inside any
    match), ``n_items``, ``items_sha256`` (SHA-256 of the sorted, comma-joined item ids) and
    ``contaminated``. Takes the options of :func:`passage_matches`."""
    found = passage_matches(documents, tests, **options)
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    nothing = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reach"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], so_far["reach"]), F.lit(0).cast("bigint"))
        return F.struct((so_far["words"] + new).alias("words"), F.greatest(so_far["reach"], span["end"]).alias("reach"))

    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hit = F.size("matches") > 0
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate(spans, nothing, add, lambda total: total["words"]).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        hit.alias("contaminated"),
    )
