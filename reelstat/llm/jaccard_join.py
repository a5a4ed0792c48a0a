"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Candidates come from a MinHash LSH forest: every document has one MinHash signature per tree, and a
tree is the prefix trie of its signatures, so documents whose signatures start alike share a node.
Matching starts with whole signatures, which bring the closest texts together. The least similar
pair that met tells how far prefixes must be shortened for pairs like it to meet in some tree with
the target recall, down to the length that pairs at the threshold need; this repeats until no
shorter prefix is needed. Every candidate pair is verified on its full n-gram sets.

Documents with equal n-gram sets are joined first and go on as one. Nodes with equal members are
compared once, and a pair that meets several times is compared at its longest prefix, in the first
tree. Comparing happens inside a task, which returns a number of links and one connection per
document, never the pairs.
Large nodes are split into blocks that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.words import words_of
from reelstat.session import run_folder

_ODD = np.uint64(0x9E3779B97F4A7C15)


def ngram_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; a text of fewer words is one n-gram."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        grams = (grams ^ hashes[k : len(words) - n + 1 + k]) * _ODD
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def prefix_length(trees: int, longest: int, similarity: float, recall: float) -> int:
    """The longest signature prefix with which pairs of this ``similarity`` meet in at least one of
    the ``trees`` with probability ``recall``."""
    for length in range(longest, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError("too few trees for this recall")


class Forest:
    """MinHash signatures of ``length`` values for each of several trees."""

    def __init__(self, trees: int, length: int, seed: int):
        rng = np.random.default_rng(seed)
        self.a = rng.integers(0, 1 << 31, (trees * length, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = rng.integers(0, 1 << 32, (trees * length, 1), np.uint32)

    def signature(self, grams: np.ndarray) -> np.ndarray:
        """The signatures of all trees, one after the other."""
        x = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        for lo in range(0, len(x), 4096):
            h = x[lo : lo + 4096] * self.a + self.b
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x2C1B3C6D)
            h ^= h >> np.uint32(13)
            np.minimum(least, h.min(axis=1), out=least)
        return least.view(np.int32)


def trie_nodes(signature: str, trees: int, longest: int, length: int) -> Column:
    """The node that a document reaches in each tree after ``length`` values of its signature."""
    prefixes = [F.xxhash64(F.lit(t), F.lit(length), F.slice(signature, t * longest + 1, length)) for t in range(trees)]
    return F.array(*prefixes)


def first_meetings(nodes: np.ndarray, node: int, deeper: np.ndarray, side: np.ndarray | None = None) -> np.ndarray:
    """Which documents of a node meet here first: a symmetric boolean matrix.

    ``nodes`` holds each document's nodes per tree, ``deeper`` those at the longer prefixes compared
    before. With a ``side`` (0 or 1) per document, only pairs across the sides count.
    """
    new = ~np.eye(len(nodes), dtype=bool) if side is None else side[:, None] != side[None, :]
    tree = int(np.flatnonzero(nodes[0] == node)[0])
    for earlier in (*nodes[:, :tree].T, *deeper.T):
        new &= earlier[:, None] != earlier[None, :]
    return new


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of every two n-gram sets of a block."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(grams)) > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(count), sizes)[shared[column]]
    column = place[column[shared[column]]]
    common = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(256, 4_000_000 // count)
    for lo in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [lo, lo + width])
        part = np.zeros((count, min(width, int(shared.sum()) - lo)), np.float32)
        part[row[a:b], column[a:b] - lo] = 1
        common += part @ part.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def _least_reachable(similar: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix the first row it is connected with."""
    label = np.arange(len(similar))
    while True:
        near = np.where(similar, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the least node connected.

    Large-star and small-star steps in turn point nodes at ever smaller neighbours until nothing
    changes. Each round is written to ``folder``, so a lost executor never repeats earlier ones.
    """
    spark = edges.sparkSession
    edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/0")
    before, step = None, 0
    while True:
        now = spark.read.parquet(f"{folder}/{step}")
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct().write.parquet(f"{folder}/{step}")


def _compare_nodes(
    texts: DataFrame, tries: DataFrame, folder: str, n: int, threshold: float, block_documents: int, broadcast_candidates: int
) -> None:
    """Write the links between documents that first meet in the nodes of ``tries``: per document of a
    block its number of links, one document it is connected with, and the block's least similarity."""
    spark = texts.sparkSession
    # nodes with several members, those with the same members once and only if no deeper node has them
    nodes = (
        tries.select("doc_id", F.size("deeper").alias("compared"), F.posexplode(F.concat("deeper", "nodes")).alias("place", "node"))
        .groupBy("node")
        .agg(
            F.count("*").alias("size"),
            F.first(F.struct("place", (F.col("place") >= F.col("compared")).alias("new"))).alias("at"),
            F.bit_xor(F.xxhash64("doc_id")).alias("x"),
            F.bit_xor(F.xxhash64(F.lit("second"), "doc_id")).alias("y"),
        )
        .where("size > 1")
        .groupBy("size", "x", "y")
        .agg(F.min_by("node", "at").alias("node"), F.min_by("at.new", "at").alias("new"))
        .where("new")
        .select("node", "size")
    )
    tries.select("doc_id", F.explode("nodes").alias("node")).join(nodes, "node").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    pairs = (
        members.withColumn("blocks", F.ceil(F.col("size") / block_documents).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    candidates = members.select("doc_id").distinct()
    if candidates.count() <= broadcast_candidates:  # else their texts find them in the join below
        texts = texts.join(F.broadcast(candidates), "doc_id", "left_semi")
    placed = texts.join(pairs, "doc_id").join(tries, "doc_id")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(frames, ["node", "i", "j"]):
            if len(group) < 2:
                continue
            node, i, j = group[["node", "i", "j"]].iloc[0]
            side = group["side"].to_numpy() if i != j else None
            new = first_meetings(np.stack(group["nodes"].to_list()), node, np.stack(group["deeper"].to_list()), side)
            some = new.any(axis=1)
            if not some.any():
                continue
            group, new = group[some], new[some][:, some]
            ids = group["doc_id"].to_numpy()
            near = similarities([ngram_set(t, n) for t in group["text"]])
            similar = new & (near >= threshold - 1e-6)
            out = pd.DataFrame({"doc_id": ids, "links": similar @ group["copies"].to_numpy(), "root": ids[_least_reachable(similar)], "least": near[new].min()})
            kept = out["links"] > 0
            kept.iloc[0] = True
            yield out[kept]

    spread = placed.repartition("node", "i", "j").sortWithinPartitions("node", "i", "j", "doc_id")
    spread.mapInPandas(compare, "doc_id bigint, links bigint, root bigint, least double").write.parquet(f"{folder}/links")


def similarity_join(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    trees: int = 24,
    longest_prefix: int = 8,
    block_documents: int = 1000,
    broadcast_candidates: int = 4_000_000,
    seed: int = 7,
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    Two documents are linked if their n-gram sets have a Jaccard similarity of at least
    ``threshold``; ``n_links`` counts a document's links, copies included. Linked documents,
    directly or over others, share a class, named by its smallest id. A document without words
    (NULL, empty or signs only) has no links and its own class. Ids must be distinct integers.

    Up to ``broadcast_candidates`` ids of documents with a candidate are sent to all tasks, so that
    other documents' texts stay where they are; with more, all texts are shuffled once.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "similarity_join")
    prefix_length(trees, longest_prefix, threshold, recall)  # raises an error if no length gives this recall

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = Forest(trees, longest_prefix, seed)
        for frame in frames:
            sets = [ngram_set(t, n) for t in frame["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "set_id": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "signature": [forest.signature(s) if len(s) else None for s in sets],
                }
            )

    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    texts.mapInPandas(sketch, "doc_id bigint, set_id binary, signature array<int>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # documents with equal n-gram sets go on as the one with the smallest id
    (
        sketches.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
        .write.parquet(f"{folder}/distinct")
    )
    distinct = spark.read.parquet(f"{folder}/distinct")

    links, lengths, least = None, [], 1.0
    while not lengths or prefix_length(trees, longest_prefix, least, recall) < lengths[-1]:
        lengths.append(prefix_length(trees, longest_prefix, least, recall))
        at = f"{folder}/prefixes_{lengths[-1]}"
        tries = distinct.select(
            "doc_id",
            "copies",
            trie_nodes("signature", trees, longest_prefix, lengths[-1]).alias("nodes"),
            F.concat(F.array().cast("array<bigint>"), *(trie_nodes("signature", trees, longest_prefix, k) for k in lengths[:-1])).alias("deeper"),
        )
        _compare_nodes(texts, tries, at, n, threshold, block_documents, broadcast_candidates)
        found = spark.read.parquet(f"{at}/links")
        links = found if links is None else links.unionByName(found)
        # where nothing met, nothing tells that pairs at the threshold are absent
        least = max(threshold, links.agg(F.min("least")).first()[0] or threshold)
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), f"{folder}/components")
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    sets = (
        distinct.join(counts, "doc_id", "left")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("set_id", F.coalesce("root", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return sketches.join(sets, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Consecutive rows with equal ``keys``, across frame boundaries."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        at = frame[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1), len(frame)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and (held[-1][keys].iloc[-1].to_numpy() != at[a]).any():
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(frame.iloc[a:b])
    if held:
        yield pd.concat(held, ignore_index=True)


def one_of_each_class(documents: DataFrame, joined: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` whose id names a class of :func:`similarity_join`."""
    keep = joined.where("doc_id = class_id").select(F.col("doc_id").alias(id_col))
    return documents.join(keep, id_col, "left_semi")
