"""Collocations: short phrases whose words occur together more often than apart.

Phrases are counted like the n-grams of a language model that is too large for memory. Each task
sorts the phrases of a run of texts and passes on one count per phrase; the sums form a stream of
counts. That stream is merged with the phrases in order of their first words, which gives the
counts of their beginnings, and again in order of their last words for the counts of their ends.
The same merges show which phrases mostly occur inside a longer one.

A phrase can only be frequent if it is so without its first and without its last word. Phrases of
three and more words are therefore counted once the shorter ones are known, and only where these
are frequent, going by a bitmap of fixed size. A full bitmap lets more phrases through to the
count, but never fewer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import run_folder

#: Bytes as counted: A-Z as a-z, and one mark for all characters that no phrase crosses.
_MARK = b"."
_FOLD = bytes(c + 32 if 65 <= c <= 90 else _MARK[0] if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
COUNTS = "lang string, phrase string, n bigint"


#: Bits of the map of frequent phrases: 16 MB.
_SLOTS = 1 << 27
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _hashed(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of phrases that go on with a word, from the hashes of both."""
    mixed = (hashes ^ word) * _ODD
    return mixed ^ (mixed >> np.uint64(29))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class PhraseCounter:
    """Counts the phrases of one language's texts."""

    def __init__(self, lang: str):
        self.lang = _hashes([lang.encode()])
        self.codes: dict[bytes, int] = defaultdict(count().__next__)
        self.codes[_MARK]  # code 0 stands between the pieces of a text
        self.runs: list[np.ndarray] = []

    def add(self, texts: list[bytes]) -> int:
        """Take in texts; returns how many words and marks they have."""
        tokens = _MARK.join([b"", *texts, b""]).translate(_FOLD).replace(_MARK, b" . ").replace(b"\t", b" ").split(b" ")
        tokens = [t for t in tokens if t]
        self.runs.append(np.fromiter(map(self.codes.__getitem__, tokens), np.int64, len(tokens)))
        return len(tokens)

    def counts(self, lengths: range, frequent: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Phrases of the given lengths and their counts. Those of length 0 are all words, as the empty phrase.
        With ``frequent``, only phrases whose parts without the first and last word are in that map."""
        run, size = np.concatenate(self.runs), len(self.codes)
        words = pa.array(list(self.codes), pa.binary())
        if 0 in lengths:
            yield pa.array([b""], pa.binary()), np.array([np.count_nonzero(run)])
        hashes = _hashes(list(self.codes)) if frequent is not None else None
        start = np.flatnonzero(run)
        if frequent is not None:
            # where a shorter phrase starts and is frequent, and another one right after it
            shorter, hashed = lengths[0] - 1, np.broadcast_to(self.lang, len(start))
            for k in range(shorter):
                word = run[np.minimum(start + k, len(run) - 1)]  # a run ends in a mark
                start, hashed, word = start[word > 0], hashed[word > 0], word[word > 0]
                hashed = _hashed(hashed, hashes[word])
            slot = hashed % np.uint64(_SLOTS)
            found = np.zeros(len(run) + 1, bool)
            found[start[(frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]] = True
            start = np.flatnonzero(found[:-1] & found[1:])
        code = run[start]
        for length in range(1, lengths[-1] + 1):
            if length > 1:
                last = run[np.minimum(start + length - 1, len(run) - 1)]
                inside = last > 0
                start, code = start[inside], code[inside] * size + last[inside]
            keys, code, n = np.unique(code, return_inverse=True, return_counts=True)
            if length == 1:
                phrases = words.take(pa.array(keys))
            else:
                phrases = pc.binary_join_element_wise(phrases.take(pa.array(keys // size)), words.take(pa.array(keys % size)), b" ")
            if length in lengths:
                yield phrases, n


def phrase_counts(documents: DataFrame, lengths: range, frequent: np.ndarray | None = None, *, text_col: str = "text", lang_col: str = "lang", words_at_once: int = 2_000_000) -> DataFrame:
    """How often every phrase of so many words occurs in each language (lang, phrase, n), overlaps
    included. The empty phrase has the number of all words. NULL texts count as empty, and texts
    without a language as ``und``. With ``frequent``, a map by :func:`phrase_map` of phrases one
    word shorter, those that cannot be frequent are left out."""
    shipped = documents.sparkSession.sparkContext.broadcast(frequent)

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, PhraseCounter] = {}
        words = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counter in held.items():
                for phrases, n in counter.counts(lengths, shipped.value):
                    for lo in range(0, len(n), 50_000):
                        part = phrases[lo : lo + 50_000].cast(pa.string())
                        langs = pa.array([lang]).take(pa.array(np.zeros(len(part), np.int8)))
                        yield pa.RecordBatch.from_arrays([langs, part, pa.array(n[lo : lo + 50_000])], names=["lang", "phrase", "n"])
            held.clear()

        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                langs = np.array(batch.column(0)[lo : lo + 500].to_pylist(), object)
                texts = np.array([*batch.column(1)[lo : lo + 500].to_pylist(), None], object)[:-1]
                for lang in set(langs):
                    counter = held.setdefault(lang, PhraseCounter(lang))
                    words += counter.add(texts[langs == lang].tolist())
                if words >= words_at_once:
                    yield from flush()
                    words = 0
        yield from flush()

    texts = documents.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    # phrases are already counted within tasks, so they are dealt out first and added up once
    return texts.mapInArrow(count_texts, COUNTS).repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_map(phrases: DataFrame) -> np.ndarray:
    """A bitmap of (lang, phrase), packed into bytes; its size does not depend on the phrases."""

    @F.arrow_udf("bigint")
    def slot(langs: pa.Array, texts: pa.Array) -> pa.Array:
        found = []
        for lang, text in zip(langs.to_pylist(), texts.to_pylist()):
            hashed = _hashes([lang.encode()])
            for word in _hashes(text.encode().split(b" ")):
                hashed = _hashed(hashed, word)
            found.append(int(hashed[0]) % _SLOTS)
        return pa.array(found, pa.int64())

    slots = phrases.select(slot("lang", "phrase").alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    rows = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(_SLOTS // 64, "<i8")
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint8)


def collocations(
    documents: DataFrame, *, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` collocations of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two or more words that occurs ``a >= least`` times is cut in two, its parts
    occurring l and r times, and scores floor(1000000 * a * a / (l * r)) at its weakest cut. Phrases that mostly
    (``absorbed_percent`` of the time) occur inside one longer phrase are left out. n is the number of words of the
    language. Equal scores rank by a, then by phrase in byte order. An empty table gives no rows;
    repeated rows count as often as they occur.
    """
    spark = documents.sparkSession
    folder, paths = run_folder(spark, "phrase_counts"), []
    frequent = None
    for lengths in [range(0, 3), *(range(n, n + 1) for n in range(3, longest + 1))]:
        counted = phrase_counts(documents, lengths, frequent, text_col=text_col, lang_col=lang_col)
        paths.append(f"{folder}/{lengths[-1]}")
        # parts occur at least as often as their phrase, so rare phrases are never looked up
        counted.where((F.col("n") >= least) | (F.col("phrase") == "")).write.parquet(paths[-1])
        if lengths[-1] < longest:
            known = spark.read.schema(COUNTS).parquet(paths[-1])
            frequent = phrase_map(known.where(F.size(F.split("phrase", " ", -1)) == lengths[-1]))
    counts = spark.read.schema(COUNTS).parquet(*paths)

    words = F.split("phrase", " ", -1)
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.size(words).alias("_words")).where("_words > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("_words") - 1)).alias("_cut")).select(
        "*",
        F.array_join(F.slice(words, 1, F.col("_cut")), " ").alias("_start"),
        F.array_join(F.slice(words, F.col("_cut") + 1, F.col("_words")), " ").alias("_end"),
    )
    starts = counts.select("lang", F.col("phrase").alias("_start"), F.col("n").alias("l"))
    ends = counts.select("lang", F.col("phrase").alias("_end"), F.col("n").alias("r"))
    cuts = cuts.join(starts.hint("merge"), ["lang", "_start"]).join(ends.hint("merge"), ["lang", "_end"])

    whole = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.expr("div(_a2 * 1000000BD, _lr)").cast("bigint").alias("score")
    scored = cuts.withColumns({"_a2": whole("a") * whole("a"), "_lr": whole("l") * whole("r")}).select("*", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "_cut", "a", "l", "r")).alias("_weakest"))

    # a phrase inside a longer one is its start or its end without one word, or lies in one of those,
    # which then is frequent enough to leave it out as well
    mostly = lambda part: F.col("a") * 100 >= F.col(part) * absorbed_percent
    inside = F.array(
        F.when((F.col("_cut") == F.col("_words") - 1) & mostly("l"), F.col("_start")),
        F.when((F.col("_cut") == 1) & mostly("r"), F.col("_end")),
    )
    absorbed = cuts.where("_words > 2").select("lang", F.explode(F.array_compact(inside)).alias("phrase"))
    kept = weakest.join(absorbed, ["lang", "phrase"], "left_anti").select("lang", "phrase", "_weakest.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
