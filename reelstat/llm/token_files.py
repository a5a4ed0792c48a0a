"""Token ids of documents as ORC files, ready for training readers.

Files hold the documents in ascending id order. ORC stores the ids with integer run-length
encoding, keeps min/max row indexes per stride and a Bloom filter on the document id, so stripes
can be read in parallel and a lookup by id skips all others.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.id_table import Coded, IdTable, even_runs, flattened

FILE_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    This equals encoding the whole text for every tokenizer that drops white space before it
    splits (word-end vocabularies do); for others :meth:`applies_to` is false and texts are encoded
    whole.

    If the tokenizer also parts Latin letters from full stops and commas, words are told apart from
    these marks too. If it then gives every word of Latin letters one token that can only end a word,
    many such words are encoded in one go and their ids told apart by these tokens.
    """

    LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    MARKED = f"({LATIN.pattern[:-1]})([.,])"

    def __init__(self, tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.latin = self._latin_words_are_apart()
        self.table = IdTable(self._encode_new)

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _latin_words_are_apart(self) -> bool:
        alphabet = "".join(filter(self.LATIN.fullmatch, map(chr, range(256))))
        words = ["The", "don", "Straße", "internationalisation", alphabet, alphabet[::-1], *alphabet]
        alone = self._whole(words)
        endings = [".", ",", ".)", ",x"]
        marked = all(self._whole([w + end for w in words]) == [ids + self._whole([end])[0] for ids in alone] for end in endings)
        return marked and all(self.ends_word[ids].tolist() == [False] * (len(ids) - 1) + [True] for ids in alone)

    @staticmethod
    def applies_to(tokenizer) -> bool:
        ids = lambda s: tokenizer.encode(s, add_special_tokens=False).ids
        words = ["a", "The", "rain,", "in", "x1", "(été)", "don't", "--", "中文"]
        apart = all(ids(f"{gap}{a}{gap}{b}{gap}") == ids(a) + ids(b) for a in words for b in words for gap in (" ", "\n", " \n "))
        return ids("") == [] and apart

    def _encode_new(self, words: pa.Array) -> Coded:
        apart = pc.and_(pc.match_substring_regex(words, f"^{self.LATIN.pattern}$"), self.latin)
        latin = apart.to_numpy(zero_copy_only=False)
        together = words.filter(apart)
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(together), 20), len(together)], pa.int32()), together)
        ids, _ = flattened(self._whole(pc.binary_join(groups, " ").to_pylist()))
        others, counts_of_others = flattened(self._whole(words.filter(pc.invert(apart)).to_pylist()))
        counts = np.zeros(len(words), np.int64)
        counts[latin] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        counts[~latin] = counts_of_others
        merged, from_latin = np.zeros(counts.sum(), np.int32), np.repeat(latin, counts)
        merged[from_latin], merged[~from_latin] = ids, others
        return merged, counts

    def encode(self, texts: pa.Array) -> Coded:
        """All ids of ``texts`` in one array, each text closed by the end id, and their numbers."""
        texts = pc.replace_substring(texts, "\n", " ")
        if self.latin:
            texts = pc.replace_substring_regex(texts, self.MARKED, r"\1 \2")
        ids, lengths = self.table.ids_of_texts(pc.split_pattern(texts, " "))
        return np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1


def _encode_whole(tokenizer, end_id: int, texts: pa.Array) -> Coded:
    ids = [e.ids + [end_id] for e in tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
    return np.concatenate([np.array(x, np.int32) for x in ids]), np.array([len(x) for x in ids], np.int64)


def _encoder(tokenizer_json: str, end_id: int):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if WordEncoder.applies_to(tokenizer):
        return WordEncoder(tokenizer, end_id).encode
    return lambda texts: _encode_whole(tokenizer, end_id, texts)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    bytes_at_once: int = 8_000_000,
) -> None:
    """Encode every whole text and write ``path`` as ORC files in ascending document order.

    A NULL text counts as empty and yields the end id alone. Rows with equal ids are ordered by
    text; an empty table gives files without rows. Special-token strings inside a text are
    treated as the tokenizer file says.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shipped = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # made anew for each task: Python workers live on, and would keep its words in memory
        run, part, start = _encoder(shipped.value, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in even_runs(pc.binary_length(batch.column(1)), bytes_at_once):
                piece = batch.slice(*rows)
                ids, lengths = run(piece.column(1))
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(0),
                        pa.array(np.full(piece.num_rows, part, np.int32)),
                        pa.array(start + ends - lengths),
                        pa.array(lengths),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids)),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    rows = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(64 << 20))
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of written token files: doc_id, start (ids of all documents before it),
    n_tokens, ids. With ``doc_ids`` only those are read, skipping strides by index and Bloom
    filter."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_in_part"))
    # one row per file, so small enough for one task and to broadcast
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_in_part").over(before), F.lit(0)).alias("_before"))
    if doc_ids is not None:
        files = files.where(F.col("doc_id").isin(list(doc_ids)))
    return files.join(F.broadcast(parts), "part").select("doc_id", (F.col("_before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc(lists: pa.Array) -> pa.Array:
        flat = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        ends = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return crc(ids)
