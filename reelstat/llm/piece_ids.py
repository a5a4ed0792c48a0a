"""SentencePiece ids of whole texts, and texts from ids.

SentencePiece writes white space as a marker. Where no piece of a model reaches across the start
of a marker, the words between markers are segmented independently of each other. Texts are then
cut before each run of markers, every distinct marked word is segmented once, and its ids are put
back in place by position. Models with other pieces, or with a normalizer that changes texts,
encode each text whole. Either way the ids are those of the library for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.id_table import Coded, IdTable, even_runs, flattened

MARKER = "▁"
#: Texts that a normalizer would change: ligatures, wide and composed letters, runs of spaces, controls.
_PROBES = ["a", " a  b ", "ﬁ Ａ é é", "x\n\ty\r z", "​﻿\x01 　", f"a{MARKER}b"]


def words_are_apart(processor) -> bool:
    """Whether the model leaves texts as they are, apart from marking white space, and none of
    its pieces continues across the start of a marker."""
    if any(processor.normalize(t) != MARKER + t.replace(" ", MARKER) for t in _PROBES):
        return False
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return not any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces)


class PieceEncoder:
    """Encodes texts with a loaded model; ``encode`` gives all ids in one array and each text's number."""

    def __init__(self, processor):
        self.processor = processor
        self.apart = words_are_apart(processor)
        self.lone_marker = [processor.piece_to_id(MARKER)]
        self.table = IdTable(self._segment)

    def _segment(self, words: pa.Array) -> Coded:
        # the library puts a marker before every text, but nothing before an empty one
        return flattened([ids or self.lone_marker for ids in self.processor.encode(words.to_pylist(), num_threads=1)])

    def encode(self, texts: pa.Array) -> Coded:
        if not self.apart:
            return flattened(self.processor.encode([text or "" for text in texts.to_pylist()], num_threads=1))
        # a space starts a new word unless a marker is before it; such spaces turn into markers
        marked = pc.replace_substring(pc.replace_substring(texts, "  ", " " + MARKER), MARKER + " ", MARKER * 2)
        marked = pc.replace_substring_regex(marked, "^ ", MARKER)
        empty = pc.equal(texts, "")
        return self.table.ids_of_texts(pc.split_pattern(pc.if_else(empty, pa.scalar(None, pa.string()), marked), " "))


def _by_batch(frame: DataFrame, kind: T.DataType, model: bytes, size: Callable, most: int, make: Callable) -> DataFrame:
    """Replace the last column by what ``make(processor)`` computes from it, for rows of ``most`` in ``size`` at once."""
    shipped, names = frame.sparkSession.sparkContext.broadcast(model), frame.columns

    def compute_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        compute = make(SentencePieceProcessor(model_proto=shipped.value))
        for batch in batches:
            for run in even_runs(size(batch.columns[-1]), most):
                piece = batch.slice(*run)
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], compute(piece.columns[-1])], names=names)

    return frame.mapInArrow(compute_all, T.StructType([*frame.schema.fields[:-1], T.StructField(names[-1], kind)]))


def encode_pieces(documents: DataFrame, model: bytes, *, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """``documents`` with the SentencePiece ids of each whole text in place of the text.

    ``model`` is the content of a model file. No begin or end ids are added. NULL counts as empty
    and gives no ids. All rows stay, repeated ones too, and so do the other columns, except one
    that has the name of the new column.
    """

    def make(processor):
        encoder = PieceEncoder(processor)

        def compute(texts: pa.Array) -> pa.Array:
            ids, counts = encoder.encode(texts)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))

        return compute

    others = [F.col(c) for c in documents.columns if c not in (text_col, out_col)]
    return _by_batch(documents.select(*others, F.col(text_col).alias(out_col)), T.ArrayType(T.IntegerType()), model, pc.binary_length, 8_000_000, make)


def decode_pieces(encoded: DataFrame, model: bytes, *, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """``encoded`` with the text that the ids stand for in column ``out_col``. NULL ids give an
    empty text; the other columns stay as in :func:`encode_pieces`."""

    def make(processor):
        def compute(ids: pa.Array) -> pa.Array:
            return pa.array(processor.decode([x or [] for x in ids.to_pylist()], num_threads=1), pa.string())

        return compute

    others = [F.col(c) for c in encoded.columns if c != out_col]
    return _by_batch(encoded.select(*others, F.col(ids_col).alias(out_col)), T.StringType(), model, pc.list_value_length, 1_000_000, make)
