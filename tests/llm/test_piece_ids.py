from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reelstat.llm import piece_ids

ODD = [None, "", " ", "  ", "a ", "  a", " ▁ x", "▁", "\n", " \n ", "é́ 日本語 text", "x\x00y \x00", "🙂 👨‍👩‍👧", "<s> </s> <0x0A>", "▁▁a▁b ", "long" * 50_000]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_and_texts_equal_the_library(spark, tables, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()] + ODD + ["a b"] * 3
    rows = spark.createDataFrame([(i, t, "kept", "clash") for i, t in enumerate(texts)], "n long, text string, _in string, ids string")
    encoded = piece_ids.encode_pieces(rows, model)
    found = {r.n: r for r in piece_ids.decode_pieces(encoded, model).collect()}
    assert len(found) == len(texts) and found[0]._in == "kept"
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i].ids == ids and found[i].text == library.decode(ids)
    assert piece_ids.encode_pieces(rows.limit(0), model).count() == 0


def test_cuts_between_markers_keep_the_ids(model):
    library = SentencePieceProcessor(model_proto=model)
    encoder, rng = piece_ids.PieceEncoder(library), random.Random(3)
    assert encoder.apart
    texts = ["".join(rng.choices(["a", "b ", " ", "▁", "\n", ".", "é"], k=rng.randrange(9))) for _ in range(5000)]
    ids, counts = encoder.encode(pa.array(texts))
    whole = library.encode(texts)
    assert ids.tolist() == [i for x in whole for i in x] and counts.tolist() == list(map(len, whole))
    encoder.apart = False  # a model that has to see texts whole
    assert encoder.encode(pa.array(texts))[0].tolist() == ids.tolist()
