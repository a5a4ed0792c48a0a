"""Text quality from attention over passages.

A document is a bag of passages and only the document has a label. Every passage is encoded by its
groups of letters and by how kinds of characters follow each other, a gated attention network learns from the document labels which
passages matter, and the score is read off the attention-weighted passage representation. One
junk passage can thus decide about a document, whatever surrounds it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Character classes: blank, line end, lower case, upper case, digit, other letter, other sign,
#: then every ASCII punctuation mark on its own.
_KINDS = 7
_CLASSES = _KINDS + len(string.punctuation)
_PAIRS = (_KINDS + 1) ** 2
#: Groups of three letters are counted in this many buckets.
_GROUPS = 256
FEATURES = _CLASSES + _PAIRS + _GROUPS + 2


def _class_of(code: int) -> int:
    c = chr(code)
    if c in string.punctuation:
        return _KINDS + string.punctuation.index(c)
    return 1 if c in "\r\n" else 0 if c.isspace() else 2 if c.islower() else 3 if c.isupper() else 4 if c.isdigit() else 5 if c.isalpha() else 6


_TABLE = np.array([_class_of(c) for c in range(0x3000)], np.int64)
_IS_LETTER = np.isin(np.arange(_CLASSES), [2, 3, 5])
_LOWER = np.array([ord(chr(c).lower()[0]) for c in range(len(_TABLE))], np.uint32)


def encode_passages(text: str | None, passage_chars: int = 1000, block: int = 256) -> Iterator[np.ndarray]:
    """One feature row per passage of the whole text, in blocks of up to ``block`` passages:
    frequencies of character classes, of pairs of neighbouring kinds and of groups of three
    letters, the share of repeated words, and the mean word length.

    Passages have ``passage_chars`` characters in texts of any length; the last one takes in a rest
    of less than half a passage. NULL and empty texts have one passage of zeros.
    """
    text = text or ""
    count = max(1, round(len(text) / passage_chars))
    for lo in range(0, count, block):
        hi = min(count, lo + block)
        yield _features(text[lo * passage_chars : hi * passage_chars if hi < count else None], hi - lo, passage_chars)


def _features(text: str, count: int, size: int) -> np.ndarray:
    out = np.zeros((count, FEATURES), np.float32)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return out
    passage = np.minimum(np.arange(len(codes)) // size, count - 1)
    known = np.minimum(codes, len(_TABLE) - 1)
    kind = np.where(codes < len(_TABLE), _TABLE[known], 5)
    letter = np.where(codes < len(_TABLE), _LOWER[known], codes)
    rough = np.minimum(kind, _KINDS)
    alpha = _IS_LETTER[kind]
    whole = passage[1:] == passage[:-1]
    groups = np.flatnonzero(alpha[2:] & alpha[1:-1] & alpha[:-2] & whole[1:] & whole[:-1])
    hashed = (letter[groups] * np.uint32(0x9E3779B1) ^ letter[groups + 1] * np.uint32(0x85EBCA77) ^ letter[groups + 2] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)

    def shares(rows: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(rows * width + values, minlength=count * width).reshape(count, -1) / lengths

    lengths = np.bincount(passage, minlength=count)[:, None]
    out[:, :_CLASSES] = shares(passage, kind, _CLASSES)
    out[:, _CLASSES : _CLASSES + _PAIRS] = shares(passage[1:][whole], (rough[:-1] * (_KINDS + 1) + rough[1:])[whole], _PAIRS)
    out[:, _CLASSES + _PAIRS : -2] = shares(passage[groups], (hashed % _GROUPS).astype(np.int64), _GROUPS)
    for i in range(count):
        words = text[i * size : (i + 1) * size if i < count - 1 else None].split()
        if words:
            out[i, -2] = 1 - len(set(words)) / len(words)
            out[i, -1] = min(4.0, lengths[i, 0] / len(words) / 10)
    return np.sqrt(out)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the passage encoder, the gated attention and the document scorer."""

    weights: dict[str, np.ndarray]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores of whole texts. Of a long text only the encoded passages are held at once."""
        bags = [[_encode(self.weights, x) for x in encode_passages(t)] for t in texts]
        starts = np.cumsum([0] + [sum(map(len, b)) for b in bags[:-1]])
        return _attend(self.weights, np.concatenate([x for b in bags for x in b]), starts)["score"]


def _encode(w: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.tanh((x - w["mean"]) / w["spread"] @ w["encode"] + w["encode_bias"])


def _attend(w: dict[str, np.ndarray], hidden: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Attention over encoded passages and the scores of documents that begin at the rows ``starts``."""
    doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hidden))))
    view, gate = np.tanh(hidden @ w["view"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
    logit = (view * gate) @ w["attend"]
    weight = np.exp(logit - np.maximum.reduceat(logit, starts)[doc])
    weight /= np.add.reduceat(weight, starts)[doc]
    bag = np.add.reduceat(weight[:, None] * hidden, starts)
    score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out_bias"], -30, 30)))
    return {"doc": doc, "hidden": hidden, "view": view, "gate": gate, "weight": weight, "bag": bag, "score": score}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    f = _attend(w, _encode(w, x), starts)
    error = (f["score"] - y) / len(y)
    to_bag = error[:, None] * w["out"]
    to_weight = (to_bag[f["doc"]] * f["hidden"]).sum(1)
    to_logit = f["weight"] * (to_weight - np.add.reduceat(f["weight"] * to_weight, starts)[f["doc"]])
    to_view = to_logit[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
    to_gate = to_logit[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
    to_hidden = f["weight"][:, None] * to_bag[f["doc"]] + to_view @ w["view"].T + to_gate @ w["gate"].T
    to_encode = to_hidden * (1 - f["hidden"] ** 2)
    return {
        "encode": ((x - w["mean"]) / w["spread"]).T @ to_encode,
        "encode_bias": to_encode.sum(0),
        "view": f["hidden"].T @ to_view,
        "gate": f["hidden"].T @ to_gate,
        "attend": (f["view"] * f["gate"]).T @ to_logit,
        "out": f["bag"].T @ error,
        "out_bias": error.sum(),
    }


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, *, hidden: int = 32, epochs: int = 30, batch: int = 64, seed: int = 7) -> QualityModel:
    """Train on documents given as passage rows, with Adam. Without documents, or with labels of
    one kind only, the model gives every text the share of good labels (0.5 without any)."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES), np.float32)
    share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.5
    w: dict[str, np.ndarray] = {
        "encode": rng.normal(0, FEATURES**-0.5, (FEATURES, hidden)),
        "encode_bias": np.zeros(hidden),
        "view": rng.normal(0, hidden**-0.5, (hidden, hidden)),
        "gate": rng.normal(0, hidden**-0.5, (hidden, hidden)),
        "attend": rng.normal(0, hidden**-0.5, hidden),
        "out": np.zeros(hidden),
        "out_bias": np.array(np.log(share / (1 - share))),
    }
    fixed = {"mean": rows.mean(0), "spread": rows.std(0) + 0.01}
    if len(set(labels.tolist())) < 2:
        return QualityModel(w | fixed)
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for lo in range(0, len(order), batch):
            chosen = order[lo : lo + batch]
            sizes = [len(bags[i]) for i in chosen]
            starts = np.cumsum([0] + sizes[:-1])
            grads = _gradients(w | fixed, np.concatenate([bags[i] for i in chosen]), starts, labels[chosen])
            step += 1
            rate = 0.003 * (1 - epoch / epochs)
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(w | fixed)


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_documents: int = 10_000,
    most_passages: int = 32,
) -> QualityModel:
    """Learn from up to ``most_documents`` labelled documents, picked by a hash of their id, and from
    up to ``most_passages`` of each, spread evenly over the text.

    Labels other than 0 and 1, and labels without a document, are ignored. The texts are encoded
    where they lie; the driver gets the passage features of the picked documents only.
    """
    picked = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .where(F.col("_label").isin(0, 1))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(most_documents)
    )

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bags = (np.concatenate([x.astype(np.float16) for x in encode_passages(t)]) for t in texts)
        return pd.Series([b[:: -(-len(b) // most_passages)].tobytes() for b in bags], dtype=object)

    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    # most_documents rows of two numbers, so small enough to broadcast
    rows = texts.join(F.broadcast(picked), "_id").select("_id", "_label", encode("_text").alias("_bag")).toPandas()
    rows = rows.sort_values(["_id", "_label"])
    bags = [np.frombuffer(b, np.float16).astype(np.float32).reshape(-1, FEATURES) for b in rows["_bag"]]
    return fit_bags(bags, rows["_label"].to_numpy(dtype=np.float64))


def score_quality(documents: DataFrame, model: QualityModel, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1 of every whole text; higher is better. NULL scores
    as an empty text does."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.scores(texts.iloc[lo : lo + 256].to_list()) for lo in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return documents.withColumn(score_col, score(F.col(text_col)))
