"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter n-gram is bound by multiplying its
letters' vectors, each rotated by its place, and a text is the sum of its n-grams. The sum over
all labelled texts of a language is its prototype; a text goes to the prototype with the highest
cosine.

Sums are linear, so learning needs one pass: each task adds up what its rows contribute, and the
driver gets one vector per language, however large the corpus is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_GAP = 32
_BITS = 21  # a code point fits in 21 bits, so three fit in one integer


def letter_codes(text: str | None, n: int) -> np.ndarray:
    """Code points of the lower-cased letters, each run of other characters as one blank, with
    ``n - 1`` blanks on both ends. Empty if there is no letter."""
    if not text:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = np.zeros(int(codes.max()) + 1, bool)
    seen = np.zeros(len(is_letter), bool)
    seen[codes] = True
    used = np.flatnonzero(seen)
    is_letter[used] = [chr(c).isalpha() for c in used]
    letter = is_letter[codes]
    if not letter.any():
        return np.empty(0, np.uint64)
    first, last = letter.argmax(), len(letter) - letter[::-1].argmax()
    codes, letter = np.where(letter, codes, _GAP)[first:last], letter[first:last]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    ends = np.full(n - 1, _GAP)
    return np.concatenate([ends, codes[keep], ends]).astype(np.uint64)


class GramVectors:
    """Random letter vectors and the n-gram vectors bound from them."""

    def __init__(self, size: int, n: int, seed: int, remembered: int = 30_000):
        if not 1 <= n <= 3:
            raise ValueError("n must be 1, 2 or 3")
        self.size, self.n, self.seed, self.remembered = size, n, seed, remembered
        self._letters: dict[int, np.ndarray] = {}
        self._rows: dict[int, int] = {}
        self._table = np.empty((remembered, size), np.int8)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self._letters:
            self._letters[code] = np.random.default_rng([self.seed, code]).integers(0, 2, self.size, np.int8) * 2 - 1
        return self._letters[code]

    def _bound(self, gram: int) -> np.ndarray:
        out = np.ones(self.size, np.int8)
        for place in range(self.n):
            code = gram >> _BITS * (self.n - 1 - place) & (1 << _BITS) - 1
            out = out * np.roll(self._letter(code), place)
        return out

    def of(self, grams: np.ndarray) -> np.ndarray:
        """One row per n-gram; up to ``remembered`` of them are kept between calls."""
        if len(grams) > self.remembered - len(self._rows):
            self._rows.clear()
        at = np.empty(len(grams), np.int64)
        for i, gram in enumerate(grams.tolist()):
            row = self._rows.get(gram)
            if row is None:
                row = self._rows[gram] = len(self._rows)
                self._table[row] = self._bound(gram)
            at[i] = row
        return self._table[at]

    def bundle(self, codes: np.ndarray) -> np.ndarray:
        """The sum of the n-gram vectors of a letter sequence."""
        key = np.zeros(len(codes) - self.n + 1, np.uint64)
        for k in range(self.n):
            key = key << np.uint64(_BITS) | codes[k : len(codes) - self.n + 1 + k]
        grams, counts = np.unique(key, return_counts=True)
        total = np.zeros(self.size)
        for lo in range(0, len(grams), 512):
            total += counts[lo : lo + 512].astype(np.float32) @ self.of(grams[lo : lo + 512]).astype(np.float32)
        return total


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned prototypes: one unit vector per language, and how n-gram vectors are made."""

    languages: list[str]
    prototypes: np.ndarray
    n: int
    seed: int


def learn_profiles(
    labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", n: int = 3, size: int = 1024, seed: int = 7
) -> LanguageProfiles:
    """Prototypes from every row with a language and at least one letter.

    Other rows, and all other columns, are ignored. Without any such row there are no languages,
    and every text is then predicted as undetermined.
    """

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = GramVectors(size, n, seed)
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size))
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                held, length = [], 0
                for codes in (letter_codes(t, n) for t in texts):
                    held.append(codes[n - 1 :] if held and len(codes) else codes)  # neighbours share their blanks
                    length += len(codes)
                    if length > 2_000_000:
                        totals[lang] += vectors.bundle(np.concatenate(held))
                        held, length = [], 0
                if length:
                    totals[lang] += vectors.bundle(np.concatenate(held))
        yield pd.DataFrame(
            [(lang, i, v) for lang, total in totals.items() for i, v in enumerate(total)], columns=["lang", "i", "v"]
        )

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = rows.mapInPandas(sums, "lang string, i int, v double").groupBy("lang", "i").agg(F.sum("v").alias("v")).toPandas()
    table = totals.pivot(index="lang", columns="i", values="v").sort_index() if len(totals) else pd.DataFrame()
    table = table[(table != 0).any(axis=1)] if len(table) else table
    vectors = table.to_numpy(dtype=np.float32).reshape(len(table), size if len(table) else 0)
    return LanguageProfiles(list(table.index), vectors / np.linalg.norm(vectors, axis=1, keepdims=True), n, seed)


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, *, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """``documents`` with the predicted language and its score, from the whole text alone.

    The score is the cosine with the chosen prototype, at least 0. A text that is NULL or has no
    letter gets ``und`` and 0. Equal cosines go to the first language in alphabetical order.
    """
    languages, prototypes = profiles.languages, profiles.prototypes

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = GramVectors(prototypes.shape[1], profiles.n, profiles.seed) if languages else None
        for texts in batches:
            out = []
            for text in texts:
                codes = letter_codes(text, profiles.n)
                if not len(codes) or not languages:
                    out.append((UNDETERMINED, 0.0))
                    continue
                vector = vectors.bundle(codes)
                cosines = prototypes @ vector / np.linalg.norm(vector)
                best = int(np.argmax(cosines))
                out.append((languages[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame(out, columns=["lang", "score"])

    found = documents.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({lang_col: F.col("_found.lang"), score_col: F.col("_found.score")}).drop("_found")
