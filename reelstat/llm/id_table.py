"""Token ids of words that repeat: each distinct word is encoded once and looked up after that."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Token ids of several words or texts in one array, and how many each of them has.
Coded = tuple[np.ndarray, np.ndarray]


def flattened(lists: Sequence[Sequence[int]]) -> Coded:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, counts.sum()), counts


def even_runs(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Cuts rows into runs (first row, number of rows) whose sizes add up to about ``most``; a larger row may be a run of its own."""
    if len(sizes):
        ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = (np.flatnonzero(np.diff(ends // most)) + 1).tolist()
        for first, last in zip([0, *cuts], [*cuts, len(sizes)]):
            yield first, last - first


class IdTable:
    """Maps words to token ids, asking ``encode`` only for words not seen before.

    ``encode`` takes distinct words, a few thousand at a time, and returns all their ids in one
    array and how many each word has. Once the words kept have ``most_bytes`` in all, the table
    starts afresh, so its memory is bounded; the ids stay the same.
    """

    def __init__(self, encode: Callable[[pa.Array], Coded], most_bytes: int = 64_000_000):
        self.encode, self.most_bytes = encode, most_bytes
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.flat = np.zeros(0, np.int32)
        self.starts = self.counts = np.zeros(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        found = [self.encode(words[lo : lo + 5000]) for lo in range(0, len(words), 5000)]
        ids, counts = (np.concatenate(parts) for parts in zip(*found))
        self.words = pa.concat_arrays([self.words, words])
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.flat = np.concatenate([self.flat, ids])

    def ids_of(self, words: pa.Array) -> Coded:
        """The ids of all words in one array, in order, and how many each word has."""
        if self.words.nbytes > self.most_bytes:
            self._forget()
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        place = pc.index_in(distinct, value_set=self.words)
        if place.null_count:
            known = len(self.words)
            new = place.is_null().to_numpy(zero_copy_only=False)
            self._learn(distinct.filter(pa.array(new)))
            place = place.fill_null(0).to_numpy().astype(np.int64)
            place[new] = np.arange(known, len(self.words))
        at = np.asarray(place)[coded.indices.to_numpy()]
        counts = self.counts[at]
        spots = np.repeat(self.starts[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return self.flat[spots], counts

    def ids_of_texts(self, words: pa.ListArray) -> Coded:
        """The ids of texts given as lists of words, and how many each text has. NULL has none."""
        ids, counts = self.ids_of(pc.list_flatten(words))
        lengths = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(lengths)])])
