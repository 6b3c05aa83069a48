"""Dictionary encoding and memoization to avoid reprocessing repeated words."""

from collections.abc import Callable, Iterable
from itertools import islice
from typing import AnyStr, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linewatch.llm.batches import invert_permutation

_CACHE_ENTRY_BYTES = 128
_TEXTS_PER_BATCH = 256


class WordIndex(NamedTuple):
    """A dictionary-encoded block of texts, with `words` as its vocabulary.

    `codes` holds the concatenated word indices of all texts, and `lengths` the word count of each.
    """

    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes], separator: bytes) -> "WordIndex":
        """Split one or more texts on `separator` and encode the words, including empty ones."""
        text_iter, split_batches = iter(texts), []
        while batch := list(islice(text_iter, _TEXTS_PER_BATCH)):
            split_batches.append(
                pc.split_pattern(pa.array(batch, pa.binary()), separator)
            )
        word_lists = pa.chunked_array(split_batches)
        encoded = pc.list_flatten(word_lists).dictionary_encode().chunks
        codes = np.concatenate([chunk.indices for chunk in encoded])
        return cls(
            encoded[-1].dictionary, codes, pc.list_value_length(word_lists).to_numpy()
        )

    def frequent_first(self, groups: np.ndarray | None = None) -> np.ndarray:
        """Return indices sorted by descending frequency, then group and word, to aid compression."""
        keys = {"rarity": -np.bincount(self.codes), "group": groups, "word": self.words}
        table = pa.table({name: key for name, key in keys.items() if key is not None})
        sort_keys = [(name, "ascending") for name in table.column_names]
        return pc.sort_indices(table, sort_keys=sort_keys).to_numpy()

    def reordered(self, order: np.ndarray) -> "WordIndex":
        """Return an equivalent index with the vocabulary reordered and the codes remapped."""
        return self._replace(
            words=self.words.take(order), codes=invert_permutation(order)[self.codes]
        )


class BoundedCache(dict):
    """A memoization cache for a string function, cleared when it exceeds about `size` bytes."""

    def __init__(self, function: Callable[[AnyStr], object], size: int = 96 << 20):
        self._function = function
        self._size = self._room = size

    def __missing__(self, key: AnyStr) -> object:
        if self._room < 0:
            self.clear()
            self._room = self._size
        self._room -= _CACHE_ENTRY_BYTES + 2 * len(key)
        result = self[key] = self._function(key)
        return result
