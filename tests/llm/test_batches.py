"""The helpers that tasks use."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from linewatch.llm.batches import (
    iter_blocks,
    pack_ints,
    salt_duplicate_ids,
    unpack_ints,
)
from linewatch.llm.chunks import BoundedCache, WordIndex


@given(st.lists(st.binary(max_size=90)), st.integers(1, 9), st.integers(1, 200))
def test_blocks_keep_all_rows_and_do_not_depend_on_batches(texts, batch_rows, size):
    table = pa.table({"text": pa.array(texts, pa.binary())})

    def cut(batches):
        return [
            block["text"].to_pylist() for block in iter_blocks(batches, "text", size)
        ]

    blocks = cut(table.to_batches(batch_rows))
    assert blocks == cut(table.to_batches())
    assert [text for block in blocks for text in block] == texts
    assert all(block and sum(map(len, block[:-1])) < size for block in blocks)


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1))
def test_packed_integers_come_back(values):
    assert unpack_ints(pa.scalar(pack_ints(np.array(values)))).tolist() == values


def test_a_word_index_spells_its_texts_in_any_order():
    index = WordIndex.of([b"b a b", b"", b"c b a"], b" ")
    index = index.reordered(index.frequent_first())
    assert index.words.to_pylist() == [b"b", b"a", b"", b"c"]
    assert index.codes.tolist() == [0, 1, 0, 2, 3, 0, 1]
    assert index.lengths.tolist() == [3, 1, 3]


def test_a_memo_stays_small_and_right():
    lengths = BoundedCache(len, size=10_000)
    assert [lengths["x" * n] for n in range(500)] == list(range(500))
    assert len(lengths) < 20


def test_only_repeated_ids_are_salted():
    salts = salt_duplicate_ids(pa.array([1, 2, 2, None, None, 3]), block=0)
    assert salts[0] == salts[5] == 0
    assert len(set(salts)) == 5
