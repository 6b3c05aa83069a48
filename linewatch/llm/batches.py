"""Helpers for processing Arrow record batches within a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext

# Per-row overhead added to the payload size, so that blocks of empty rows are also bounded.
_ROW_BYTES = 16


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.Table]:
    """Rebatch rows into blocks, each ending with the row at which `column` reaches `size` bytes.

    Spark sizes batches by row count, which is a poor proxy for memory when rows are documents.
    """
    buffered, remaining_bytes = [], size
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        offsets = lengths_to_offsets(row_sizes)
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.Table.from_batches([*buffered, batch[start:stop]])
            buffered, remaining_bytes, start = [], size, stop
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield rows one at a time. Intended for rows that each contain an entire block."""
    for batch in batches:
        yield from batch.to_struct_array()


def to_single_list_array(values: pa.Array) -> pa.ListArray:
    """Wrap all values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def iter_values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Lazily convert a column's values to Python objects, without copying the whole column."""
    return (value.as_py() for value in column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each item to its position."""
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation), dtype=np.int32)
    return inverse


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices, with both values and indices in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def make_stage_unique_id(local_id: int) -> int:
    """Combine a task-local ID with the partition ID to make it unique within the stage."""
    return TaskContext.get().partitionId() << 32 | local_id


def salt_duplicate_ids(ids: pa.Array, block: int) -> np.ndarray:
    """Return a salt per row: 0 if its ID is unique within the block, otherwise a random value.

    Hashing IDs with these salts avoids skew from heavily duplicated rows, while rows with unique
    IDs hash to the same partition regardless of how the input is partitioned.
    """
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    is_duplicate = np.bincount(codes)[codes] > 1
    return np.where(
        is_duplicate, np.random.default_rng(block).integers(1, 1 << 62, len(codes)), 0
    )


def pack_ints(values: np.ndarray) -> bytes:
    """Compress integers below 2**32, byte-shuffling first so that similar bytes are adjacent."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack_ints(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress integers encoded by `pack_ints`."""
    byte_planes = np.frombuffer(
        zstandard.decompress(packed.as_buffer()), np.uint8
    ).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view("<u4").ravel()
