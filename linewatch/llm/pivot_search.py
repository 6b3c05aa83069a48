"""Link 64-bit fingerprints within a small Hamming distance using pivot distance tables.

A pivot table holds each fingerprint's Hamming distance to many fixed reference fingerprints. By
the triangle inequality, the difference between two rows in any coordinate is a lower bound on the
distance between their fingerprints. Pairs whose largest coordinate difference exceeds the radius
are pruned, and only the remaining candidates are verified (Mico, Oncina and Vidal, 1994).

Each table is searched by a single task, so large inputs are first partitioned into cells. Pivot
distances make poor partition keys: nearly all lie within two radii of 32. Instead, the bits that
vary within an oversized cell are assigned round-robin to radius + 1 masks. Two fingerprints within
the radius match under at least one mask, so they share at least one of the smaller cells. No link
is lost, however skewed the fingerprints are.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from linewatch.sources.scratch import materialize

BITS = 64

_LOW_BITS = 0x0101010101010101
_TOP_BITS = np.uint64(0x80 * _LOW_BITS)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, pivots: int = 32, cell_rows: int = 8192
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius` bits.

    `fingerprints` must have distinct longs in `fingerprint`. Each cell emits at most one edge per
    fingerprint, so a dense cluster does not explode into all of its pairs. Neither the number of
    `pivots` (rounded up to a multiple of 8) nor `cell_rows` affects the components.
    """
    if not 0 <= radius < BITS or pivots < 1:
        raise ValueError(
            f"the radius must be from 0 to {BITS - 1}, and there must be a pivot"
        )
    pivot_points = np.random.default_rng(0).integers(
        0, 1 << BITS, -(-pivots // 8) * 8, np.uint64
    )
    cells = (
        _partition_into_cells(fingerprints, radius, cell_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(_link_cells, pivots=pivot_points, radius=radius), "a long, b long"
    )


def _partition_into_cells(
    fingerprints: DataFrame, radius: int, cell_rows: int
) -> DataFrame:
    """Return (`cell`, `fingerprint`) rows where pairs within `radius` share a bounded-size cell."""
    members = materialize(
        fingerprints.select(lit(0).cast("long").alias("cell"), "fingerprint")
    )
    leaf_cells = []
    while not (
        oversized := materialize(_find_oversized_cells(members, radius, cell_rows))
    ).isEmpty():
        leaf_cells.append(members.join(oversized, "cell", "left_anti"))
        masked = members.join(oversized, "cell").withColumn("mask", explode("masks"))
        cell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
        members = materialize(masked.select(cell.alias("cell"), "fingerprint"))
    return reduce(DataFrame.unionByName, leaf_cells, members)


def _find_oversized_cells(members: DataFrame, radius: int, cell_rows: int) -> DataFrame:
    """Return the oversized cells, each with the `masks` used to split it."""
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    cells = members.groupBy("cell").agg(
        count("*").alias("size"), varying.alias("varying")
    )
    oversized = cells.where((col("size") > cell_rows) & (bit_count("varying") > radius))

    single_bits = expr(
        f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0
    )

    def build_mask(mask_idx: Column) -> Column:
        mask_bits = F.filter(varying_bits, lambda _, i: i % (radius + 1) == mask_idx)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    mask_indices = sequence(lit(0), lit(radius))
    return oversized.select("cell", transform(mask_indices, build_mask).alias("masks"))


def _link_cells(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    for cells, signed in _iter_complete_cells(batches):
        fingerprints = signed.view(np.uint64)
        roots = np.arange(len(fingerprints))
        for left, right in iter_candidate_pairs(
            cells, compute_pivot_distances(fingerprints, pivots), radius
        ):
            within_radius = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
            )
            roots = _merge_components(roots, left[within_radius], right[within_radius])
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch({"a": signed[non_roots], "b": signed[roots[non_roots]]})


def _iter_complete_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield cells and fingerprints from batches sorted by cell, without splitting any cell."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint (row) to each pivot (column) as uint8."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots)


def iter_candidate_pairs(
    cells: np.ndarray, distances: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same cell that differ by at most `radius` in every coordinate.

    Rows are sorted by the first coordinate, so pairs that it rules out are never generated. Each
    step pairs rows at a fixed offset in that order, which keeps memory usage linear.
    """
    keys = np.unique(cells, return_inverse=True)[1] * 2 * BITS + distances[:, 0]
    order = np.argsort(keys)
    ends = np.searchsorted(keys[order], keys[order] + radius, "right")
    packed_distances = np.ascontiguousarray(distances[order].view(np.uint64).T)
    rows = np.arange(len(order))
    for step in range(1, (ends - rows).max(initial=0)):
        left = rows = rows[ends[rows] > rows + step]
        for coordinates in packed_distances:
            left = left[
                _all_bytes_within(coordinates[left], coordinates[left + step], radius)
            ]
        yield order[left], order[left + step]


def _all_bytes_within(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Compare eight coordinates at once (SWAR): a byte's top bit is cleared only by a borrow."""
    bias = _TOP_BITS + np.uint64(radius * _LOW_BITS)
    difference = left - right
    return (bias + difference) & (bias - difference) & _TOP_BITS == _TOP_BITS


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return each row's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
