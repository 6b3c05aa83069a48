"""Best-fit-decreasing bin packing with a segment tree over capacities (Ding et al., 2024)."""

from collections import defaultdict

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, placing items longest first into the fullest bin that fits.

    Lengths must be between 1 and `capacity`. Equal-length items are placed in input order, and bins
    are numbered as they are opened. Each placement is O(log capacity), regardless of the bin count.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    num_bins = 0
    open_bins = OpenBins(capacity)
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        if free_capacity := open_bins.tightest(length):
            bin_ids[item] = open_bins.take(free_capacity)
        else:
            bin_ids[item], free_capacity, num_bins = num_bins, capacity, num_bins + 1
        open_bins.put(bin_ids[item], free_capacity - length)
    return bin_ids


class OpenBins:
    """Open bins indexed by free capacity.

    The segment tree has one leaf per capacity value, which stores that value if any bin has exactly
    that much free capacity and 0 otherwise. Each internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def tightest(self, length: int) -> int:
        """Return the smallest free capacity among bins that fit `length`, or 0 if none does."""
        if self._tree[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return self._tree[node]

    def take(self, free_capacity: int) -> int:
        """Remove a bin with exactly this free capacity and return its ID."""
        bin_id = self._bins[free_capacity].pop()
        if not self._bins[free_capacity]:
            self._set_leaf(free_capacity, 0)
        return bin_id

    def put(self, bin_id: int, free_capacity: int) -> None:
        """Add a bin, unless it is full."""
        if free_capacity:
            self._bins[free_capacity].append(bin_id)
            self._set_leaf(free_capacity, free_capacity)

    def _set_leaf(self, free_capacity: int, value: int) -> None:
        node = self._first_leaf + free_capacity
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])
