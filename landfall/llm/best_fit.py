"""Best-fit decreasing bin packing with variable bin sizes and costs.

Based on Crainic, Perboli, Rei and Tadei, "Efficient lower bounds and heuristics for the variable cost
and size bin packing problem", 2011.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import neg

import numpy as np


def pack_bins(
    lengths: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id of each item and the capacity of each bin. ``costs`` maps capacity to cost.

    Items are processed longest first, each going to the open bin, of any size, with the tightest
    fit. If none fits, a new bin is opened with the size that has the lowest cost per unit of load
    when filled greedily from the remaining items. Finally, each bin is resized to the cheapest size
    that holds its load. Equal lengths keep their input order, and cost ties go to the smaller size.
    """
    order = np.argsort(-lengths, kind="stable")
    sorted_lengths = lengths[order].tolist()
    prefix_sums = list(accumulate(sorted_lengths, initial=0))
    sizes = sorted(costs)
    bin_ids = np.empty(len(sorted_lengths), np.int64)
    loads = []
    open_bins: list[tuple[int, int]] = []
    for index, length in enumerate(sorted_lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            candidates = sizes[bisect_left(sizes, length) :]
            free_space = min(
                candidates,
                key=lambda size: costs[size]
                / _greedy_load(size, sorted_lengths, prefix_sums, index),
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids[order[index]] = bin_id
        loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min(sizes[bisect_left(sizes, load) :], key=costs.get) for load in loads
    ]
    return bin_ids, np.array(capacities, np.int64)


def _greedy_load(
    size: int, sorted_lengths: Sequence[int], prefix_sums: Sequence[int], index: int
) -> int:
    """Return the load of a bin filled greedily with every item from ``index`` onward that still fits."""
    free_space = size
    while (index := bisect_left(sorted_lengths, -free_space, index, key=neg)) < len(
        sorted_lengths
    ):
        end = bisect_right(prefix_sums, prefix_sums[index] + free_space) - 1
        free_space = free_space - (prefix_sums[end] - prefix_sums[index])
        index = end
    return size - free_space
