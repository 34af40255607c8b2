"""Best-fit decreasing bin packing within a partition, and lower bounds to assess its result."""

import numpy as np

# Maximum number of steps in the staircase functions tried for the lower bound.
MAX_STEPS = 20
# Controls how many thresholds are tried; any subset of thresholds gives a valid lower bound.
MAX_THRESHOLDS = 1024


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, placing items longest first into the fullest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask, n_bins, assignments = 0, 0, []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms the lengths so that items that fit in one bin still do, so
    the transformed total also gives a lower bound. This returns the best bound over the functions
    of Fekete and Schepers (2001): the identity and the staircase functions. Each is applied after
    a threshold step that drops items shorter than the threshold and rounds items longer than
    ``capacity - threshold`` up to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    dual_functions = [sizes]
    for steps in range(1, MAX_STEPS + 1):
        level, remainder = np.divmod(sizes * (steps + 1), capacity)
        dual_functions.append(np.where(remainder == 0, sizes * steps, level * capacity))

    thresholds = np.arange(
        0, (capacity + 1) // 2 + 1, max(1, capacity // (2 * MAX_THRESHOLDS))
    )
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    n_large_items = len(lengths) - cumulative_counts[capacity + 1 - thresholds]
    best_bound = 0
    for values in dual_functions:
        cumulative_sizes = np.concatenate([[0], np.cumsum(counts * values)])
        medium_total = (
            cumulative_sizes[capacity + 1 - thresholds] - cumulative_sizes[thresholds]
        )
        best_bound = max(
            best_bound, int(np.max(n_large_items - (-medium_total // values[capacity])))
        )
    return best_bound
