"""Prefix-filter signatures built from token combinations.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
ascending frequency and split into groups, each with an arity k. If two sets share fewer than k of
a prefix's n tokens in a group, at least n - k + 1 of those are missing from the other set. The
prefix is extended until more tokens would be missing than the threshold allows. Two similar sets
must therefore share a full k-combination in some group, which is far more selective than sharing
a single frequent token.
"""

import math
from fractions import Fraction

import numpy as np

from bayledger.llm.arrays import splitmix64, parent_indices, concat_ranges, find_runs


def compute_prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold: Fraction,
    class_limits: tuple[int, ...],
) -> np.ndarray:
    """Return the signatures of a set of ``set_size`` tokens, of which only ``tokens`` are shared.

    The group count grows with the set size to keep the combinations per group low. Both sets in a
    pair must use the same count, so it is derived from a tier: the bit length of the smaller size.
    Each set emits signatures for every tier that a smaller match could fall in, so sets of very
    different sizes never become candidates.
    """
    order = np.lexsort((tokens, frequencies))
    tokens = tokens[order].view(np.uint64)
    classes = np.searchsorted(class_limits, frequencies[order], "right")
    min_overlap = math.ceil(threshold * set_size)
    base_prefix_length = len(tokens) - min_overlap + 1
    # Each group extends the prefix by up to k - 1 tokens. In total they may use half of the suffix.
    prefix_overhead = sum(range(len(class_limits) + 1))

    signatures = []
    for tier in range(min_overlap.bit_length(), set_size.bit_length() + 1):
        n_groups = (math.ceil(threshold * 2 ** (tier - 1)) - 1) // (2 * prefix_overhead)
        if n_groups == 0 or classes[base_prefix_length - 1] == 0:
            sums = tokens[:base_prefix_length]
        else:
            groups = classes * n_groups + (tokens % np.uint64(n_groups)).astype(
                np.int64
            )
            prefix_end = _prefix_length(groups, classes + 1, base_prefix_length)
            sums = _combination_sums(
                tokens[:prefix_end], groups[:prefix_end], classes[:prefix_end] + 1
            )
        signatures.append(splitmix64(sums + np.uint64(tier)))
    return np.concatenate(signatures).view(np.int64)


def _prefix_length(groups: np.ndarray, arities: np.ndarray, min_missing: int) -> int:
    order = np.argsort(groups, kind="stable")
    rank_in_group = np.empty(len(groups), np.int64)
    rank_in_group[order] = concat_ranges(1, find_runs(groups[order])[1])
    return int(np.searchsorted(np.cumsum(rank_in_group >= arities), min_missing)) + 1


def _combination_sums(
    tokens: np.ndarray, groups: np.ndarray, arities: np.ndarray
) -> np.ndarray:
    """Return the sum of every k-combination of tokens within each group, where k is its arity."""
    order = np.argsort(groups, kind="stable")
    tokens, arities = tokens[order], arities[order]
    starts, lengths = find_runs(groups[order])
    group_ends = np.repeat(starts + lengths, lengths)

    completed_sums = []
    last_indices = np.arange(len(tokens))
    sums = tokens
    for n_selected in range(1, arities.max() + 1):
        is_complete = arities[last_indices] == n_selected
        completed_sums.append(sums[is_complete])
        last_indices = last_indices[~is_complete]
        sums = sums[~is_complete]
        n_choices = group_ends[last_indices] - last_indices - 1
        last_indices = concat_ranges(last_indices + 1, n_choices)
        sums = sums[parent_indices(n_choices)]
        sums = sums + tokens[last_indices]
    return np.concatenate(completed_sums)
