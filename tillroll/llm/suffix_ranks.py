"""Suffix arrays of symbol sequences by prefix doubling, with their prefix ranks.

Suffixes are first ranked by one symbol, then by two, four and so on. Only suffixes
that still share a rank are sorted again, so ordinary text is done after a few
passes. The ranks of every pass are kept: they tell in one look whether 2^h symbols
at two places are equal, which gives common prefixes, forwards or backwards.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.textarrays import runs


def prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """``ranks[h][i] == ranks[h][j]`` exactly if the 2^h symbols from i and from j are equal.

    The last ranks are all different: each is the suffix's place in the suffix array.
    The sequence must end with a symbol that occurs nowhere else.
    """
    order = np.argsort(symbols, kind="stable")
    first, count = runs(symbols[order])
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.repeat(first, count)
    ranks, size = [rank], 1
    tied = order[np.repeat(count, count) > 1]
    while len(tied):
        key = (rank[tied] << 32) | rank[tied + size]
        by_key = np.argsort(key, kind="stable")
        key, tied = key[by_key], tied[by_key]
        first, count = runs(key)
        before = rank[tied]
        group, members = runs(before)
        rank = rank.copy()
        rank[tied] = before + np.repeat(first, count) - np.repeat(group, members)
        ranks.append(rank)
        tied = tied[np.repeat(count, count) > 1]
        size *= 2
    return ranks


def suffix_array(ranks: list[np.ndarray]) -> np.ndarray:
    """Start of every suffix, in sorted order."""
    suffixes = np.empty(len(ranks[-1]), np.int64)
    suffixes[ranks[-1]] = np.arange(len(suffixes))
    return suffixes


def neighbour_prefixes(ranks: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one sorted before it; 0 for the first."""
    shared = np.zeros(len(suffixes), np.int64)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(ranks) - 2, -1, -1):
        step = (ranks[level][left] == ranks[level][right]).astype(np.int64) << level
        left, right = left + step, right + step
    shared[1:] = right - suffixes[1:]
    return shared
