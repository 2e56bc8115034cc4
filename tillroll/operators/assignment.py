"""Least-cost assignment of a few places to many applicants, with the runner-up's price.

As many applicants as possible get one place each, at the least total cost.
:func:`assign` also tells how much dearer the best different outcome would
be, so a caller can tell a clear choice from a toss-up. All work is on the
places: applicants without one only count through the cheapest of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDING = 1e-12  # smaller gains are rounding errors


@dataclass
class Assignment:
    owner: np.ndarray  # applicant of each place, -1 if it stays free
    price: np.ndarray  # what the owner costs there, 0 if free
    change: np.ndarray  # least extra cost of an equally large assignment in which the owner has another fate
    entry: np.ndarray  # extra cost, apart from its own, at which one more applicant could take the place


def _moves(applicant, place, cost, seat, price) -> np.ndarray:
    """Cost of moving someone from one place (last row: from outside) to another."""
    n = len(price)
    moves = np.full((n + 1, n + 1), np.inf)
    source = seat[applicant]
    paid = np.append(price, 0.0)[source]
    elsewhere = source != place
    np.minimum.at(moves, (source[elsewhere], place[elsewhere]), (cost - paid)[elsewhere])
    return moves


def _cheapest_chain(moves: np.ndarray, free: np.ndarray) -> list[int]:
    """Places along the cheapest chain of moves from outside to a free place; empty if there is none."""
    outside = len(free)
    total, before = moves[outside, :outside].copy(), np.full(outside, outside)
    while True:
        through = total[:, None] + moves[:outside, :outside]
        best = through.argmin(axis=0)
        least = through[best, np.arange(outside)]
        better = least < total - ROUNDING
        if not better.any():
            break
        total[better], before[better] = least[better], best[better]
    at = int(np.where(free, total, np.inf).argmin())
    if not (free[at] and np.isfinite(total[at])):
        return []
    chain = [at]
    while before[chain[-1]] != outside:
        chain.append(int(before[chain[-1]]))
    return chain


def assign(applicant: np.ndarray, place: np.ndarray, cost: np.ndarray) -> Assignment:
    """Assign places given the possible pairs; both sides are numbered from 0."""
    places, applicants = int(place.max()) + 1, int(applicant.max()) + 1
    seat = np.full(applicants, places)  # ``places`` stands for outside
    owner, price = np.full(places, -1), np.zeros(places)
    while True:
        moves = _moves(applicant, place, cost, seat, price)
        chain = _cheapest_chain(moves, owner < 0)
        if not chain:
            break
        newcomers = np.flatnonzero((place == chain[-1]) & (seat[applicant] == places))
        enters = newcomers[cost[newcomers].argmin()]
        for to, source in zip(chain, chain[1:], strict=False):
            owner[to] = owner[source]
        owner[chain[-1]] = applicant[enters]
        seat[owner[chain]] = chain
        for to in chain:
            price[to] = cost[(place == to) & (applicant == owner[to])].min()

    taken = owner >= 0
    moves[:places, places][taken] = -price[taken]  # an owner may leave for good
    moves[np.ix_(np.append(~taken, False), np.append(taken, False))] = 0.0  # filling a free place empties another
    ways = moves.copy()
    np.fill_diagonal(ways, 0.0)
    for middle in range(places + 1):
        np.minimum(ways, ways[:, middle, None] + ways[None, middle, :], out=ways)
    change = (moves[:places] + ways[:, :places].T).min(axis=1)
    return Assignment(owner, price, np.where(taken, change, np.inf), ways[:places, places])
