"""Finds repeated strings of a fixed length in one block of bytes, by sorting its suffixes.

A difference cover is a set of places in every ``PERIOD`` bytes such that any two suffixes
reach covered places after the same small step. The suffixes at covered places are ranked
first; that takes a share of the memory that ranks of all would take. All suffixes are then
sorted one bucket after the other, by their first bytes, and ties that these leave are
resolved by the rank of the next covered place instead of by reading on.
"""

from __future__ import annotations

import numpy as np

PERIOD, COVER = 7, (0, 1, 3)
_BUCKET = 1 << 18


def _words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The ``PERIOD`` bytes from each place on, as numbers that sort like them."""
    eight = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    return np.ascontiguousarray(eight[at]).view(">u8")[:, 0].astype(np.uint64) >> np.uint64(8)


def _cover_ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Ranks of the covered places by their next bytes, and how many bytes that are.

    Row r holds the places COVER[r], COVER[r] + PERIOD, ...; ranks of twice the length come
    from pairs of ranks, the second one a whole number of periods further.
    """
    count = (len(data) - 8 - max(COVER)) // PERIOD
    places = np.array(COVER)[:, None] + PERIOD * np.arange(count)
    name = lambda keys: np.unique(keys, return_inverse=True)[1].reshape(keys.shape).astype(np.uint64)
    ranks, periods, wanted = name(_words(data, places.ravel()).reshape(places.shape)), 1, (length - PERIOD + 1) // PERIOD
    while periods < wanted:
        step = min(periods, wanted - periods)
        later = np.zeros_like(ranks)
        later[:, :-step] = ranks[:, step:]
        ranks, periods = name(ranks << np.uint64(32) | later), periods + step
    return ranks, periods * PERIOD


def repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each start on are also those from another start on.

    ``length`` is 14 at least, and ``data`` goes on for that many bytes after each start.
    """
    found = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return found
    data = np.concatenate([data, np.zeros(length + 16, np.uint8)])
    ranks, ranked = _cover_ranks(data, length)
    row = np.full(PERIOD, -1)
    row[list(COVER)] = range(len(COVER))
    first = _words(data, starts)
    order = np.argsort(first)
    cuts = np.flatnonzero(np.diff(first[order])) + 1  # only here may a bucket end
    at = 0
    while at < len(order):
        end = cuts[min(np.searchsorted(cuts, at + _BUCKET), len(cuts) - 1)] if len(cuts) else len(order)
        end = len(order) if end <= at else end
        bucket = order[at:end]
        at = end
        begin = np.cumsum(np.diff(first[bucket], prepend=first[bucket[0]]) != 0).astype(np.uint64) << np.uint64(32)
        for step in range(PERIOD):
            covered = row[(starts[bucket] + step) % PERIOD] >= 0
            some = bucket[covered]
            place = starts[some] + step
            key = begin[covered] | ranks[row[place % PERIOD], place // PERIOD]
            # Most suffixes differ here already; only the others are read to the end.
            by = np.argsort(key)
            same = np.diff(key[by]) == 0
            tied = by[np.append(same, False) | np.insert(same, 0, False)] if len(by) else by
            some, key = some[tied], key[tied]
            # The ranked bytes start after less than a period and end two periods before the end at most.
            keys = (_words(data, starts[some] + length - PERIOD), _words(data, starts[some] + length - 2 * PERIOD), key)
            by = np.lexsort(keys)
            same = np.logical_and.reduce([k[by[1:]] == k[by[:-1]] for k in keys])
            found[some[by[1:][same]]] = True
            found[some[by[:-1][same]]] = True
    return found
