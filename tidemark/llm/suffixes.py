"""Suffix arrays of short blocks of text, built by two-stage sorting."""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the suffix that starts one byte later.

    The first later byte that differs decides; a run that reaches the end
    doesn't sort before its successor.
    """
    n = len(text)
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    at = differs[np.searchsorted(differs, np.arange(n))]
    return text[at] < text[np.minimum(at + 1, n - 1)]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successors are compared.  The others follow
    from one scan over the buckets of equal first bytes: whenever a suffix is
    reached, the one that starts a byte earlier goes to the end of its bucket.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    smaller, raw = smaller_than_next(text), text.tobytes()
    compared = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    limits = np.searchsorted(text[compared], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    order = []

    def induce(reached: np.ndarray) -> None:
        before = reached[reached > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        for group in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1):
            if len(group):
                induced[text[group[0]]].append(group)

    for byte in range(256):
        bucket, done = induced[byte], 0
        while done < len(bucket):  # the bucket grows while runs of its own byte are followed
            done += 1
            induce(bucket[done - 1])
        order += bucket
        if limits[byte] < limits[byte + 1]:
            direct = compared[limits[byte] : limits[byte + 1]]
            induce(direct)
            order.append(direct)
    return np.concatenate(order)


def repeated_starts(text: np.ndarray, candidates: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``candidates`` (a mask over positions) start a string of
    ``length`` bytes that starts at another candidate too.

    Every candidate has ``length`` bytes of text after it.
    """
    order = suffix_order(text, length)
    order = order[candidates[order]]
    repeated = np.zeros(len(text), bool)
    if len(order) < 2:
        return repeated
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    for at in range(0, len(order) - 1, 4096):  # neighbours' common prefixes, some at a time
        one, two = order[at : at + 4096], order[at + 1 : at + 4097]
        same = (strings[one[: len(two)]] == strings[two]).all(1)
        repeated[one[: len(two)][same]] = repeated[two[same]] = True
    return repeated
