"""Words, hashed word windows and their alignment, for finding near copies."""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pandas as pd

WORD = re.compile(r"[^\W_]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """A hash for each word (run of letters and digits, in lower case) of each text."""
    words = [[w.lower() for w in WORD.findall(t)] for t in texts]  # lower case can split a word
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = [w for own in words for w in own]
    return np.split(pd.util.hash_array(flat), np.cumsum([len(own) for own in words])[:-1]) if len(flat) else [np.zeros(0, np.uint64) for _ in texts]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` neighbouring words; a shorter text is one window, one without words has none."""
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        total = total * FACTOR + words[i : len(words) - size + 1 + i]
    return mixed(total)


def labelled(items: np.ndarray) -> np.ndarray:
    """Items told apart from their earlier equals, so that each occurs once."""
    order = np.argsort(items, kind="stable")
    in_order = items[order]
    first = np.concatenate([[True], in_order[1:] != in_order[:-1]])[: len(items)]
    if first.all():
        return items
    place = np.arange(len(items))
    occurrence = np.empty(len(items), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(occurrence > 0, mixed(items + occurrence * FACTOR), items)


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the longest common subsequence of two labelled sequences, with places at most ``band`` apart."""
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    order = np.argsort(at_a[near])
    at_a, at_b = at_a[near][order], at_b[near][order]
    if (np.diff(at_b) > 0).all():
        return at_a, at_b
    tails, ends, before = [], [], []
    for i, y in enumerate(at_b.tolist()):  # longest increasing run of places in b
        k = bisect_left(tails, y)
        before.append(ends[k - 1] if k else -1)
        if k == len(tails):
            tails.append(y)
            ends.append(i)
        else:
            tails[k], ends[k] = y, i
    kept, i = [], ends[-1]
    while i >= 0:
        kept.append(i)
        i = before[i]
    return at_a[kept[::-1]], at_b[kept[::-1]]
