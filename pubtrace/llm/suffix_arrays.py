"""Suffix arrays by induced sorting, with array operations instead of a loop over characters.

Suffixes are classed as smaller or larger than their successor. The substrings between leftmost smaller
suffixes are sorted first; they induce the order of all others in two linear sweeps over the alphabet's
buckets. A bucket is taken in whole runs: each run puts the suffixes one character longer into theirs.
"""

from __future__ import annotations

import numpy as np

from pubtrace.llm.words import mix


def _ordered(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order of small values, their counts, and the rank of each within its value."""
    order = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=n)
    return order, counts, np.arange(len(values)) - (np.cumsum(counts) - counts)[values[order]]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, letters: int) -> np.ndarray:
    """The order of all suffixes that follows from the given order of the leftmost smaller ones."""
    counts = np.bincount(text, minlength=letters)
    ends = np.cumsum(counts)
    starts = ends - counts
    out = np.empty(len(text), np.int64)
    heads, tails = starts.copy(), ends.copy()

    def put(done: np.ndarray, kind: bool) -> None:
        before = done[done > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            letter = text[before]
            order, counts, rank = _ordered(letter, letters)
            letter = letter[order]
            out[tails[letter] - 1 - rank if kind else heads[letter] + rank] = before[order]
            if kind:
                np.subtract(tails, counts, out=tails)
            else:
                np.add(heads, counts, out=heads)

    order, counts, _ = _ordered(text[leftmost], letters)
    seeds = np.split(leftmost[order], np.cumsum(counts)[:-1])
    out[heads[text[-1]]] = len(text) - 1  # the last suffix comes before all that begin like it
    heads[text[-1]] += 1
    for letter in range(letters):
        at = starts[letter]
        while at < heads[letter]:
            run, at = out[at:heads[letter]].copy(), heads[letter]
            put(run, False)
        put(seeds[letter], False)
    for letter in range(letters - 1, -1, -1):
        at = ends[letter]
        while tails[letter] < at:
            run, at = out[tails[letter]:at][::-1].copy(), tails[letter]
            put(run, True)
        put(out[starts[letter]:heads[letter]][::-1].copy(), True)
    return out


def _substring_names(text: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of the substring from each place to the next, equal ones sharing it; ``order`` sorts them."""
    ends = np.append(places[1:] + 1, len(text))
    width = ends - places
    value = np.zeros(len(places), np.uint64)
    left = np.arange(len(places))
    step = 0
    while len(left):
        value[left] = mix(value[left] * np.uint64(0xD1342543DE82EF95) + text[places[left] + step].astype(np.uint64) + np.uint64(1))
        step += 1
        left = left[width[left] > step]
    value[-1] ^= np.uint64(1)  # the end of the text follows it, which no other has
    index = np.searchsorted(places, order)
    names = np.empty(len(places), np.int64)
    names[index] = np.concatenate([[0], np.cumsum(value[index[1:]] != value[index[:-1]])])
    return names


def suffix_array(text: np.ndarray, letters: int, depth: int | None = None) -> np.ndarray:
    """Start of every suffix of ``text`` (numbers under ``letters``) in sorted order.

    With ``depth``, suffixes that agree in so many characters may stand in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = text.astype(np.int64 if letters > 65_536 else np.uint16)
    changes = np.flatnonzero(text[:-1] != text[1:])
    smaller = np.repeat(np.append(text[changes] < text[changes + 1], False), np.diff(np.concatenate([[-1], changes, [n - 1]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        first = _induce(text, smaller, leftmost, letters)
        chosen = np.zeros(n, bool)
        chosen[leftmost] = True
        names = _substring_names(text, leftmost, first[chosen[first]])
        # The names form a shorter text. Its suffixes are sorted by names, then by ever longer runs of them.
        length = 1
        while names.max() + 1 < len(names) and (depth is None or 2 * length < depth + 2):
            after = np.zeros(len(names), np.int64)
            after[:-length or None] = names[length:] + 1
            names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
            length *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return _induce(text, smaller, leftmost, letters)


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text``, whether its suffix shares ``length`` characters (8 or more) with the one sorted before it.

    Compared in the order of the text, eight bytes at a time; what passes the end counts as different.
    """
    padded = np.concatenate([text.astype(np.uint8), np.zeros(length + 8, np.uint8)])
    eight = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        eight |= padded[k:len(eight) + k].astype(np.uint64) << np.uint64(8 * k)
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    alive = np.flatnonzero((before >= 0) & (np.maximum(before, np.arange(len(text))) + length <= len(text)))
    for step in [*range(0, length - 8, 8), length - 8]:
        alive = alive[eight[alive + step] == eight[before[alive] + step]]
    out = np.zeros(len(text), bool)
    out[alive] = True
    return out
