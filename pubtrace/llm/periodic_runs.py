"""Find passages of a text that repeat themselves at once, such as a phrase written over and over, and fold them.

A run is a stretch of words with a smallest period that no neighbouring word continues. Two places a period apart
begin with the same words up to the run's end and have different words before them: they are a maximal pair. Maximal
pairs are listed from the intervals of a suffix array that share a prefix, from long prefixes to short. Each interval
keeps its places by the word to their left, in order, and intervals that join compare neighbours of different left
words. A pair close enough for its shared prefix is a run, whose start, length and period it gives without any
extension to the sides.

Any few words inside a run occur again in the same stretch, so words that don't are left out before sorting.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pubtrace.llm.words import Texts, mix, slices

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffixes_and_prefixes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and how many tokens each shares with the one before it (0 for the first)."""
    n = len(tokens)
    levels = [np.unique(tokens, return_inverse=True)[1].astype(np.int32)]
    length = 1
    while levels[-1].max(initial=0) < n - 1:
        rank = levels[-1].astype(np.int64)
        pair = rank * (n + 1)
        pair[:-length] += rank[length:] + 1
        levels.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
        length *= 2
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    shared = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        rank = np.append(levels[level], [-1])
        same = (rank[a] == rank[b]) & (rank[a] >= 0)
        step = same * (1 << level)
        shared[1:] += step
        a, b = np.minimum(a + step, n), np.minimum(b + step, n)
    return order, shared


def _join(one: dict, other: dict, shared: int, times: int, least: int, found: dict) -> dict:
    """Merge two intervals' places by left word; note the runs that begin at pairs of them."""
    reach = shared // (times - 1)
    if sum(map(len, one.values())) < sum(map(len, other.values())):
        one, other = other, one
    for left, places in other.items():
        for known_left, known in one.items():
            if left != known_left:
                few, many = (places, known) if len(places) < len(known) else (known, places)
                for place in few:
                    at = bisect_left(many, place)
                    for near in many[max(at - 1, 0):at + 1]:
                        period = abs(place - near)
                        if period <= reach and period + shared >= least:
                            run = min(place, near), period + shared
                            found[run] = min(period, found.get(run, period))
    for left, places in other.items():
        known = one.setdefault(left, [])
        if len(places) > 8:
            known.extend(places)
            known.sort()
        else:
            for place in places:
                insort(known, place)
    return one


def runs(tokens: np.ndarray, lefts: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` tokens and ``times`` periods.

    ``lefts`` tells the token before each one in the text, which may lie outside ``tokens``.
    """
    if not len(tokens):
        return []
    order, shared = suffixes_and_prefixes(tokens)
    shortest = _window(least, times)
    found: dict = {}
    # Intervals that share too little for any run are never entered.
    inside = np.concatenate([shared >= shortest, [False]])
    begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        places, prefix = order[begin:end + 1].tolist(), shared[begin:end + 1].tolist()
        left = lefts[places].tolist()
        waiting: list = []
        current = {left[0]: [places[0]]}
        for i in range(1, len(places)):
            while waiting and waiting[-1][0] >= prefix[i]:
                common, before = waiting.pop()
                current = _join(before, current, common, times, least, found)
            waiting.append((prefix[i], current))
            current = {left[i]: [places[i]]}
        while waiting:
            common, before = waiting.pop()
            current = _join(before, current, common, times, least, found)
    return sorted((start, length, period) for (start, length), period in found.items())


def _window(least: int, times: int) -> int:
    """A number of words such that any so many words inside a run occur again one period on or back."""
    return min(max(least, times * period) - 2 * period + 1 for period in range(1, least + 1))


def _stretches(texts: Texts, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and the stretch each belongs to. Stretches may overlap."""
    windows, first = texts.shingles(hashes, size)
    group = texts.text_of[first]
    while True:
        _, which, n = np.unique(mix(windows ^ mix(group.astype(np.uint64))), return_inverse=True, return_counts=True)
        keep = n[which] > 1
        windows, first = windows[keep], first[keep]
        new = np.ones(len(first), bool)
        new[1:] = (np.diff(first) != 1) | (np.diff(group[keep]) != 0)
        group = np.cumsum(new)
        if keep.all():
            break
    last = np.append(new[1:], True)[:len(new)]
    # Each window gives its first word, the last one of a stretch all its words.
    repeat = np.where(last, size, 1)
    offset = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    return np.repeat(first, repeat) + offset, np.repeat(group, repeat)


def _fold(texts: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, lengths, text = texts.starts[kept], (texts.ends - texts.starts)[kept], texts.text_of[kept]
    spaced = lengths + (np.append(text[1:], -1) == text)  # a text's last word has no space after it
    ends = np.cumsum(spaced)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - spaced, spaced)
    space = place == np.repeat(lengths, spaced)
    joined = np.full(len(place), 32, np.uint8)
    joined[~space] = texts.data[(np.repeat(starts, spaced) + place)[~space]]
    bounds = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(len(texts) + 1))]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)])


def _texts_runs(texts: Texts, least: int, times: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text: its number of words, its runs, and what is left after folding them."""
    hashes = texts.hashes()
    first_word = np.searchsorted(texts.text_of, np.arange(len(texts) + 1))
    places, stretch = _stretches(texts, hashes, _window(least, times))
    before = np.where(places == first_word[texts.text_of[places]], np.uint64(0), hashes[places - 1]) if len(places) else hashes[:0]
    found = runs(mix(hashes[places] ^ mix(stretch.astype(np.uint64))), before, least, times)
    start, length, period = np.array(found, np.int64).reshape(-1, 3).T
    start = places[start]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = texts.text_of[start] if len(start) else start
    dropped = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    columns = [pa.array(c) for c in (start - first_word[text], length, period)]
    listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN)))
    return pa.array(np.diff(first_word)), listed, _fold(texts, np.flatnonzero(np.cumsum(dropped)[:-1] == 0))


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``(key, n_words, runs, folded)`` of every text, a NULL text counting as empty.

    ``runs`` lists each run's first word (from 0), length and period in words, by start and period: stretches of at
    least ``least`` words and ``times`` periods (3 or more). ``folded`` is the text's words joined by one space, without
    those that a run holds after its first period. Rows are independent: repeated keys stay, and other columns are
    left out. A task's memory is bounded by its longest text.
    """
    if times < 3:
        raise ValueError("times must be at least 3")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), *_texts_runs(texts, least, times)],
                                                 names=["key", "n_words", "runs", "folded"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(docs[key], docs[text].cast("string")).mapInArrow(
        find, f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, folded string")
    return found.withColumnRenamed("key", key)
