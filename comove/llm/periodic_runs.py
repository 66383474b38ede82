"""Periodic runs of words: stretches that repeat the same words again and again.

Every run has a Lyndon root: the longest Lyndon word that starts at some place of its first
period, under one of two opposite orders of the words.  The first phase of Baier's suffix
sorting groups places by just these Lyndon words.  So it is run under both orders, and each
root is extended in both directions as far as its period holds.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comove.llm.common import in_rows_of, map_batches

MIX = np.uint64(0xD6E8FEB86659FD93)
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at every place.

    Groups hold places whose Lyndon words are equal as far as known, at first those with
    the same symbol.  They are taken from the highest down.  The nearest place to the left
    that belongs to a lower group takes on the word of the group, once for each place that
    points at it, and moves to a new group just above its old one.
    """
    n = len(symbols)
    length, left = [1] * n, list(range(-1, n - 1))
    members: list[list[int]] = [[] for _ in range(max(symbols, default=-1) + 1)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    group, below, done = list(symbols), list(range(-1, len(members) - 1)), [False] * n
    current = len(members) - 1
    above = list(range(1, len(members) + 1))
    while current >= 0:
        places = [p for p in members[current] if group[p] == current]
        for place in places:
            done[place] = True
        pointed: dict[int, int] = {}
        for place in places:
            at = left[place]
            while at >= 0 and done[at]:
                at = left[at]
            walk = place
            while left[walk] != at:  # later walks over these places take one step
                left[walk], walk = at, left[walk]
            if at >= 0:
                pointed[at] = pointed.get(at, 0) + 1
        if pointed:
            width, moved = length[places[0]], {}
            for place, times in pointed.items():
                length[place] += times * width
                moved.setdefault((times, group[place]), []).append(place)
            for times, old in sorted(moved, reverse=True):  # more copies of a higher word: higher group
                new = len(members)
                members.append(moved[times, old])
                for place in members[new]:
                    group[place] = new
                upper = above[old]
                below.append(old)
                above.append(upper)
                above[old] = new
                below[upper] = new
        current = below[current]
    return length


class WindowCodes:
    """64-bit codes of any window of a symbol sequence; equal windows have equal codes."""

    def __init__(self, symbols: np.ndarray):
        base = 0x9E3779B97F4A7C15
        powers = np.full(len(symbols) + 1, base, np.uint64)
        inverse = np.full(len(symbols) + 1, pow(base, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        value = symbols.astype(np.uint64) + np.uint64(1)
        value = (value ^ (value << np.uint64(29))) * MIX
        value = (value ^ (value >> np.uint64(32))) * MIX
        self.sums = np.append(np.uint64(0), np.cumsum(value * np.cumprod(powers)[:-1]))

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from ``a`` and ``b`` (``a`` < ``b``) on are equal, or before them."""
        low, high = np.zeros(len(a), np.int64), (len(self.sums) - 1 - b if forward else a).astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            x, y = (a, b) if forward else (a - middle, b - middle)
            same = self.of(x, middle) == self.of(y, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_runs(symbols: np.ndarray, least: int, times: int) -> np.ndarray:
    """All runs with at least ``least`` symbols and ``times`` periods as rows (start, length, period).

    ``times`` is 2 or more.  A run's period is its smallest one, and no symbol next to it continues it.
    """
    if len(symbols) < max(least, times):
        return np.zeros((0, 3), np.int64)
    codes, found = WindowCodes(symbols), []
    ranks = np.unique(symbols, return_inverse=True)[1]
    for order in (ranks, ranks.max() - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        # A root in the first period of a run is followed by times - 2 more copies at least.
        start = np.flatnonzero(np.arange(len(period)) + (times - 1) * period <= len(period))
        period = period[start]
        again = codes.of(start, (times - 2) * period) == codes.of(start + period, (times - 2) * period)
        start, period = start[again], period[again]
        before = codes.common(start, start + period, forward=False)
        after = codes.common(start, start + period, forward=True)
        found.append(np.stack([start - before, before + after + period, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(least, times * runs[:, 2])]


def repeating_parts(symbols: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Which symbols lie in a stretch of ``window`` symbols that its owner has elsewhere, too."""
    covered = np.zeros(len(symbols) + 1, np.int64)
    if len(symbols) >= window:
        start = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :])
        code = WindowCodes(symbols).of(start, window) ^ (owner[start].astype(np.uint64) * MIX)
        order = np.argsort(code)
        again = start[order[:-1][same := np.diff(code[order]) == 0]], start[order[1:][same]]
        again = np.unique(np.concatenate(again))
        np.add.at(covered, again, 1)
        np.add.at(covered, again + window, -1)
    return np.cumsum(covered)[:-1] > 0


def runs_of_texts(texts: list[list[bytes]], least: int, times: int) -> list[np.ndarray]:
    """The runs of every list of words.

    A run of n words with period p holds n - p neighbouring words that recur p places on.
    Only stretches that recur in this way are searched; each run lies in one of them.
    """
    number: dict[bytes, int] = {}
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    symbols = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(texts)), np.int64, sizes.sum())
    owner, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    recurring = min(max(least, times * p) - p for p in range(1, least + 1))
    inside = repeating_parts(symbols, owner, recurring)
    results = [[np.zeros((0, 3), np.int64)] for _ in texts]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    for begin, end in edges.reshape(-1, 2).tolist():
        # A stretch may touch that of the next text.
        cuts = np.flatnonzero(np.diff(owner[begin:end])) + begin + 1
        for a, b in zip([begin, *cuts.tolist()], [*cuts.tolist(), end]):
            runs = find_runs(symbols[a:b], least, times)
            runs[:, 0] += a - first[owner[a]]
            results[owner[a]].append(runs)
    return [np.concatenate(parts) for parts in results]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that lie in no run behind its first period, joined by a space."""
    if not len(runs):
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist())


def find_periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Runs of words in every whole text, and the text with each run cut down to its first period.

    A run is a stretch of at least ``least`` words and ``times`` periods in which words one
    (smallest) period apart are equal, and which no neighbouring word continues.  White
    space of ASCII separates words.

    Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then
    period) and ``collapsed`` (the words kept, joined by a space).  Other columns are left
    out.  A null text has no words.  Rows are treated one by one, also if they repeat a
    doc_id or have none.
    """

    def find(batches):
        for batch in batches:
            for part in in_rows_of(batch, 500):
                texts = [(text.as_py() or "").encode("utf-8", "surrogatepass").split() for text in part.column(1)]
                runs = runs_of_texts(texts, least, times)
                runs = [r[np.lexsort((r[:, 2], r[:, 0]))] for r in runs]
                flat = np.concatenate(runs)
                ends = np.cumsum([0, *map(len, runs)])
                structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(RUN_TYPE.value_type))
                collapsed = pa.array([collapse(*row).decode("utf-8", "surrogatepass") for row in zip(texts, runs)], pa.string())
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)
                yield pa.RecordBatch.from_arrays([part.column(0), lists, collapsed], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_batches(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), find, schema)
