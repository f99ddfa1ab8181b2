"""Runs of words that repeat periodically, found with suffix trees.

A run is a longest stretch of words in which words one period apart are equal.
Every run has a Lyndon root: the longest Lyndon word starting at some place under
one of two opposite orders of the words.  The order of suffixes gives these roots;
the longest common extensions of a root with the word sequence one period on, to the
right and to the left, give the run.  An extension is one lowest-common-ancestor query
on the suffix tree of the text, or of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vidlake.llm.word_hashes import hash_words, in_slices, mix
from vidlake.sources.shipping import ship_package

#: A run is at least this many words and this many periods long.
MIN_WORDS, MIN_PERIODS = 6, 4

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


class SuffixTree:
    """The suffix tree of a sequence of positive numbers, built from left to right by Ukkonen's algorithm.

    0 ends the sequence; it comes before all others in either order.
    """

    def __init__(self, symbols: list[int]):
        self._symbols = [*symbols, 0]
        self._build()

    def _build(self) -> None:
        text = self._symbols
        n = len(text)
        children: list[dict[int, int] | None] = [{}]
        start, end, link, suffix = [0], [0], [0], [-1]
        node = edge = size = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not size:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(start)
                    start.append(i)
                    end.append(n)
                    link.append(0)
                    suffix.append(i - waiting + 1)
                    children.append(None)
                    if unlinked:
                        link[unlinked] = node
                    unlinked = 0
                else:
                    span = end[child] - start[child]
                    if size >= span:
                        edge += span
                        size -= span
                        node = child
                        continue
                    at = start[child] + size
                    if text[at] == symbol:
                        size += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(start)
                    children[node][text[edge]] = split
                    start += (start[child], i)
                    end += (at, n)
                    link += (0, 0)
                    suffix += (-1, i - waiting + 1)
                    children += ({text[at]: child, symbol: split + 1}, None)
                    start[child] = at
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif size:
                    size -= 1
                    edge = i - waiting + 1
        self._children, self._start, self._end, self._suffix = children, start, end, suffix

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the depth of the shallowest node between each and the one before.

        With ``falling`` the tour takes greater symbols first, but 0 still before all.
        """
        children, start, end, suffix = self._children, self._start, self._end, self._suffix
        leaves, shallowest = [], []
        stack = [(0, 0, 0)]  # node, its depth, depth of the last branching before it
        branching = 0
        while stack:
            node, depth, parent_depth = stack.pop()
            if parent_depth >= 0:
                branching = parent_depth
            below = children[node]
            if below is None:
                leaves.append(suffix[node])
                shallowest.append(branching)
                continue
            symbols = sorted(below, reverse=not falling)
            if falling and symbols[0] == 0:
                symbols.append(symbols.pop(0))
            for symbol in symbols[:-1]:
                child = below[symbol]
                stack.append((child, depth + end[child] - start[child], depth))
            child = below[symbols[-1]]
            stack.append((child, depth + end[child] - start[child], -1))
        return np.array(leaves), np.array(shallowest)


class CommonPrefixes:
    """Lengths of the longest common prefixes of suffixes, each from the lowest common ancestor in constant time."""

    def __init__(self, leaves: np.ndarray, shallowest: np.ndarray):
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self._least = [shallowest.astype(np.int32)]  # over 1, 2, 4 and so on places of the tour
        while 2 << len(self._least) - 1 <= len(leaves):
            half = self._least[-1]
            width = 1 << len(self._least) - 1
            self._least.append(np.minimum(half[:-width], half[width:]))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different suffixes."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            least = self._least[k]
            out[at] = np.minimum(least[low[at]], least[high[at] - (1 << k)])
        return out


def _root_lengths(rank: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place: up to the next suffix of lower rank."""
    ranks = rank.tolist()
    lower = [0] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        at, own = i + 1, ranks[i]
        while ranks[at] > own:
            at = lower[at]
        lower[i] = at
    return np.array(lower[:-1], dtype=np.int64) - np.arange(len(ranks) - 1)


def find_runs(symbols: list[int]) -> np.ndarray:
    """All runs of a sequence of positive numbers as rows of start, length and period, by start, then period."""
    n = len(symbols)
    if n < MIN_WORDS:
        return np.zeros((0, 3), dtype=np.int64)
    tree = SuffixTree(symbols)
    forward = CommonPrefixes(*tree.tour())
    opposite = np.empty(n + 1, dtype=np.int64)
    opposite[tree.tour(falling=True)[0]] = np.arange(n + 1)
    backward = CommonPrefixes(*SuffixTree(symbols[::-1]).tour())

    place = np.tile(np.arange(n), 2)
    period = np.concatenate([_root_lengths(forward.rank), _root_lengths(opposite)])
    fits = (place + period < n) & (MIN_PERIODS * period <= n)
    place, period = np.unique(np.column_stack([place[fits], period[fits]]), axis=0).T
    right = forward.lengths(place, place + period)
    left = np.zeros(len(place), dtype=np.int64)
    inner = np.flatnonzero(place > 0)
    left[inner] = backward.lengths(n - place[inner], n - place[inner] - period[inner])
    runs = np.column_stack([place - left, period + left + right, period])
    long = runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.unique(runs[long], axis=0)[:, [0, 1, 2]]


def stretches_with_recurring_words(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Stretches of words, as rows of start and end, outside of which no run can lie.

    In a run of four periods and six words, every three words in a row occur
    three times or more.  Stretches whose word triples do not recur that often
    within them are cut, again and again until nothing changes.
    """
    if len(hashes) < MIN_WORDS:
        return np.zeros((0, 2), dtype=np.int64)
    triple = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:] + np.uint64(1))))
    group = text[:-2]
    place = np.flatnonzero(group == text[2:])
    group = group[place]
    while len(place):
        key = triple[place] + mix(group.astype(np.uint64))
        order = np.argsort(key)
        ordered = key[order]
        often = np.zeros(len(key), dtype=bool)
        same = ordered[2:] == ordered[:-2]
        for k in range(3):
            often[order[k:len(order) - 2 + k][same]] = True
        kept, groups = place[often], group[often]
        new = np.ones(len(kept), dtype=bool)
        new[1:] = (np.diff(kept) != 1) | (np.diff(groups) != 0)
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(kept)))
        long = np.repeat(sizes >= MIN_WORDS - 2, sizes)
        stretch = np.repeat(np.arange(len(sizes)), sizes)[long]
        if len(stretch) == len(place):
            edges = np.flatnonzero(np.diff(stretch, prepend=-1))
            ends = np.append(edges[1:], len(place)) - 1
            return np.column_stack([place[edges], place[ends] + 3])
        place, group = kept[long], stretch
    return np.zeros((0, 2), dtype=np.int64)


def runs_of_words(words: list[bytes], stretches: np.ndarray) -> np.ndarray:
    """The runs of a text's words, all of which lie in the given stretches."""
    number: dict[bytes, int] = {}
    symbols: list[int] = []
    shift = []
    for i, (start, end) in enumerate(stretches):
        shift.append((len(symbols), start - len(symbols)))
        symbols += [2 * number.setdefault(word, len(number)) + 2 for word in words[start:end]]
        symbols.append(2 * i + 1)  # an odd number of its own, so that no run goes on from here
    runs = find_runs(symbols)
    firsts, shifts = np.array(shift, dtype=np.int64).T
    runs[:, 0] += shifts[np.searchsorted(firsts, runs[:, 0], side="right") - 1]
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _analyse(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    hashed = hash_words(texts)
    stretches = stretches_with_recurring_words(hashed.hashes, hashed.text_of_word())
    owner = np.searchsorted(hashed.offsets, stretches[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    all_runs, collapsed = [], []
    for i, text in enumerate(texts):
        words = text.split()
        runs = np.zeros((0, 3), dtype=np.int64)
        if bounds[i] < bounds[i + 1]:
            runs = runs_of_words(words, stretches[bounds[i]:bounds[i + 1]] - hashed.offsets[i])
        all_runs.append(runs)
        collapsed.append(collapse(words, runs) if len(runs) else b" ".join(words))
    return all_runs, collapsed


def collapse_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``runs`` (start, length, period in words) and ``text`` with each run cut to one period.

    Words are parted by ASCII white space and joined by single spaces.  A run
    repeats its words four times at least and has six words or more.  Null and
    empty texts have no runs and give an empty text.  Memory grows with the
    longest stretch of recurring words in one text.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_slices(batch.column(1).to_pylist()):
                runs, texts = _analyse(part)
                rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
                items = pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items),
                    pa.array([t.decode() for t in texts], pa.string()),
                ], names=[id_column, "runs", "text"])
                at += len(part)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(find, f"`{id_column}` {kind}, runs {RUNS_TYPE}, text string")
