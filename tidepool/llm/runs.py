"""Periodic runs in texts: stretches that repeat a phrase of words over and over.

A run of period q can only hold words that come again within it, so a text is
first cut at every word that stands alone in its stretch, until no such word is
left.  Ordinary prose falls apart that way.  What remains is searched with
suffix trees of the words and of their reversal: the lowest common ancestor of
two leaves tells how far the text agrees from, or up to, two places.  The
smallest repeating unit of a run is the longest Lyndon word at its place for one
of two opposite orders of words, so each place gives two candidates, which are
extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, slices, texts_as_bytes

ship_by_value(__name__)

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_tree(text: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of the suffix tree of ``text`` in order, and the depth at which each one parts from the next.

    ``text`` holds numbers from 0 and ends with one that occurs nowhere else.
    The tree is grown from left to right after Ukkonen: one pass, in which edges
    to leaves end at the end of the text and suffix links lead from each branch
    to the next one that needs the same change.
    """
    size, width = len(text), max(text) + 1
    begin, end, link, child_at = [0], [0], [0], {}
    node = along = waiting = edge = 0  # where the next suffix branches: ``along`` symbols down an edge of ``node``
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not along:
                edge = i
            key = node * width + text[edge]
            child = child_at.get(key)
            if child is None:
                child_at[key] = len(begin)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                span = end[child] - begin[child]
                if along >= span:
                    edge, along, node = edge + span, along - span, child
                    continue
                middle = begin[child] + along
                if text[middle] == symbol:
                    along += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                branch = len(begin)
                begin.append(begin[child])
                end.append(middle)
                link.append(0)
                child_at[key] = branch
                begin[child] = middle
                child_at[branch * width + text[middle]] = child
                child_at[branch * width + symbol] = branch + 1
                if unlinked:
                    link[unlinked] = branch
                unlinked = branch
            begin.append(i)
            end.append(size)
            link.append(0)
            waiting -= 1
            if node:
                node = link[node]
            elif along:
                along -= 1
                edge = i - waiting + 1
    return _tour(begin, end, child_at, size, width)


def _tour(begin: list[int], end: list[int], child_at: dict[int, int], size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Euler tour of the tree, of which only leaves and the lowest depth between neighbouring leaves are kept."""
    keys = np.fromiter(child_at.keys(), np.int64, len(child_at))
    order = np.argsort(-keys)  # the first child is put on the stack last
    children = np.fromiter(child_at.values(), np.int64, len(child_at))[order]
    bounds = np.searchsorted(keys[order] // width * -1, -np.arange(len(begin)) + np.array([[0], [1]]))
    children, first, last = children.tolist(), bounds[0].tolist(), bounds[1].tolist()
    depth, leaves, partings = [0] * len(begin), [], []
    stack, above, low = [0], [0], size
    while stack:
        node, top = stack.pop(), above.pop()
        low = min(low, top)
        top += end[node] - begin[node]
        if end[node] == size:
            leaves.append(size - top)
            partings.append(low)
            low = size
        else:
            own = children[first[node]:last[node]]
            stack += own
            above += [top] * len(own)
    return np.array(leaves), np.array(partings[1:])


class Agreement:
    """How many symbols follow alike from two different places of a text, in constant time for each pair."""

    def __init__(self, text: list[int]):
        leaves, depths = suffix_tree(text)
        self.rank = np.empty(len(text), np.int64)
        self.rank[leaves] = np.arange(len(text))
        self.lowest = [depths.astype(np.int32)]  # the least depth of 1, 2, 4, ... neighbours
        step = 1
        while 2 * step <= len(depths):
            self.lowest.append(np.minimum(self.lowest[-1][:-step], self.lowest[-1][step:]))
            step *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            here, table = level == k, self.lowest[k]
            found[here] = np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return found


def lyndon_ends(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places and ends of the longest Lyndon words that start there, for both orders of symbols.

    Such a word ends where the next smaller suffix begins; in the opposite order that is the next greater one.
    """
    starts, ends = [], []
    for values in (rank, [-r for r in rank]):
        open_places: list[int] = []
        for j, value in enumerate(values):
            while open_places and values[open_places[-1]] > value:
                starts.append(open_places.pop())
                ends.append(j)
            open_places.append(j)
    return np.array(starts, np.int64), np.array(ends, np.int64)


def find_runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of a sequence of numbers as rows (start, length, period), by start and then period.

    A run keeps its smallest period over at least two periods and ``shortest``
    numbers, and cannot be made longer on either side.
    """
    places, pieces = repeated_stretches(words, shortest)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # One text of all stretches; each is followed, and the first one preceded, by a number of its own.
    borders = np.arange(pieces[-1] + 2)
    own = np.unique(words[places], return_inverse=True)[1] + len(borders)
    at = np.arange(len(places)) + pieces + 1
    text = np.empty(len(places) + len(borders), np.int64)
    text[at] = own
    text[np.setdiff1d(np.arange(len(text)), at, assume_unique=True)] = borders
    onward, back = Agreement(text.tolist()), Agreement(text[::-1].tolist())
    start, end = lyndon_ends(onward.rank.tolist())
    inner = (text[start] >= len(borders)) & (text[end] >= len(borders))
    start, end = start[inner], end[inner]
    period, mirror = end - start, len(text)
    before, after = back(mirror - start, mirror - end), onward(start, end)
    length = before + period + after
    long_enough = length >= np.maximum(shortest, 2 * period)
    where = np.zeros(len(text), np.int64)
    where[at] = places
    runs = np.stack([where[start - before], length, period], axis=1)[long_enough]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeated_stretches(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that may lie in runs, and the number of the stretch of neighbouring places each belongs to.

    Within a stretch, every number occurs twice or more.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(size, -1), np.full(size, size)
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    places = np.arange(size)
    while True:
        opens = np.flatnonzero(np.concatenate([[True], np.diff(places) != 1])[:len(places)])
        lengths = np.diff(np.append(opens, len(places)))
        first = np.repeat(places[opens], lengths)
        last = first + np.repeat(lengths, lengths)
        keep = ((before[places] >= first) | (after[places] < last)) & (last - first >= shortest)
        if keep.all():
            return places, np.repeat(np.arange(len(opens)), lengths)
        places = places[keep]


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, its runs, and the text without their repetitions.

    Words are separated by ASCII white space and compared exactly.  Of each run
    the first period stays; the words kept are joined by one space.  A NULL or
    empty text has no words, no runs and becomes an empty text.  Repeated rows
    and rows without a doc_id are treated each by itself.  A task holds the
    repeating stretches of about 1 MB of text at a time, or of one longer text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):  # arrays of this size are reused, larger ones are mapped anew
            split = [t.split() for t in texts_as_bytes(batch)]
            sizes = np.array([len(w) for w in split])
            edges = np.concatenate([[0], np.cumsum(sizes)])
            # A word is known by its first place in its own text, so texts share no numbers.
            words = np.concatenate([np.fromiter(map({}.setdefault, w, count(a)), np.int64, len(w))
                                    for w, a in zip(split, edges)])
            runs = find_runs(words, shortest)
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            dropped = np.cumsum(dropped) > 0
            of_text = np.searchsorted(runs[:, 0], edges)
            texts = []
            for w, a, first, last in zip(split, edges, of_text, of_text[1:]):
                if first < last:
                    w = [w[i] for i in np.flatnonzero(~dropped[a:a + len(w)])]
                texts.append(b" ".join(w))
            runs[:, 0] -= np.repeat(edges[:-1], np.diff(of_text))
            rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), rows),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_words long, runs {RUNS}, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each text, and checksums of all its runs and of the collapsed text."""
    def joined(make) -> Column:
        return F.array_join(F.transform("runs", make), "")

    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    length = -longest["less"]
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest["start"].alias("start"), length.alias("length"),
        longest["period"].alias("period"), F.floor(1000 * length / longest["period"]).alias("exponent_milli"),
        F.sha2(joined(lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
               .cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
