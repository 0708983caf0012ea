"""Finding and collapsing runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words one period apart are equal, at least two periods
long, that neither neighbour extends. Suffix trees of a text and of its reversal tell how far two
places agree to the right and to the left: that is the depth of the lowest common ancestor of
two leaves, found in constant time from the low points of a tour over the leaves. Every run
holds a Lyndon word of one period that is the longest one to start at its place, in the order of
the suffixes or in the opposite order. So each place gives two candidates, which are extended
both ways.

Half of the least length of a run always recurs within it. Stretches of a document without such
recurring word sequences can't hold a run, so trees are built over the others only, several
of them at once with different end marks between.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.texts import byte_view, mix, prefix_sums, slices, span_hashes

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SLICE_BYTES = 1 << 19
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def suffix_tree(text: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's online construction: (child by parent * base + symbol, depth of each inner node,
    leaves in the order of their suffixes, base). The last symbol must occur nowhere else."""
    n, base = len(text), max(text) + 1
    child, starts, ends, depth, link, leaves = {}, [0], [0], [0], [0], []
    node = edge = length = pending = 0
    for at, symbol in enumerate(text):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = at
            key = node * base + text[edge]
            down = child.get(key)
            if down is None:
                leaves.append(len(starts))
                child[key] = len(starts)
                starts.append(at)
                ends.append(n)
                depth.append(-1)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                start = starts[down]
                span = ends[down] - start
                if length >= span:
                    node, edge, length = down, edge + span, length - span
                    continue
                if text[start + length] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                middle = len(starts)
                child[key] = middle
                child[middle * base + symbol] = middle + 1
                child[middle * base + text[start + length]] = down
                starts[down] = start + length
                starts += (start, at)
                ends += (start + length, n)
                depth += (depth[node] + length, -1)
                link += (0, 0)
                leaves.append(middle + 1)
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - pending + 1
    return child, depth, leaves, base


class Agreement:
    """How many symbols two suffixes of a text share, for many pairs at once."""

    def __init__(self, text: np.ndarray):
        child, depth, leaves, base = suffix_tree(text.tolist())
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(keys)
        below, above = np.fromiter(child.values(), np.int64, len(child))[order], keys[order] // base
        first = np.searchsorted(above, np.arange(len(depth) + 1)).tolist()
        # Where a tour over the leaves turns: the depth at which it enters another branch.
        turn = np.full(len(depth), -1)
        later = np.flatnonzero(above[1:] == above[:-1]) + 1
        turn[below[later]] = np.array(depth)[above[later]]
        down, turn, stack, low, tour, lows = below[::-1].tolist(), turn.tolist(), [0], 0, [], []
        n = len(down)
        while stack:
            node = stack.pop()
            if turn[node] >= 0:
                low = turn[node]
            a, b = first[node], first[node + 1]
            if a == b:
                tour.append(node)
                lows.append(low)
            else:
                stack += down[n - b:n - a]
        place = np.empty(len(depth), np.int64)
        place[tour] = np.arange(len(tour))
        self.rank = place[leaves]
        self._lows = [np.array(lows, np.int32)]
        while 2 << len(self._lows) - 1 <= len(lows):
            last, width = self._lows[-1], 1 << len(self._lows) - 1
            self._lows.append(np.minimum(last[:-width], last[width:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shared symbols of the suffixes that start at a and at b, which must differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        shared = np.empty(len(a), np.int64)
        for one in np.unique(level).tolist():
            here, lows = np.flatnonzero(level == one), self._lows[one]
            shared[here] = np.minimum(lows[low[here]], lows[high[here] - (1 << one) + 1])
        return shared


def _next_lower(rank: list[int]) -> np.ndarray:
    """For each place the next one with a lower value, or the length if there is none."""
    found, open_places = [len(rank)] * len(rank), []
    for place, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            found[open_places.pop()] = place
        open_places.append(place)
    return np.array(found)


def find_runs(text: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs of a sequence of numbers, by start, then period.

    Its last number must be the least and occur once."""
    n = len(text)
    right, left = Agreement(text), Agreement(np.concatenate((text[-2::-1], text[-1:])))
    found = []
    for rank in (right.rank, -right.rank):
        after = _next_lower(rank.tolist())
        start = np.flatnonzero(after < n - 1)
        after = after[start]
        period, more = after - start, right(start, after)
        less = np.zeros(len(start), np.int64)
        inner = start > 0
        # Place i is place n - 2 - i of the reversal.
        less[inner] = left(n - 1 - start[inner], n - 1 - after[inner])
        good = less + more >= period
        found.append(np.stack((start - less, period + less + more, period), axis=1)[good])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 1, 2]]


def _recurring(words: np.ndarray, doc: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, stop) of the stretches of words that could hold runs of ``least`` words."""
    k = (least + 1) // 2
    if len(words) < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = doc[:len(words) - k + 1].astype(np.uint64)
    for i in range(k):
        grams = grams * _STEP + words[i:len(words) - k + 1 + i]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    a, b = order[:-1][same], order[1:][same]
    good = (doc[a] == doc[a + k - 1]) & (doc[b] == doc[b + k - 1]) & (doc[a] == doc[b])
    a, b = a[good], b[good]
    for _ in range(3):
        marks = np.zeros(len(words) + 1, np.int64)
        places = np.union1d(a, b)
        marks[places] += 1
        marks[places + k] -= 1
        covered = np.cumsum(marks[:-1]) > 0
        begins = covered.copy()
        begins[1:] &= ~covered[:-1] | (doc[1:] != doc[:-1])
        stretch = np.cumsum(begins)
        # Both places of a pair must lie in one stretch.
        near = stretch[a] == stretch[b]
        if near.all():
            break
        a, b = a[near], b[near]
    first = np.flatnonzero(begins)
    stop = first + np.bincount(stretch[covered], minlength=len(first) + 1)[1:]
    long = stop - first >= least
    return first[long], stop[long]


def runs_of_texts(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) rows of the runs in UTF-8 texts, the number of the first word of
    each text and for every word whether collapsing keeps it."""
    letter = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], letter[:-1])) & ~edge[:-1]
    after = np.concatenate((letter[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    first_word = np.searchsorted(starts, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    words, keep = span_hashes(prefix_sums(data), starts, ends), np.ones(len(starts), bool)
    first, stop = _recurring(words, doc, least)
    if not len(first):
        return np.empty((0, 4), np.int64), first_word, keep
    # One sequence of all stretches, each followed by an end mark of its own below all words.
    sizes = stop - first + 1
    begin = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(begin - first, sizes)
    marks = begin + sizes - 1
    place[marks] = first
    codes = np.unique(words[place], return_inverse=True)[1] + len(marks)
    codes[marks] = np.arange(len(marks))[::-1]
    runs = find_runs(codes)
    runs = runs[runs[:, 1] >= least]
    runs[:, 0] = place[runs[:, 0]]
    again = np.zeros(len(words) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(again[:-1]) == 0
    texts = doc[runs[:, 0]]
    runs[:, 0] -= first_word[texts]
    return np.column_stack((texts, runs)), first_word, keep


def collapse_runs(docs: DataFrame, least_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed): the runs of at least ``least_words`` words in each text, by start, then
    period, and its words without the repeats, joined by single spaces.

    Words are stretches of characters other than ASCII white space, numbered from 0. A word is a
    repeat if some run contains it after that run's first period. A null text is an empty one: no runs,
    nothing left. Each row gives a row, also where ids are missing or repeat; other columns don't matter.
    A document is worked on as a whole by one task, in memory of about 600 bytes for each word of
    the stretches that recur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for a, b in slices(offsets, _SLICE_BYTES):
                part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                runs, first_word, keep = runs_of_texts(part, ends, least_words)
                raw, texts = part.tobytes(), []
                for text, (start, stop) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    words, kept = raw[start:stop].split(), keep[first_word[text]:first_word[text + 1]]
                    texts.append(b" ".join(words if kept.all() else compress(words, kept.tolist())))
                values = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], ["start", "length", "period"])
                groups = pa.array(np.searchsorted(runs[:, 0], np.arange(b - a + 1)), pa.int32())
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(groups, values),
                                       pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: the first, then the shortest period)
    and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    found = collapse_runs(docs).withColumn("_top", longest)
    length, period = -F.col("_top.minus"), F.col("_top.period")
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), F.col("_top.start").alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
