"""Periodic runs of words: stretches that repeat themselves at once, like a looping generator's.

A run is a stretch of at least ``MIN_WORDS`` words, and of two periods at least, in which words
one period apart are equal, and which no neighbouring word extends. The period is the smallest one
of the stretch. All runs of a text are found in two steps:

1. *Harmonic grid.* A run of period p holds a pair of equal words p apart at one of the places
   0, p, 2p, ..., so for all periods together only about n log n pairs are looked at.
2. *Longest common extension.* From such a pair the run reaches as far as the texts after, and
   before, its two words agree. That is found without reading them: only suffixes that start at
   places of a difference cover are sorted. Any two places reach such a pair of suffixes together
   after less than ``MODULUS`` words, which are compared; the suffixes' common length is a range
   minimum over their sorted order, which a sparse table answers at once.

Texts without any stretch of repeated words, which are most, are set aside after a look at a few
words around the pairs. Texts are worked through many at a time, with numpy, in bounded memory; a
longer text is taken alone, at some hundred bytes a word.

Defined results: words are separated by ASCII white space; a null or blank text has no words, no
runs and collapses to empty text. Every row gives one row. Other columns than id and text are
never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run has at least, and pairs of equal words that this leaves in a row at least.
MIN_WORDS, MIN_PAIRS = 12, 6
#: Every difference modulo 21 is one between two of these five numbers.
MODULUS, COVER = 21, (3, 6, 7, 12, 14)
#: Words of texts that are worked through together, about.
BATCH_WORDS = 500_000
#: Pairs of equal words that are looked at together, about.
BATCH_PAIRS = 1 << 18
RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))

_COVERED = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
#: Words from places with two remainders to the next places that are both covered.
_SHIFT = np.array([[next(d for d in range(MODULUS) if _COVERED[a + d] and _COVERED[b + d])
                    for b in range(MODULUS)] for a in range(MODULUS)])
_SLOT = np.cumsum(_COVERED[:MODULUS]) - 1


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int,
             step: int = 1) -> np.ndarray:
    """How many words from places ``i`` and ``j`` on are equal, up to ``most``."""
    n, live = np.zeros(len(i), np.int64), np.arange(len(i))
    most = np.broadcast_to(most, len(i))
    for t in range(most.max(initial=0)):
        live = live[most[live] > t]
        live = live[words[i[live] + t * step] == words[j[live] + t * step]]
        n[live] += 1
    return n


class Extensions:
    """How many words two places of one text have in common from there on.

    ``words`` are numbers above 0; a 0 follows every text. ``text`` numbers the text of each.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        n_blocks = len(words) // MODULUS + 2
        self.words = np.append(words, np.zeros((n_blocks + 1) * MODULUS - len(words), np.int64))
        places = (np.arange(n_blocks)[:, None] * MODULUS + COVER).ravel()
        # Suffixes of different texts are never compared, so they may differ from the start.
        rank = np.append(text, text.max() + 1 + np.arange(len(self.words) - len(text)))[places]
        for shift in range(MODULUS):
            rank = self._refined(rank, self.words[places + shift])
        # One rank each for the first 21, 42, 84, ... words, until all suffixes differ.
        ranks, ahead = [rank], len(COVER)
        while rank.max() + 1 < len(rank):
            rank = self._refined(rank, np.append(rank[ahead:] + 1, np.zeros(ahead, np.int64)))
            ranks.append(rank)
            ahead *= 2
        self.rank = rank
        order = np.argsort(rank)
        a, b, common = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
        for i in range(len(ranks) - 1, -1, -1):
            same = ranks[i][a] == ranks[i][b]
            common += same * (MODULUS << i)
            a, b = a + same * (len(COVER) << i), b + same * (len(COVER) << i)
        common += agreeing(self.words, places[a], places[b], MODULUS)
        #: Row k holds the least common length of every 2**k neighbours in sorted order.
        self.least = [common.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(common):
            row, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-half], row[half:]))

    @staticmethod
    def _refined(rank: np.ndarray, then: np.ndarray) -> np.ndarray:
        """Ranks by ``rank``, then by ``then``; equal ones stay equal."""
        keys = (rank << 32) | then
        order = np.argsort(keys)
        out, keys = np.empty_like(rank), keys[order]
        out[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words from the different places ``i`` and ``j`` on, which share a text."""
        shift = _SHIFT[i % MODULUS, j % MODULUS]
        common = agreeing(self.words, i, j, shift)
        far = np.flatnonzero(common == shift)
        a, b = (self.rank[x // MODULUS * len(COVER) + _SLOT[x % MODULUS]]
                for x in (i[far] + shift[far], j[far] + shift[far]))
        a, b = np.minimum(a, b), np.maximum(a, b)
        row = np.frexp((b - a).astype(float))[1] - 1
        for k in np.unique(row):
            at = np.flatnonzero(row == k)
            common[far[at]] += np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        return common


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, text, starts): the texts one after another, a 0 before, between and after them."""
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    words = np.zeros(starts[-1], np.int64)
    for start, text in zip(starts, texts):
        words[start:start + len(text)] = text
    return words, np.repeat(np.arange(len(texts) + 1), np.diff(starts, prepend=0)), starts


def repeated_pairs(texts: list[np.ndarray], words: np.ndarray, text: np.ndarray,
                   starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of grid places in a row of ``MIN_PAIRS`` equal words a period apart.

    The longest texts come first, so those with two periods of any length are the first ones.
    """
    lengths = np.array([len(x) for x in texts])
    held, size = [], 0
    longest = int(lengths.max(initial=0))
    for period in range(1, longest // 2 + 1 if longest >= MIN_WORDS else 1):
        n = np.searchsorted(-lengths, -max(MIN_WORDS, 2 * period), "right")
        end, step = starts[n], max(period, MIN_WORDS - period)
        found = np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step
        if len(found):
            held.append((found, np.full(len(found), period)))
            size += len(found)
        if held and (size >= BATCH_PAIRS or period == longest // 2):
            i, p = map(np.concatenate, zip(*held))
            near = (words[i] > 0) & (text[i] == text[i + p])
            i, p = i[near], p[near]
            row = (agreeing(words, i, i + p, MIN_PAIRS)
                   + agreeing(words, i - 1, i + p - 1, MIN_PAIRS, -1))
            yield i[row >= MIN_PAIRS], p[row >= MIN_PAIRS]
            held, size = [], 0


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text of word numbers above 0, its runs: rows of start, length and period."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    layout = laid_out([texts[k] for k in order])
    some = np.zeros(len(texts) + 1, bool)
    for i, _ in repeated_pairs([texts[k] for k in order], *layout):
        some[layout[1][i]] = True
    out = [np.empty((0, 3), np.int64)] * len(texts)
    order = [k for k, repeats in zip(order, some[1:]) if repeats]
    if not order:
        return out
    chosen = [texts[k] for k in order]
    words, text, starts = layout = laid_out(chosen)
    after, before = Extensions(words, text), Extensions(words[::-1], text[::-1])
    last, runs = len(words) - 1, np.empty((0, 3), np.int64)
    for i, period in repeated_pairs(chosen, *layout):
        j = i + period
        start, end = i.copy(), j.copy()
        more = np.flatnonzero(words[i] == words[j])
        end[more] += after(i[more], j[more])
        more = np.flatnonzero(words[i - 1] == words[j - 1])
        start[more] -= before(last - i[more] + 1, last - j[more] + 1)
        whole = end - start >= np.maximum(MIN_WORDS, 2 * period)
        runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[whole]])
        # Multiples of a run's period find the same stretch; the least one is its period.
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    of = text[runs[:, 0]] - 1
    runs[:, 1] -= runs[:, 0]
    runs[:, 0] -= starts[of]
    for k, part in zip(order, np.split(runs, np.searchsorted(of, np.arange(1, len(order))))):
        out[k] = part
    return out


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with only the first period of every run."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` is an array of (start, length, period) in words, counted from 0, by start and then
    period. ``collapsed`` is the text with each run cut down to its first period, its words joined
    by single spaces.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            first, texts, size = 0, [], 0
            for row, text in enumerate(rows["text"], 1):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size < BATCH_WORDS and row < rows.num_rows:
                    continue
                numbers = defaultdict(count(1).__next__)
                found = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64,
                                               len(words)) for words in texts])
                yield pa.record_batch({
                    "doc_id": rows["doc_id"].slice(first, len(texts)),
                    "runs": pa.array([[dict(zip(("start", "length", "period"), run))
                                       for run in runs.tolist()] for runs in found], RUNS),
                    "collapsed": pa.array(map(collapsed, texts, found), pa.binary())})
                first, texts, size = row, [], 0

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(find, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, "
                              "period: bigint>>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))
