"""Periodic runs of words: find every stretch that repeats itself and collapse it to one period.

Many texts are searched at once, joined into one sequence of word numbers with a unique mark after each
text. Sorting its suffixes by doubled lengths names the dyadic blocks, those of 1, 2, 4, ... words at
multiples of their length, and gives the suffixes that start with each one. A wavelet tree over the
suffix array then answers where a block occurs next in its neighbourhood. Occurrences there form a
progression whose step is a candidate period; the stretch is extended to both sides until it breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 6, 4  # shortest run in words and in periods; the search needs 4 periods or more
WORDS = 200_000  # words searched at once; a longer text is searched alone
_TWO_SIDED = 16  # from this length on, the last block of a short run may only repeat to the left


class WaveletTree:
    """Counts and selects values within ranges of a sequence of the numbers 0 to n - 1."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros((len(values) // 64 + 1) * 8, np.uint8)
            packed[:(len(values) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(words[at >> 6] & mask)

    def successor(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value of at least ``least`` within each range [lo, hi); -1 where there is none."""
        a, b, smaller = lo, hi, np.zeros_like(lo)
        for bit, words, before, zeros in self.levels:
            ones_a, ones_b = self._ones(words, before, a), self._ones(words, before, b)
            up = (least >> bit & 1).astype(bool)
            smaller += np.where(up, (b - a) - (ones_b - ones_a), 0)
            a, b = np.where(up, zeros + ones_a, a - ones_a), np.where(up, zeros + ones_b, b - ones_b)
        found = np.nonzero(smaller < hi - lo)[0]
        a, b, rank, value = lo[found], hi[found], smaller[found], np.zeros(len(found), np.int64)
        for bit, words, before, zeros in self.levels:
            ones_a, ones_b = self._ones(words, before, a), self._ones(words, before, b)
            low = (b - a) - (ones_b - ones_a)
            up = rank >= low
            rank = np.where(up, rank - low, rank)
            value |= up.astype(np.int64) << bit
            a, b = np.where(up, zeros + ones_a, a - ones_a), np.where(up, zeros + ones_b, b - ones_b)
        out = np.full(len(lo), -1, np.int64)
        out[found] = value
        return out


def dyadic_blocks(text: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple]]:
    """The suffix array of ``text`` and its dyadic blocks that may repeat within their length.

    Blocks come as (length, starts, lo, hi): the suffixes that begin with a block are those in
    [lo, hi) of the suffix array. The array is sorted by the first words only, as many as the
    longest block has. Each step sorts only suffixes that are not yet told apart.
    """
    n = len(text)
    suffixes = np.argsort(text, kind="stable")
    rank, end = np.empty(n, np.int64), np.empty(n, np.int64)  # the group of each suffix: [rank, end)
    slots, keys, length, blocks = np.arange(n), text[suffixes], 1, []
    # Distance from each word to its nearest other occurrence; a block can't repeat nearer than its words.
    gap = np.full(n + 1, n, np.int64)
    gap[1:-1] = np.where(keys[1:] == keys[:-1], np.diff(suffixes), n)
    nearest = np.empty(n, np.int64)
    nearest[suffixes] = np.minimum(gap[1:], gap[:-1])
    while True:
        new = np.nonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[0]
        sizes = np.diff(np.append(new, len(slots)))
        members = suffixes[slots]
        rank[members] = np.repeat(slots[new], sizes)
        end[members] = np.repeat(slots[new] + sizes, sizes)
        starts = np.arange(0, n, length)
        starts = starts[(end[starts] - rank[starts] > 1) & (nearest[starts] <= length)]
        if len(starts):
            blocks.append((length, starts, rank[starts], end[starts]))
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots) or 2 * length > longest:
            return suffixes, blocks
        members = suffixes[slots]
        # A suffix that shares its first words with another one goes on: marks at the end are unique.
        keys = rank[members] * n + rank[members + length]
        order = np.argsort(keys)
        suffixes[slots], keys = members[order], keys[order]
        length *= 2


def periodic_runs(text: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows (start, end, period) in order of start and period.

    ``text`` ends in a number that occurs once; ``longest`` is the length of its longest part
    without such numbers.
    """
    # The smallest block of at least one period fits into every run and repeats there at that distance.
    suffixes, blocks = dyadic_blocks(text, max(1, longest // 2))
    tree, runs = WaveletTree(suffixes), [np.empty((0, 3), np.int64)]
    for length, starts, lo, hi in blocks:
        first, second = starts, tree.successor(lo, hi, starts + 1)
        if length >= _TWO_SIDED:
            left = tree.successor(lo, hi, np.maximum(starts - length, 0))
            first = np.concatenate([first, left])
            second = np.concatenate([second, tree.successor(lo, hi, left + 1)])
        period = second - first
        near = (period > length // 2) & (period <= length)
        first, period = first[near], period[near]
        if not len(first):
            continue
        order = np.lexsort((first, period))
        first, period = first[order], period[order]
        # Stretches of one period that overlap by a period or more are parts of one run.
        apart = (np.diff(period) != 0) | (np.diff(first) > length)
        heads = np.concatenate([[0], np.nonzero(apart)[0] + 1])
        tails = np.append(heads[1:], len(first)) - 1
        start, period, end = first[heads], period[heads], first[tails] + length + period[heads]
        steps = np.arange(length + 1)
        right = (end - period)[:, None] + steps
        same = text[np.minimum(right, len(text) - 1)] == text[np.minimum(right + period[:, None], len(text) - 1)]
        same[:, -1] = False
        end = end + same.argmin(axis=1)
        left = start[:, None] - 1 - steps
        same = (text[np.maximum(left, 0)] == text[np.maximum(left, 0) + period[:, None]]) & (left >= 0)
        same[:, -1] = False
        start = start - same.argmin(axis=1)
        enough = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        runs.append(np.stack([start, end, period], axis=1)[enough])
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[dict[str, int]], bytes]]:
    """Runs and collapsed text of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    marks = np.cumsum(sizes + 1) - 1
    text = np.empty(int((sizes + 1).sum()), np.int64)
    keep = np.ones(len(text), bool)
    keep[marks] = False
    text[keep] = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words),
                             np.int64, int(sizes.sum()))
    text[marks] = len(numbers) + np.arange(len(texts))
    runs = periodic_runs(text, int(sizes.max()))
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    keep = np.cumsum(change) == 0
    bounds = np.searchsorted(runs[:, 0], np.append(marks - sizes, len(text)))
    for i, words in enumerate(texts):
        own, offset = runs[bounds[i]:bounds[i + 1]], int(marks[i] - sizes[i])
        if len(own):
            words = [words[k] for k in np.nonzero(keep[offset:marks[i]])[0]]
        yield ([{"start": int(a) - offset, "length": int(b - a), "period": int(p)} for a, b, p in own],
               b" ".join(words))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids = batch.column("text").cast(pa.binary()), batch.column("doc_id")
        group, first, size = [], 0, 0
        for i in range(batch.num_rows):
            group.append((texts[i].as_py() or b"").split())
            size += len(group[-1])
            if size >= WORDS or i == batch.num_rows - 1:
                runs, collapsed = zip(*_search(group))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(group)), pa.array(runs, pa.list_(RUN)),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])
                group, first, size = [], i + 1, 0


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """Every periodic run of words of each text, and the text with each run cut to its first period.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns one row per document
    row: doc_id, runs (array of start, length and period in words, in order of start and period) and
    collapsed (the words that stay, joined by one space). Words end at ASCII white space. A run is as
    long as its smallest period allows, has at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, and
    may overlap other runs. Null, empty and blank texts have no runs and an empty collapsed text; null
    and repeated ids are kept as they are. A text must fit into a task, at about 150 bytes a word.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_runs_of_batches, "doc_id long, runs array<struct<start: long, length: long, "
                           "period: long>>, collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest run (the first one if several are as long,
    nulls if there is none), and digests of all runs and of the collapsed text."""
    found = collapse_repetition(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("step"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest).withColumn("period", -F.col("longest.step"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"), "period",
                    F.expr("1000 * longest.length div period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
