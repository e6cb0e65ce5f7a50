"""Benchmark passages in documents: q-gram filter over diagonal bands, then banded alignment.

A benchmark text is cut into windows. A document region within ``k`` edits of a window of ``m``
characters shares at least ``m - q + 1 - k * q`` of its q-grams with it, all within ``k`` diagonals
of each other (the q-gram lemma). Shared q-grams are counted in overlapping diagonal bands, and
only regions that reach this count are aligned, within the band.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import row_key, rows_by_key, staged
from lakeworks.session import load

Q = 8  # characters of a q-gram
WINDOW = 80  # characters of a benchmark window; shorter texts are one window
MAX_EDITS = 0.1  # edits per character of the window
MIN_TEXT = 50  # characters of a benchmark text whose documents are dropped
BLOCK = 2000  # benchmark texts searched for in one pass over the documents
PIECE = 1 << 20  # characters of a document looked at at once
_TABLE_BITS = 22
_WORDS = re.compile(r"[^\W_]+")


def normal_form(text: str | None) -> str:
    """Words in lower case with one space between them; marks, punctuation and layout do not count."""
    return " ".join(_WORDS.findall((text or "").lower()))


def _grams(text: str) -> np.ndarray:
    """A 64-bit hash of the q characters at each position."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = max(0, len(codes) - Q + 1)
    out = np.zeros(n, np.uint64)
    for i in range(Q):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    return out ^ (out >> np.uint64(32))


class _Windows:
    """The q-grams of a bounded block of benchmark texts, ready for look-up."""

    def __init__(self, items: list[tuple[int | None, str]], max_edits: float):
        self.item, self.text, grams = [], [], []  # item: place in the block, as ids may repeat
        for item, (_, text) in enumerate(items):
            text = normal_form(text)
            last = max(0, len(text) - WINDOW)
            for start in sorted({*range(0, last, WINDOW // 2), last}):
                if len(window := text[start:start + WINDOW]) >= Q:
                    self.item.append(item), self.text.append(window), grams.append(_grams(window))
        self.length = np.array([len(t) for t in self.text], np.int64)
        self.edits = (self.length * max_edits).astype(np.int64)
        self.least = np.maximum(1, self.length - Q + 1 - self.edits * Q)
        sizes = [len(g) for g in grams]
        gram = np.concatenate(grams or [np.empty(0, np.uint64)])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.window = np.repeat(np.arange(len(grams)), sizes)[order]
        self.offset = np.concatenate([np.arange(n) for n in sizes] or [np.empty(0, int)])[order]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.gram & np.uint64((1 << _TABLE_BITS) - 1)] = True

    def regions(self, text: str) -> list[tuple[int, int]]:
        """(window, start) of each region that shares enough q-grams within one diagonal band."""
        grams = _grams(text)
        at = np.nonzero(self.seen[grams & np.uint64((1 << _TABLE_BITS) - 1)])[0]
        if len(at) < self.least.min(initial=1):
            return []
        lo = np.searchsorted(self.gram, grams[at], "left")
        n = np.searchsorted(self.gram, grams[at], "right") - lo
        entry = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        if not len(entry):
            return []
        window = self.window[entry]
        diagonal = np.repeat(at, n) - self.offset[entry] + WINDOW  # never negative
        width = self.edits[window] + 1
        # Bands are two widths long and start every width, so any region lies wholly in one of them.
        band = np.concatenate([diagonal // width, diagonal // width - 1])
        n_bands = int(band.max()) + 2
        key = np.tile(window, 2) * n_bands + band + 1
        found, place, count = np.unique(key, return_inverse=True, return_counts=True)
        enough = count >= self.least[found // n_bands]
        if not enough.any():
            return []
        # A repeated q-gram counts once for each place in the window.
        keep = enough[place]
        places = np.unique(key[keep] * WINDOW + np.tile(self.offset[entry], 2)[keep])
        found, count = np.unique(places // WINDOW, return_counts=True)
        found = found[count >= self.least[found // n_bands]]
        return [(int(w), int((b - 1) * (self.edits[w] + 1) - WINDOW))
                for w, b in zip(found // n_bands, found % n_bands)]

    def aligned(self, text: str, window: int, start: int) -> tuple[int, int] | None:
        """Fewest edits that turn the window into a stretch of the text whose start lies in the band,
        and the end of that stretch; None beyond the edit budget."""
        pattern, k = self.text[window], int(self.edits[window])
        band = 4 * k + 3  # diagonals start - k .. start + 3 k + 2
        first = start - k
        reach = text[max(0, first):max(0, start + 3 * k + 3 + len(pattern))]
        if (exact := reach.find(pattern)) >= 0:
            return 0, max(0, first) + exact + len(pattern)
        codes = np.full(len(pattern) + band, -1, np.int64)
        shift = max(0, -first)
        chars = np.frombuffer(reach.encode("utf-32-le", "surrogatepass"), np.uint32)[:len(codes) - shift]
        codes[shift:shift + len(chars)] = chars
        steps = np.arange(band)
        cost = np.zeros(band, np.int64)
        for i, char in enumerate(pattern):
            new = cost + (codes[i:i + band] != ord(char))  # same diagonal: equal or replaced
            new[:-1] = np.minimum(new[:-1], cost[1:] + 1)  # next diagonal: pattern character missing
            cost = np.minimum.accumulate(new - steps) + steps  # previous one: extra text characters
        best = int(cost.argmin())
        return (int(cost[best]), first + best + len(pattern)) if cost[best] <= k else None


def _search(items: list[tuple[int | None, str]], max_edits: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(items, max_edits)
        overlap = 2 * WINDOW
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text, best = normal_form(raw.as_py()), {}
                for begin in range(0, max(1, len(text) - overlap), PIECE):
                    piece = text[begin:begin + PIECE + overlap]
                    for window, start in windows.regions(piece):
                        if hit := windows.aligned(piece, window, start):
                            edits, end = hit
                            place = (windows.item[window], window)
                            if place not in best or edits < best[place][0]:
                                best[place] = (edits, begin + end - int(windows.length[window]),
                                               begin + end)
                for item in dict.fromkeys(item for item, _ in best):
                    hits = [v for (i, _), v in best.items() if i == item]
                    rows.append((doc_id, items[item][0], len(hits), min(h[0] for h in hits),
                                 max(0, min(h[1] for h in hits)), max(h[2] for h in hits)))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_FOUND.names, r)) for r in rows], schema=_FOUND)
    return run


_FOUND = pa.schema([(n, pa.int64()) for n in
                    ("doc_id", "item_id", "n_windows", "edits", "first_char", "end_char")])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                       max_edits: float = MAX_EDITS) -> DataFrame:
    """Documents that hold passages of benchmark texts, allowing ``max_edits`` edits per character.

    ``docs`` needs doc_id (integer) and text, ``benchmark`` item_id and text; other columns are
    ignored. Returns one row per document row and benchmark text found: doc_id, item_id, n_windows
    (windows of the benchmark text found), edits (of the best one), first_char and end_char (reach of
    the passages in the document's normal form). Null and empty texts, and benchmark texts shorter
    than a q-gram, match nothing. Ids may be null or repeat: each text of an id has a row of its own, and
    equal texts of several ids are all reported, but exact repeats of a benchmark row count once.

    The benchmark is a stated query set: it is searched for in blocks of ``BLOCK`` texts, one pass
    over the documents each, so what is sent to the executors is bounded. Documents are not shuffled.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = staged(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
                   .where("text IS NOT NULL").distinct(), "benchmark")
    rows, found = items.toLocalIterator(), None
    while (block := [tuple(r) for r in islice(rows, BLOCK)]) or found is None:
        part = docs.mapInArrow(_search(block, max_edits),
                               ", ".join(f"{n} long" for n in _FOUND.names))
        found = part if found is None else found.unionByName(part)
    return found


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the whole table that holds benchmark passages."""
    return benchmark_passages(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Benchmark texts of fewer than ``MIN_TEXT`` characters are ignored: they occur in ordinary prose. Each row is
    judged by its own text, also where ids are null or repeat.
    """
    key = row_key("doc_id", "text")
    found = benchmark_passages(docs.select(key.alias("doc_id"), "text"), benchmark.where(F.length("text") >= MIN_TEXT))
    return rows_by_key(docs, key, staged(found.select("doc_id").distinct(), "leaked"), "left_anti")
