"""Near-duplicate documents by word shingles: similarity sketches, banding, exact check.

Each document is the set of its distinct word shingles. A sketch of fixed length is filled in
rounds: every round places each shingle into a hashed slot, earlier rounds win over later ones and
smaller hashes win within a round, and from a certain round on each slot is served in turn, so all
slots fill whatever the size of the set. Documents that agree on all slots of some band become
candidates, and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import GOLDEN, linked_groups, mix, row_key, rows_by_key, smallest_reachable, staged, staged_alone
from lakeworks.session import load

BANDS, ROWS = 32, 5  # two documents of similarity 0.8 share no band with probability 3e-6
# One side of a block comparison holds at most so many shingles and documents, on average.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 400_000, 2000
COLUMNS = 8192  # shingles counted at once there


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle
    is one shingle; without words the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < words_per_shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))][:len(words)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - words_per_shingle + 1
    out = np.zeros(n, np.uint64)
    for i in range(words_per_shingle):
        out = mix(out * GOLDEN + hashes[i:i + n])
    return np.unique(out)


def similarity_sketch(items: np.ndarray, slots: int) -> np.ndarray:
    """Sketch of a non-empty set of hashes; two sketches agree in a slot about as often as the sets
    are similar. Rounds are worked off several at a time for small sets, which changes nothing, as
    a later round never replaces an earlier one."""
    sketch = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, 4 * slots // len(items))
    for start in range(0, 2 * slots, at_once):
        rounds = np.arange(start, min(start + at_once, 2 * slots), dtype=np.uint64)
        hashed = mix(items[None, :] + (rounds[:, None] + np.uint64(1)) * GOLDEN)
        slot = np.where(rounds[:, None] < slots, (hashed >> np.uint64(40)) % np.uint64(slots),
                        rounds[:, None] - np.uint64(slots) * (rounds[:, None] >= slots))
        value = (rounds[:, None] << np.uint64(50)) | (mix(hashed) >> np.uint64(14))
        np.minimum.at(sketch, slot.astype(np.int64).ravel(), value.ravel())
        if sketch.max() < np.iinfo(np.uint64).max:
            break
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive slots."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch.reshape(bands, -1).T:
        keys = mix(keys * GOLDEN + column)
    return keys


def _sketches(words_per_shingle: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for text in batch.column("text"):
                items = shingle_set(text.as_py(), words_per_shingle)
                sizes.append(len(items))
                prints.append(xxhash.xxh64_intdigest(items.tobytes()))
                keys.append(band_keys(similarity_sketch(items, bands * rows), bands)
                            if len(items) else np.empty(0, np.uint64))
            offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate(keys or [np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(np.array(prints, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "n_shingles", "id", "bands"])
    return run


def _shingle_sets(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                sets = [shingle_set(t.as_py(), words_per_shingle)
                        for t in batch.column("text").slice(start, 256)]
                prints = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64)
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets),
                                              pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["id", "shingles"])
    return run


def _compare_blocks(percent: int):
    """Links between two blocks of documents, by the exact sizes of all their intersections."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets, left = rows["shingles"].to_list(), (rows["side"] == 0).to_numpy()
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.nonzero(seen > 1)[0]
        column = np.full(len(values), -1)
        column[shared] = np.arange(len(shared))
        column = column[code]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((left.sum(), (~left).sum()))
        for start in range(0, len(shared), COLUMNS):
            at = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[owner[at], column[at] - start] = 1
            common += has[left] @ has[~left].T
        linked = 100 * common >= percent * (sizes[left][:, None] + sizes[~left][None, :] - common)
        links = np.zeros((len(sets), len(sets)), bool)
        links[np.ix_(left, ~left)] = linked
        ids = rows["id"].to_numpy()
        near = smallest_reachable(links | links.T, ids)
        return pd.DataFrame({"a": ids, "b": near})[near < ids]

    return run


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their shingles.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns one row per
    document row: doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept
    (doc_id = component_id). Documents with the same shingle set are one node of the graph, so exact
    copies cost nothing beyond their row. Null, empty and blank texts have no shingles and link with
    nothing. Rows with a null doc_id take part, but a group is named by its smallest id that is not
    null; a row without any such id has a null component_id and is kept only if it is alone.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = staged(docs.mapInArrow(
        _sketches(words_per_shingle, bands, rows),
        "doc_id long, n_shingles long, id long, bands array<long>"), "sketches")
    classes = staged(sketches.where("n_shingles > 0").groupBy("id", "n_shingles")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")),
                     "classes")
    entries = classes.select("id", "doc_id", F.explode("bands").alias("bucket"))
    shared = (entries.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
              .where("lo != hi").select("bucket"))
    candidates = staged(entries.join(shared, "bucket"), "candidates")
    wanted = candidates.select("doc_id").distinct()
    sets = (docs.join(wanted.withColumnRenamed("doc_id", "wanted"),
                      F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
            .mapInArrow(_shingle_sets(words_per_shingle), "id long, shingles array<long>"))
    sets = staged(sets.join(candidates.select("id").distinct(), "id", "left_semi")
                  .dropDuplicates(["id"]), "shingle_sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        return (pairs.join(left, "a").join(right, "b")
                .select("a", "b", common.alias("n"), (F.size("x") + F.size("y")).alias("both"))
                .where(F.lit(100).cast("long") * F.col("n")
                       >= F.lit(percent).cast("long") * (F.col("both") - F.col("n"))))

    def compare(apart: DataFrame, entries: DataFrame) -> DataFrame:
        sized = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int")
        counted = classes.select("id", "n_shingles")
        cuts = (apart.join(counted, "id").groupBy("bucket").agg(sized.alias("left_blocks"))
                .join(entries.join(counted, "id").groupBy("bucket").agg(sized.alias("right_blocks")),
                      "bucket"))

        def dealt(rows: DataFrame, side: int, own: str, other: str) -> DataFrame:
            block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
            every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
            return (rows.select("id", "bucket").join(cuts, "bucket")
                    .select("id", "bucket", block.alias(own), every.alias(other),
                            F.lit(side).alias("side")))

        both = (dealt(apart, 0, "left_blocks", "right_blocks")
                .unionByName(dealt(entries, 1, "right_blocks", "left_blocks")))
        return (both.join(sets, "id").groupBy("bucket", "left_blocks", "right_blocks")
                .applyInPandas(_compare_blocks(percent), "a long, b long"))

    groups = linked_groups(spark, candidates.select("id", "bucket"), confirm, compare)
    labelled = (sketches.select("doc_id", "n_shingles", "id").join(groups, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    labelled = staged(labelled, "labelled")
    names = (labelled.where("n_shingles > 0").groupBy("component")
             .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
             .where("members > 1"))
    named = labelled.join(names, "component", "left")
    component_id = F.when(F.col("members").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", component_id.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component_id, F.col("members").isNull())
                        .alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table on four-word shingles."""
    return near_duplicates(load(spark, tables_dir, "documents"), words_per_shingle=4)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles, similarity 0.8 or more): the
    one with the smallest doc_id. Documents without text all stay, as they are copies of nothing.
    Documents without an id stay unless their group has a member with one. Of rows that are equal in doc_id
    and text one stays."""
    keep = staged_alone(docs.sparkSession, lambda: near_duplicates(docs).where("kept").select("doc_id"), "kept")
    kept, key = rows_by_key(docs, F.col("doc_id").cast("long"), keep, "left_semi"), row_key("doc_id", "text")
    repeated = staged(docs.where(r"text RLIKE '[^\\x20\\x09-\\x0D]'").groupBy(key.alias("key")).count()
                      .where("count > 1").select("key"), "repeated_rows")
    one_each = rows_by_key(kept, key, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return rows_by_key(kept, key, repeated, "left_anti").unionByName(one_each)
