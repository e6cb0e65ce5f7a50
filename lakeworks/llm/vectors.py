"""Near-duplicate embeddings: Euclidean p-stable hashing, then exact cosine.

Vectors are scaled to length one, where a cosine bound is a distance bound. Several tables hash each
vector by quantised random projections. Vectors of one label that meet in a bucket are compared in
blocks by their exact cosine, so a bucket of any size is spread over many tasks and no pair is ever
written out: a block returns counts and one edge per vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.common import components, staged
from lakeworks.session import load

# Two vectors of cosine 0.93 meet in no table with probability 0.001, those of 0.96 with 1e-6.
TABLES, PROJECTIONS, WIDTH = 64, 18, 2.5
BLOCK = 1024  # vectors of one bucket that are compared in one block, on average
ROWS = 20_000  # vectors that one task compares at a time, on average


def _hashes(tables: int, projections: int, width: float, seed: int):
    """Bucket of each vector in each table; null for vectors that cannot link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            buckets = []
            for vector in batch.column("vector"):
                v = np.array(vector.as_py() or [], dtype=np.float64)  # null components become NaN
                if not (len(v) and np.isfinite(v).all() and v.any()):
                    buckets.append(None)
                    continue
                if len(v) not in planes:
                    rng = np.random.default_rng([seed, len(v)])
                    planes[len(v)] = (rng.standard_normal((tables * projections, len(v))),
                                      rng.uniform(0, width, (tables * projections)))
                a, b = planes[len(v)]
                cells = np.floor((a @ _unit(v) + b) / width).astype(np.int64)
                key = np.full(tables, len(v), np.int64)
                for column in cells.reshape(tables, projections).T:
                    key = key * np.int64(6364136223846793005) + column
                buckets.append((key >> 32).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(buckets, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "buckets"])
    return run


def _unit(v: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; the first division keeps very large and small ones exact."""
    v = v / np.abs(v).max(axis=-1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=-1, keepdims=True))


def _compare(min_cosine: float):
    """Compare vectors that lie in the same block pair of a bucket.

    A pair that meets in several tables counts only in the first, so counts add up over all tables.
    Returns per vector the copies linked and the smallest id reachable over links found here.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell", kind="stable")
        cell, side, whole = (rows[c].to_numpy() for c in ("cell", "side", "whole"))
        table, copies, ids = (rows[c].to_numpy() for c in ("table", "copies", "id"))
        buckets = np.stack(rows["buckets"])
        lengths = rows["vector"].map(len).to_numpy()
        units = np.zeros((len(rows), lengths.max()))
        for n in np.unique(lengths):
            units[lengths == n, :n] = _unit(np.stack(rows["vector"][lengths == n]).astype(np.float64))
        pairs, step = [], 1
        while step < len(rows):
            i = np.nonzero(cell[:-step] == cell[step:])[0]
            if not len(i):
                break
            i = i[whole[i] | (side[i] != side[i + step])]
            i = i[np.einsum("ij,ij->i", units[i], units[i + step]) >= min_cosine]
            i = i[lengths[i] == lengths[i + step]]
            met = buckets[i] == buckets[i + step]
            i = i[met.argmax(axis=1) == table[i]]
            pairs.append(np.stack([i, i + step]))
            step += 1
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
        linked = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        near = ids.copy()
        while True:
            before = near.copy()
            np.minimum.at(near, a, before[b])
            np.minimum.at(near, b, before[a])
            if (near == before).all():
                break
        return pd.DataFrame({"id": ids, "n": linked.astype(np.int64), "near": near})[linked > 0]

    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, tables: int = TABLES,
                           projections: int = PROJECTIONS, width: float = WIDTH,
                           seed: int = 17) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``min_cosine``.

    ``vectors`` needs vec_id, label and vector; other columns are ignored. Returns one row per
    vector row: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable over links, itself included) and kept (vec_id = component_id). Null, empty and zero
    vectors, those with null or non-finite components and those without a label link with nothing;
    vectors of different length do not link. Equal vectors are compared once and counted as many.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector")
    schema = T.StructType([*vectors.schema, T.StructField("buckets", T.ArrayType(T.IntegerType()))])
    hashed = staged(vectors.mapInArrow(_hashes(tables, projections, width, seed), schema), "vectors")
    distinct = staged(hashed.where("buckets IS NOT NULL AND label IS NOT NULL")
                      .groupBy("label", "vector")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                           F.first("buckets").alias("buckets")), "distinct_vectors")
    key = F.xxhash64("label", "table", "bucket")
    entries = (distinct.select("label", "id", F.posexplode("buckets").alias("table", "bucket"))
               .select("id", "table", key.alias("bucket")))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    sizes = staged(sizes.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")), "buckets")
    parts = 1 + (sizes.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0) // ROWS
    # Each vector draws a block of its bucket and goes to every pair of blocks that has this block.
    low, high = F.least("block", "other"), F.greatest("block", "other")
    dealt = (entries.join(sizes, "bucket")
             .withColumn("block", F.pmod(F.xxhash64("id", "table"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "table", F.xxhash64("bucket", low, high).alias("cell"),
                     (F.col("block") <= F.col("other")).alias("side"), (low == high).alias("whole")))
    compared = staged(
        dealt.join(distinct.select("id", "copies", "vector", "buckets"), "id")
        .withColumn("part", F.pmod("cell", F.lit(parts)))
        .groupBy("part").applyInPandas(_compare(min_cosine), "id long, n long, near long"),
        "compared")
    links = compared.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(compared.select(F.col("id").alias("a"), F.col("near").alias("b")))
    # Copies of one vector link with each other and share the links of their first one.
    found = (distinct.select("label", "vector", "id", "copies").join(links, "id", "left")
             .join(groups, "id", "left")
             .select("label", "vector",
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component_id = F.coalesce("component_id", "vec_id")
    return (hashed.select("vec_id", "label", "vector").join(found, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component_id.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component_id).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embedding table, cosine 0.93 or more within a label."""
    vectors = load(spark, tables_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return near_duplicate_vectors(vectors, min_cosine=0.93)
