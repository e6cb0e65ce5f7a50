"""Helpers shared by the corpus operators: staged tables, row keys and linked groups."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import new_run_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)  # folders staged for a result under way


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner true sizes, so small
    tables are broadcast and large ones are not. The shuffle files behind it are dropped at once, not when
    the driver next collects garbage.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, name)
    if _steps.get() is not None:
        _steps.get().append(folder)
    path = f"{folder}/table"
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def staged_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``make`` returns, then remove all tables that were staged to compute it.

    No other table that is still in use may read those.
    """
    outer, steps = _steps.get(), []
    token = _steps.set(steps)
    try:
        df = make()
        _steps.set(outer)
        return staged(df, name)
    finally:
        _steps.reset(token)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for folder in steps:
            path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path(folder), True)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_key(*columns: str):
    """A 64-bit key of the given columns that also tells rows with null or repeated ids apart."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns])


def rows_by_key(docs: DataFrame, key: Column, others: DataFrame, how: str) -> DataFrame:
    """Whole rows of ``docs`` whose key is (``left_semi``) or is not (``left_anti``) in the one column
    of ``others``. Nulls are equal, and no column name of ``docs`` can clash."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.struct(key.alias("value")).alias("key"))
    wanted = others.toDF("value").select(F.struct("value").alias("key"))
    return rows.join(wanted, "key", how).select("row.*")


def components(edges: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph given as rows (a, b).

    Returns (id, component) for every node that is not the smallest of its group; ``component``
    is the smallest node id. Alternates two steps that move each node's edges to its smallest
    neighbour until only stars remain: no node but a smallest one has a second edge. A node with very many edges is reduced before the shuffle
    and joined with one row, so it never has to fit into one task.
    """
    found = staged(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "edges")
    while True:
        both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.join(nearest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = staged(large, "large_star")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b != m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.withColumnRenamed("m", "b")).distinct())
        found = staged(small, "small_star")
        ends = found.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("child")),
                                              F.struct(F.col("b").alias("id"), F.lit(0).alias("child"))))
                            .alias("end")).select("end.*")
        if (ends.groupBy("id").agg(F.max("child").alias("child"), F.count("*").alias("edges"))
                .where("child = 1 AND edges > 1").isEmpty()):
            return found.select(F.col("a").alias("id"), F.col("b").alias("component"))


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a square boolean link matrix, the smallest id reachable over links."""
    best = ids.copy()
    while True:
        near = np.where(linked, best[None, :], np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(best, near)
        if (new == best).all():
            return best
        best = new


def linked_groups(spark: SparkSession, entries: DataFrame,
                  confirm: Callable[[DataFrame], DataFrame],
                  compare: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Group ids by confirmed links among those that share a bucket, without listing all pairs.

    ``entries`` holds distinct (id, bucket) rows, only of buckets with several ids. ``confirm``
    takes pairs (a, b) and returns those that truly link. First, each id is compared with one
    pivot of its buckets, again with another pivot as long as that keeps linking; a large group of
    near copies so joins up in linear work. Then ``compare(apart, entries)`` gets, for the buckets
    that still hold several groups, the rows outside the pivot's group and all rows, both with
    (id, bucket, component), and returns links (a, b) that join up every pair of them that links.

    Until then, ids carry the name of a group they are known to belong to; a group may have several
    names, which only costs comparisons. Returns (id, component) as ``components`` does.
    """
    links = spark.createDataFrame([], "a long, b long")
    entries = entries.select("id", "bucket", F.col("id").alias("component"))
    turn, productive = 0, True
    while True:
        order = F.struct(F.xxhash64("id", F.lit(turn)).alias("h"), "id", "component")
        pivots = (entries.groupBy("bucket")
                  .agg(F.min(order).alias("p"), F.min("component").alias("lo"),
                       F.max("component").alias("hi"))
                  .where("lo != hi").select("bucket", "p"))
        entries = staged(entries.join(pivots, "bucket"), "open_buckets")
        apart = entries.where("component != p.component")
        entries = entries.drop("p")
        if not productive:
            last = staged(compare(apart.drop("p"), entries).select("a", "b"), "links")
            return components(links.unionByName(last))
        pairs = staged(apart.groupBy(F.col("id").alias("a")).agg(F.min(F.struct(
            F.col("p.id").alias("b"), F.col("p.component").alias("other"), "component")).alias("p"))
            .select("a", "p.*"), "pairs")
        tested = pairs.count()
        if not tested:
            return components(links)
        confirmed = staged(confirm(pairs.select("a", "b")).select("a", "b"), "links")
        n_new = confirmed.count()
        if n_new:
            links = links.unionByName(confirmed)
            merged = (pairs.join(confirmed, ["a", "b"])
                      .groupBy(F.greatest("component", "other").alias("component"))
                      .agg(F.min(F.least("component", "other")).alias("new")))
            further = merged.select(F.col("component").alias("new"), F.col("new").alias("newer"))
            renamed = staged(merged.join(further, "new", "left")
                             .select("component", F.coalesce("newer", "new").alias("new")), "renamed")
            entries = (entries.join(renamed, "component", "left")
                       .select("id", "bucket", F.coalesce("new", "component").alias("component")))
        productive = n_new >= tested / 10
        turn += 1
