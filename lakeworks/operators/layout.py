"""File layout: clustering rows for data skipping, and per-file layout reports.

Parquet keeps min/max statistics per file and row group, so a filter on a clustered column can
skip files whose range excludes the value. Clustering is a rewrite to a new location: the rows
never change, only which file holds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sinks.files import organized_by

# Bits of each column's bucket that are interleaved into the Z-order value (256 buckets).
ZORDER_BITS = 8


SAMPLED = 64


def _bucket(df: DataFrame, col: str, buckets: int) -> "F.Column":
    """An order-preserving bucket number in ``[0, buckets)`` of any sortable column.

    Boundaries are whole values taken from a random sample of ``SAMPLED`` rows per bucket, so buckets
    hold about equally many rows, and the driver gets as few values whatever the table size.
    """
    drawn = df.select(col).where(F.col(col).isNotNull()).orderBy(F.rand(17)).limit(SAMPLED * buckets)
    values = sorted(r[0] for r in drawn.collect())
    bounds = sorted({values[i * len(values) // buckets] for i in range(1, buckets)}) if values else []
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(col))), F.lit(0))


def zorder_value(df: DataFrame, cols: Sequence[str], bits: int = ZORDER_BITS) -> "F.Column":
    """Interleave the bits of each column's bucket so nearby values in all columns sort together."""
    buckets = [_bucket(df, c, 1 << bits) for c in cols]
    z = F.lit(0).cast("long")
    k = len(cols)
    for i in range(bits):
        for j, b in enumerate(buckets):
            bit = F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * k + j))
    return z


def cluster(df: DataFrame, cols: Sequence[str], dst: str, files: int | None = None,
            src: str | None = None) -> None:
    """Write ``df`` to ``dst`` with rows clustered on ``cols``; contents unchanged.

    One column is range-partitioned and sorted directly (Spark samples the boundaries); several
    columns are ordered by a Z-order value built from per-column quantile buckets. ``dst`` must
    not be where the rows are read from.
    """
    if src and src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("clustering must write to a new location")
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = clustered(df, cols, n)
    out.write.mode("errorifexists").parquet(dst)


def clustered(df: DataFrame, cols: Sequence[str], partitions: int) -> DataFrame:
    """``df`` range-partitioned and sorted on ``cols`` (one column) or their Z-order value.

    A hash of the whole row breaks ties in the range key, so a value that holds a large share of
    the rows is spread over several partitions (files) instead of landing in one task; each file
    still covers a narrow range. The hash is deterministic, so a retried task gets the same rows.
    """
    if len(cols) == 1:
        key = F.col(cols[0]).asc_nulls_first()
        return organized_by(df, list(cols), partitions).sortWithinPartitions(key)
    z = zorder_value(df, cols)
    return organized_by(df.withColumn("__z", z), ["__z"], partitions) \
        .sortWithinPartitions("__z").drop("__z")


def layout_report(spark: SparkSession, path: str, col: str,
                  partition_col: str | None = None) -> DataFrame:
    """Per data file: path, size in bytes, rows, and smallest and largest non-NULL ``col``.

    Uses the file metadata column, so the report is one scan of ``col`` and needs no listing on
    the driver. Files holding no rows do not appear.
    """
    df = spark.read.parquet(path)
    keys = [F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_bytes")]
    if partition_col:
        keys.append(F.col(partition_col))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                 F.min(col).alias("min_value"), F.max(col).alias("max_value"))
