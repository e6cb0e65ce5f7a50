"""Upkeep of partitioned tables: merge small files, but only in partitions that have several."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_FILE = 32 << 20
MERGED_FILE = 128 << 20


def partition_files(spark: SparkSession, table: str, col: str, small_bytes: int = SMALL_FILE) -> DataFrame:
    """Rows, files, bytes and small files of each partition, from file metadata alone."""
    files = (spark.table(table).groupBy(col, F.col("_metadata.file_path").alias("path"),
                                        F.col("_metadata.file_size").alias("size")).agg(F.count("*").alias("n")))
    return files.groupBy(col).agg(F.sum("n").alias("row_count"), F.count("*").alias("files"),
                                  F.sum("size").alias("bytes"), F.count_if(F.col("size") < small_bytes).alias("small"))


def merge_small_files(spark: SparkSession, table: str, col: str, folder: str, small_bytes: int = SMALL_FILE,
                      merged_bytes: int = MERGED_FILE) -> DataFrame:
    """Merge the files of each partition of ``table`` that has two or more small ones.

    ``table`` is partitioned by ``col``. The merged files are written to the new ``folder``; then the catalog is
    pointed at them, one partition at a time. Readers find either the old or the new files of a partition, so a
    stop at any point loses and repeats no rows, and the next run goes on with the rest. Old files stay for those
    who still read them. The partition of NULLs is left as it is.

    Returns one row per partition: ``col``, row_count, files_before, files_after, rewritten.
    """
    partition_files(spark, table, col, small_bytes).write.parquet(f"{folder}/before")
    before = spark.read.parquet(f"{folder}/before")
    # At least one file fewer than before, each as large as wanted; a partition of less becomes one file.
    n_files = F.greatest(F.lit(1), F.least(F.col("files") - 1, F.floor(F.col("bytes") / merged_bytes)))
    chosen = before.where((F.col("small") > 1) & F.col(col).isNotNull()).select(col, n_files.alias("n_files"))
    values = [r[0] for r in chosen.select(col).orderBy(col).collect()]
    if values:
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        rows = spark.table(table).where(F.col(col).isin(values))
        names = rows.columns
        (rows.select("*", place.alias("__place")).join(F.broadcast(chosen), col)
         .withColumn("__file", F.pmod("__place", "n_files")).repartition(F.col(col), F.col("__file"))
         .select(*names).write.partitionBy(col).parquet(f"{folder}/merged"))
        merged = spark.read.parquet(f"{folder}/merged")
        places = (merged.groupBy(F.col(col).cast("string").alias("value"))
                  .agg(F.min(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).alias("path")))
        for value, path in places.collect():
            quoted = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} PARTITION (`{col}` = '{value}') SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(table)
    after = partition_files(spark, table, col, small_bytes).select(F.col(col).alias("value"), F.col("files").alias("files_after"))
    return (before.join(after, F.col(col).eqNullSafe(F.col("value")))
            .select(col, "row_count", F.col("files").alias("files_before"), "files_after",
                    F.coalesce(F.col(col).isin(values), F.lit(False)).alias("rewritten")))
