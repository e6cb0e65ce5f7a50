"""File exports: headed CSV in a chosen number of files and JSON in one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV dialect used for both writing and reading back: RFC 4180 quoting, values that span lines,
# and leading or trailing spaces kept as data (Spark trims them by default).
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _same_location(a: str, b: str) -> bool:
    return a.rstrip("/").replace("file:", "") == b.rstrip("/").replace("file:", "")


def export_csv(df: DataFrame, path: str, files: int | None = None, header: bool = True,
               mode: str = "overwrite") -> None:
    """Write ``df`` as CSV at ``path``, in exactly ``files`` files when given.

    Rows are spread round-robin, so files have about equal size and none is empty unless there
    are fewer rows than files.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).options(**CSV_OPTIONS).option("header", header).csv(path)


def read_csv_text(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV written by ``export_csv`` with every column as a string.

    NULL was written as nothing and an empty string as two quotes; a null mark that no value has keeps
    them apart.
    """
    return spark.read.options(**CSV_OPTIONS).option("nullValue", "\ue000").option("header", header).csv(path)


def organized_by(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``cols`` with a hash of the whole row as tiebreaker.

    Writing this with ``partitionBy(*cols)`` gives about ``partitions`` plus one file per folder,
    instead of one file per task and folder, and a value that holds a large share of the rows is
    spread over several writers rather than one. The hash is deterministic, so retried tasks write
    the same rows.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in cols], F.xxhash64(*[F.col(c) for c in df.columns]))


def export_daily_json(df: DataFrame, path: str, day_col: str, folder_col: str = "day",
                      partitions: int | None = None) -> None:
    """Write ``df`` as JSON in one folder per day (``<folder_col>=yyyyMMdd``).

    The day is carried by the folder, not the records. Dynamic partition overwrite replaces only
    the days present in ``df``; other days' folders stay as they are. Rows are organized by day
    first (``organized_by``), so the file count stays near ``partitions`` plus the number of days.
    """
    out = df.withColumn(folder_col, F.date_format(F.to_date(day_col), "yyyyMMdd")).drop(day_col)
    (organized_by(out, [folder_col], partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(folder_col).json(path))


def read_daily_json(spark: SparkSession, path: str, schema: str | None = None,
                    folder_col: str = "day", day_col: str = "landing_day") -> DataFrame:
    """Read folders written by ``export_daily_json``, restoring the day column from the folder."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(f"{schema}, {folder_col} STRING")
    df = reader.json(path)
    return df.withColumn(day_col, F.to_date(F.col(folder_col).cast("string"), "yyyyMMdd")) \
        .drop(folder_col)


def compact(spark: SparkSession, src: str, dst: str, rows_per_file: int = 1_000_000,
            fmt: str = "parquet") -> DataFrame:
    """Rewrite the table at ``src`` as fewer, larger files at ``dst``; contents unchanged.

    Source and destination must differ: overwriting a path that the plan also reads would delete
    its input. The rebalance hint lets adaptive execution size the write tasks, and no file holds
    more than ``rows_per_file`` rows.
    """
    if _same_location(src, dst):
        raise ValueError("compaction must write to a new location")
    df = spark.read.format(fmt).load(src)
    (df.hint("rebalance").write.mode("errorifexists").format(fmt)
     .option("maxRecordsPerFile", rows_per_file).save(dst))
    return spark.read.format(fmt).load(dst)
