"""Batch readers: Parquet, CSV with or without a header, stored tables and literal views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# RFC 4180 quoting, values spanning lines, leading and trailing spaces kept as data.
CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, header: bool = True,
             infer_schema: bool = True, schema: str | None = None) -> DataFrame:
    """Read a CSV file or folder. Without a header, columns are named ``_c0``, ``_c1``, ...

    Types are inferred from the values unless ``schema`` is declared: whole numbers as int (or
    bigint when a value needs 64 bits), decimals as double, everything else as string.
    """
    reader = spark.read.option("header", header).options(**CSV_READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a stored table by its location."""
    return spark.read.format(fmt).options(**options).load(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by short or qualified name."""
    return spark.table(name)


def read_csv_frame(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV through the distributed pandas API and return a Spark DataFrame.

    The pandas-on-Spark frame is split across the cluster like any DataFrame; its default index
    is dropped on the way back, and whole-number columns come back as 64-bit integers, as pandas
    reads them.
    """
    import pyspark.pandas as ps

    # The index is dropped on the way back, so use the kind that costs no extra pass or shuffle.
    with ps.option_context("compute.default_index_type", "distributed"):
        pdf = ps.read_csv(path, header=0, quotechar='"', escapechar='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                          multiLine=True)
        sdf = pdf.to_spark()
    # pandas keeps whole numbers as 64-bit integers
    return sdf.select(*[F.col(f.name).cast("long").alias(f.name)
                        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                        else F.col(f.name) for f in sdf.schema.fields])


def register_view(spark: SparkSession, rows_or_df, name: str, schema: str | None = None) -> DataFrame:
    """Expose a DataFrame, or literal rows with a schema, to SQL as temporary view ``name``."""
    df = rows_or_df if isinstance(rows_or_df, DataFrame) else spark.createDataFrame(rows_or_df, schema)
    df.createOrReplaceTempView(name)
    return spark.table(name)
