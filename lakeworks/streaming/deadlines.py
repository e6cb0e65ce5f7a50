"""Orders joined with the lines that land near them, and a deadline after which both are forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.streaming.retail import RetailStreamPaths

JOINED, UNMATCHED_LINES = "order_lines_by_deadline", "lines_without_order"
WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def join_by_deadline(orders: DataFrame, lines: DataFrame, paths: RetailStreamPaths, early: str = "1 day",
                     late: str = "3 days", delay: str = "1 second", trigger: dict | None = None) -> StreamingQuery:
    """Join two streams of landed orders and lines within a time bound.

    A line belongs to an order of its key if it lands between ``early`` before and ``late`` after it. Table
    ``order_lines_by_deadline`` gets each such pair at once, and each order without lines, with NULL line
    columns, when the latest landing day of both streams, less ``delay``, is past its bound. Lines for which no
    order can come any more go to table ``lines_without_order``. The state so holds a few days only.

    Both streams must land together: what lands more than ``delay`` before the latest day of an earlier batch is
    too late and is dropped. Rows without a landing day never match nor expire and are left out; a NULL key
    matches nothing. A batch repeated after a crash replaces its own folder.
    """
    spark = orders.sparkSession
    landed = F.col("landing_day").isNotNull()
    left = orders.where(landed).select(
        F.coalesce(F.col("o_orderkey").cast("string"), F.lit("no order key")).alias("order_match"),
        F.col("landing_day").cast("timestamp").alias("order_at"), F.col("o_orderkey").alias("ol_orderkey"),
        F.col("o_custkey").alias("ol_custkey"), F.col("o_orderdate").alias("ol_orderdate"),
        F.col("landing_day").alias("order_day")).withWatermark("order_at", delay)
    right = lines.where(landed).select(
        F.coalesce(F.col("l_orderkey").cast("string"), F.lit("no line key")).alias("line_match"),
        F.col("landing_day").cast("timestamp").alias("line_at"), "l_orderkey",
        F.col("l_linenumber").alias("ol_linenumber"), F.col("l_partkey").alias("ol_partkey"),
        F.col("l_quantity").alias("ol_quantity"), F.col("l_extendedprice").alias("ol_extendedprice"),
        F.col("landing_day").alias("line_day")).withWatermark("line_at", delay)
    joined = left.join(right, F.expr(f"""order_match = line_match AND line_at >= order_at - INTERVAL {early}
                                         AND line_at <= order_at + INTERVAL {late}"""), "full_outer")
    of_line = ["ol_linenumber", "ol_partkey", "ol_quantity", "ol_extendedprice", "line_day"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for table, rows in (
                (JOINED, batch.where("order_day IS NOT NULL").select(
                    "ol_orderkey", "ol_custkey", "ol_orderdate", "order_day", *of_line)),
                (UNMATCHED_LINES, batch.where("order_day IS NULL").select("l_orderkey", *of_line))):
            rows.write.mode("overwrite").parquet(f"{paths.table(table)}/batch={batch_id}")
        batch.unpersist()

    # By default the slower stream sets the time, and a day without orders would hold all reports back.
    policy = spark.conf.get(WATERMARK_POLICY)
    spark.conf.set(WATERMARK_POLICY, "max")
    try:
        return (joined.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(JOINED))
                .trigger(**(trigger or {"availableNow": True})).start())
    finally:
        spark.conf.set(WATERMARK_POLICY, policy)


def read_joined(spark: SparkSession, paths: RetailStreamPaths, table: str = JOINED) -> DataFrame:
    """All that the batches so far wrote into a table."""
    return spark.read.parquet(paths.table(table)).drop("batch")
