"""Retail landing stream: typed ingestion of daily order and line files, the stream-stream
order-line fact, and refreshed dimensions and sales aggregates.

Landed files sit in one subfolder per landing day; the file streams read the folder tree
recursively and remember processed files in their checkpoints, so a restart or a rerun with no new
files adds nothing. Column types come from declared hints.

The order-line fact is an inner stream-stream join with no time bound: a line may arrive before
or long after its order and still match, so both sides stay in the join state. That keeps results
exact for late data. Bounding the state would need a watermark and a time bound on the join,
which drops pairs that arrive further apart than the bound, so it is not done here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.layout import cluster
from lakeworks.plans import retail
from lakeworks.sinks.tables import write_with_report
from lakeworks.sources.ingest import run_to_end, stream_files


@dataclass
class RetailStreamPaths:
    """Tables and checkpoints of the retail landing job, all under one root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


ORDERS_LANDING, LINES_LANDING = "orders_landing", "lineitem_landing"
FACT = "orders_lineitems_fct"


def ingest_landed(spark: SparkSession, landing_root: str, hints: str, target: str,
                  checkpoint: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append rows of newly landed JSON files (any depth under ``landing_root``) to ``target``,
    typed by ``hints``. ``max_files_per_trigger`` splits a large backlog into several
    micro-batches."""
    rows = stream_files(spark, landing_root, "json", schema=hints,
                        max_files_per_trigger=max_files_per_trigger)
    return (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(target))


def _stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.readStream.schema(T.StructType.fromDDL(schema)).parquet(path)


# Join-key salt buckets of the stream-stream join: the lines of one order key spread over this
# many state partitions, at the cost of keeping this many copies of each order in state.
STREAM_JOIN_SALT_BUCKETS = 4


def order_line_stream(spark: SparkSession, orders_path: str, lines_path: str, target: str,
                      checkpoint: str, trigger: dict | None = None,
                      salt_buckets: int = STREAM_JOIN_SALT_BUCKETS) -> StreamingQuery:
    """Join the landed order and line tables as streams into the 24-column fact (append).

    The join key is salted (see ``order_line_stream_fact``) so that an order key carrying a large
    share of the lines does not land in one state partition. The salt count is part of the
    query's state layout: keep it for the life of the checkpoint.
    """
    orders = _stream_parquet(spark, orders_path, retail.ORDER_HINTS)
    lines = _stream_parquet(spark, lines_path, retail.LINE_HINTS)
    fact = retail.order_line_stream_fact(orders, lines, salt_buckets)
    return (fact.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(target))


def land_batch(spark: SparkSession, orders_root: str, lines_root: str,
               paths: RetailStreamPaths) -> None:
    """Ingest whatever order and line files have landed, then extend the fact."""
    run_to_end(ingest_landed(spark, orders_root, retail.ORDER_HINTS, paths.table(ORDERS_LANDING),
                             paths.checkpoint(ORDERS_LANDING)))
    run_to_end(ingest_landed(spark, lines_root, retail.LINE_HINTS, paths.table(LINES_LANDING),
                             paths.checkpoint(LINES_LANDING)))
    run_to_end(order_line_stream(spark, paths.table(ORDERS_LANDING), paths.table(LINES_LANDING),
                                 paths.table(FACT), paths.checkpoint(FACT)))


def refresh_products(spark: SparkSession, paths: RetailStreamPaths, part: DataFrame,
                     customer: DataFrame, nation: DataFrame, region: DataFrame) -> None:
    """Rebuild the dimensions and both sales aggregates from the current fact.

    Each table is written to its own location, replacing the previous contents. Passed and failed
    counts of ``valid_partkey`` and ``valid_total_price`` are stored as ``<table>_rules``.
    """
    fact = spark.read.parquet(paths.table(FACT))
    write_with_report(part, retail.PART_RULES, paths.table("part_dim"), paths.table("part_dim_rules"))
    retail.customer_dim(customer, nation, region).write.mode("overwrite") \
        .parquet(paths.table("customer_nation_region_dim"))
    orders = spark.read.parquet(paths.table(ORDERS_LANDING))
    retail.date_dim(orders).write.mode("overwrite").parquet(paths.table("date_dim"))
    for name, build in (("orders_brand_aggregated", retail.sales_by_brand),
                        ("orders_mfgr_aggregated", retail.sales_by_manufacturer)):
        write_with_report(build(fact, part), retail.TOTAL_PRICE_RULES, paths.table(name),
                          paths.table(f"{name}_rules"), drop=True)


def cluster_fact(spark: SparkSession, paths: RetailStreamPaths, files: int | None = None) -> str:
    """Rewrite the fact clustered on order day and part key, at a new location."""
    dst = paths.table(f"{FACT}_clustered")
    cluster(spark.read.parquet(paths.table(FACT)), ["ol_orderdatekey", "ol_partkey"], dst, files)
    return dst
