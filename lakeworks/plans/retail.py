"""Retail star schema: staging, the order-line fact, dimensions and sales reports.

The batch path builds an order-line fact from orders and line items (every order kept, even
without lines) and a yearly report per region, nation and market segment. The landing path
types orders and lines landed as daily JSON files, joins them into a 24-column fact (inner join,
also usable on streams) and aggregates it per brand and per manufacturer.

Scale notes. Line items are the largest table, so the region report first reduces lines to one
row per order (partial aggregation happens before any shuffle), then joins orders 1:1; since
order keys are unique, that leaves one row per order and the order count needs no distinct
aggregation. Joins carry no broadcast hints: Spark broadcasts a side only when its plan statistics
put it under ``spark.sql.autoBroadcastJoinThreshold`` (nation and region always are), adaptive
execution re-checks the real sizes at runtime, and every other join is a sort-merge join on the
key, with skewed partitions split by adaptive execution. The brand and manufacturer reports
aggregate the fact per day and part key before the part lookup, so a part key that carries a large
share of lines collapses to one row per day before it reaches a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import date_key, day_scoped_key, key_out_of_bound
from lakeworks.functions.prices import gross_price, gross_price_direct, net_price
from lakeworks.operators.quality import drop_violations
from lakeworks.session import load, new_run_dir
from lakeworks.sinks.tables import write_with_report

# The seven source tables that the nightly job stages, dimensions first.
SOURCE_DIMENSIONS = ("region", "nation", "customer", "supplier", "part")
SOURCE_FACTS = ("orders", "lineitem")

# Optional descriptive columns carried into the fact when the input has them: source -> fact name.
OPTIONAL_ORDER_COLUMNS = {"o_clerk": "ol_clerk", "o_shippriority": "ol_shippriority",
                          "o_comment": "ol_comment"}
OPTIONAL_LINE_COLUMNS = {"l_commitdate": "ol_commitdate", "l_receiptdate": "ol_receiptdate",
                         "l_shipinstruct": "ol_shipinstruct", "l_shipmode": "ol_shipmode",
                         "l_comment": "ol_line_comment"}

# Column types of landed order and line JSON files (the landing type hints).
ORDER_HINTS = ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice FLOAT, "
               "o_orderdate DATE, o_orderpriority STRING, o_clerk STRING, o_shippriority INT, "
               "o_comment STRING")
LINE_HINTS = ("l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
              "l_quantity FLOAT, l_extendedprice FLOAT, l_discount FLOAT, l_tax FLOAT, "
              "l_returnflag STRING, l_linestatus STRING, l_shipdate DATE, l_commitdate DATE, "
              "l_receiptdate DATE, l_shipinstruct STRING, l_shipmode STRING, l_comment STRING")


def apply_hints(df: DataFrame, hints: str) -> DataFrame:
    """Cast the columns named in a DDL hint string to their hinted types; keep column order."""
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(hints)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                       if f.name in df.columns])


# --------------------------------------------------------------------------------------------
# Staging
# --------------------------------------------------------------------------------------------
def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                 parallel: bool = True) -> DataFrame:
    """Copy each table to ``<database>.<name>_stg``, replacing earlier copies.

    Dimension and fact copies are independent, so they run as concurrent Spark jobs. Returns
    ``source_table``, ``staged_table`` and ``row_count`` read back from the staged copies.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def copy(names: Sequence[str]) -> None:
        for name in names:
            if name in tables:
                tables[name].write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}_stg")

    dims = [n for n in tables if n not in SOURCE_FACTS]
    facts = [n for n in tables if n in SOURCE_FACTS]
    if parallel:
        with ThreadPoolExecutor(max_workers=2) as pool:
            for fut in [pool.submit(copy, dims), pool.submit(copy, facts)]:
                fut.result()
    else:
        copy(dims)
        copy(facts)
    counts = None
    for name in tables:
        one = spark.table(f"{database}.{name}_stg").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name.lower()).alias("source_table"),
                    F.lit(f"{name.lower()}_stg").alias("staged_table"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# --------------------------------------------------------------------------------------------
# Order-line fact (batch, left join)
# --------------------------------------------------------------------------------------------
def order_line_fact(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Every order with each of its lines; an order without lines gives one row of NULL lines.

    Columns follow the ``ol_`` naming; ``ol_orderdatekey`` is yyyyMMdd, ``ol_netprice`` is
    ``price - price * discount`` and ``ol_grossprice`` is ``net * (1 + tax)``.

    Built as an inner join plus the orders that have no line, rather than one left outer join:
    adaptive execution can split a skewed key on either side of an inner join (for a left outer
    join only on the orders side), and the orders without lines are found against the distinct
    line keys, which partial aggregation shrinks before the shuffle even when one order key holds
    a large share of the lines. The result is the same multiset of rows.
    """
    o, l = orders.alias("o"), lineitem.alias("l")
    matched = o.join(l, F.col("o.o_orderkey") == F.col("l.l_orderkey"), "inner")
    line_keys = lineitem.select(F.col("l_orderkey").alias("k")).distinct()
    lonely = o.join(line_keys, F.col("o.o_orderkey") == F.col("k"), "left_anti")
    return _fact_columns(matched, orders, lineitem, True) \
        .unionByName(_fact_columns(lonely, orders, lineitem, False))


def _fact_columns(j: DataFrame, orders: DataFrame, lineitem: DataFrame,
                  has_line: bool) -> DataFrame:
    def line(c: str):
        return F.col(f"l.{c}") if has_line else F.lit(None).cast(lineitem.schema[c].dataType)

    cols = [
        F.col("o.o_orderkey").alias("ol_orderkey"),
        F.col("o.o_custkey").alias("ol_custkey"),
        F.col("o.o_orderstatus").alias("ol_orderstatus"),
        F.to_date(F.col("o.o_orderdate")).alias("ol_orderdate"),
        date_key(F.col("o.o_orderdate")).alias("ol_orderdatekey"),
        F.col("o.o_orderpriority").alias("ol_orderpriority"),
    ]
    cols += [F.col(f"o.{src}").alias(dst) for src, dst in OPTIONAL_ORDER_COLUMNS.items()
             if src in orders.columns]
    cols += [
        line("l_partkey").alias("ol_partkey"),
        line("l_suppkey").alias("ol_suppkey"),
        line("l_linenumber").alias("ol_linenumber"),
        line("l_quantity").alias("ol_quantity"),
        line("l_extendedprice").alias("ol_extendedprice"),
        line("l_discount").alias("ol_discount"),
        net_price(line("l_extendedprice"), line("l_discount")).alias("ol_netprice"),
        line("l_tax").alias("ol_tax"),
        gross_price(line("l_extendedprice"), line("l_discount"), line("l_tax")).alias("ol_grossprice"),
        line("l_returnflag").alias("ol_returnflag"),
        line("l_linestatus").alias("ol_linestatus"),
        F.to_date(line("l_shipdate")).alias("ol_shipdate"),
    ]
    cols += [F.to_date(line(src)).alias(dst) if src.endswith("date") else line(src).alias(dst)
             for src, dst in OPTIONAL_LINE_COLUMNS.items() if src in lineitem.columns]
    return j.select(*cols)


# --------------------------------------------------------------------------------------------
# Flagship: sales per order year, region, nation and market segment
# --------------------------------------------------------------------------------------------
def _region_segment_from_orders(per_order: DataFrame, customer: DataFrame, nation: DataFrame,
                                region: DataFrame) -> DataFrame:
    c = customer.select(F.col("c_custkey").cast("long").alias("c_custkey"),
                        F.col("c_nationkey").cast("long").alias("c_nationkey"), "c_mktsegment")
    n = nation.select(F.col("n_nationkey").cast("long").alias("n_nationkey"), "n_name",
                      F.col("n_regionkey").cast("long").alias("n_regionkey"))
    r = region.select(F.col("r_regionkey").cast("long").alias("r_regionkey"), "r_name")
    j = (per_order.join(c, per_order["o_custkey"] == c["c_custkey"], "left")
         .join(n, F.col("c_nationkey") == F.col("n_nationkey"), "left")
         .join(r, F.col("n_regionkey") == F.col("r_regionkey"), "left"))
    return j.groupBy(
        F.year("o_orderdate").cast("int").alias("order_year"),
        F.col("r_name").alias("region"),
        F.col("n_name").alias("nation"),
        F.col("c_mktsegment").alias("mkt_segment"),
    ).agg(
        F.count_distinct("o_custkey").alias("no_customers"),
        F.count("o_orderkey").alias("no_orders"),
        F.sum("price_sum").alias("total_price"),
        (F.sum("price_sum") / F.sum("price_n")).alias("avg_price"),
        F.min("price_min").alias("min_price"),
        F.max("price_max").alias("max_price"),
        F.sum("qty_sum").alias("total_qty"),
    ).select("order_year", "region", "nation", "mkt_segment", "no_customers", "no_orders",
             F.col("total_price").cast("double"), F.col("avg_price").cast("double"),
             F.col("min_price").cast("double"), F.col("max_price").cast("double"),
             F.col("total_qty").cast("double"))


def _line_measures(price, qty) -> list:
    return [F.sum(price).alias("price_sum"), F.count(price).alias("price_n"),
            F.min(price).alias("price_min"), F.max(price).alias("price_max"),
            F.sum(qty).alias("qty_sum")]


def sales_by_region_segment(orders: DataFrame, lineitem: DataFrame, customer: DataFrame,
                            nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers, orders, gross-price statistics and quantity per order year, region, nation and
    market segment, over the order-line fact (orders without lines count as orders).

    Lines are first reduced to one row per order key; joining that to orders 1:1 gives the same
    sums, extremes and line counts as grouping the full fact, with far less data shuffled. Order
    keys are unique in ``orders``, so counting the per-order rows counts distinct orders.
    """
    gross = gross_price_direct("l_extendedprice", "l_discount", "l_tax")
    per_key = lineitem.groupBy("l_orderkey").agg(*_line_measures(gross, F.col("l_quantity")))
    per_order = orders.select("o_orderkey", "o_custkey", "o_orderdate") \
        .join(per_key, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return _region_segment_from_orders(per_order, customer, nation, region)


def sales_by_region_segment_from_fact(fact: DataFrame, customer: DataFrame, nation: DataFrame,
                                      region: DataFrame) -> DataFrame:
    """The flagship report computed from a stored order-line fact table."""
    gross = F.col("ol_extendedprice") * (F.lit(1) - F.col("ol_discount")) * (F.lit(1) + F.col("ol_tax"))
    per_order = fact.groupBy(
        F.col("ol_orderkey").alias("o_orderkey"), F.col("ol_custkey").alias("o_custkey"),
        F.col("ol_orderdate").alias("o_orderdate"),
    ).agg(*_line_measures(gross, F.col("ol_quantity")))
    return _region_segment_from_orders(per_order, customer, nation, region)


# --------------------------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------------------------
# Counted when the part dimension (every part row unchanged) is written, never enforced.
PART_RULES = {"valid_partkey": "p_partkey IS NOT NULL"}


def customer_dim(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """One wide row per customer row: customer columns, then nation, then region columns.

    A customer with a NULL or unknown nation keeps its row with NULL nation and region columns.
    """
    n, r = nation, region
    j = (customer.join(n, customer["c_nationkey"].cast("long") == n["n_nationkey"].cast("long"), "left")
         .join(r, n["n_regionkey"].cast("long") == r["r_regionkey"].cast("long"), "left"))
    return j.select(*customer.columns, *[n[c] for c in nation.columns],
                    *[r[c] for c in region.columns])


def date_dim(orders: DataFrame, date_col: str = "o_orderdate") -> DataFrame:
    """One row per day from the first to the last non-NULL order date, gaps included."""
    bounds = orders.agg(F.min(F.to_date(date_col)).alias("lo"), F.max(F.to_date(date_col)).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(date_key("date").alias("date_key"), "date",
                       F.year("date").alias("year"), date_key("date", "yyyyMM").alias("year_month"))


# --------------------------------------------------------------------------------------------
# Landing path: typed landed tables, inner-join fact, brand and manufacturer sales
# --------------------------------------------------------------------------------------------
def order_line_stream_fact(orders: DataFrame, lines: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """The 24-column landing fact: typed landed orders inner-joined to typed landed lines.

    Works on batch or streaming inputs (a stream-stream inner join needs no watermark). No net
    or gross price; ``ol_orderdatekey`` is the order date as yyyyMMdd.

    With ``salt_buckets`` above 1 the join key is salted: each order row is copied to every bucket
    and each line goes to one bucket chosen by a hash of the whole line, so the lines of one order
    key spread over that many join partitions while each line still meets exactly one copy of its
    order. Streams need this for hot keys, since adaptive skew handling applies to batch joins only.
    """
    o = apply_hints(orders, ORDER_HINTS)
    l = apply_hints(lines, LINE_HINTS)
    if salt_buckets > 1:
        o = o.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        l = l.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in l.columns]),
                                          F.lit(salt_buckets)).cast("int"))
        cond = (o["o_orderkey"] == l["l_orderkey"]) & (o["__salt"] == l["__salt"])
    else:
        cond = o["o_orderkey"] == l["l_orderkey"]
    j = o.join(l, cond, "inner")
    return j.select(
        F.col("o_orderkey").alias("ol_orderkey"), F.col("o_custkey").alias("ol_custkey"),
        F.col("o_orderstatus").alias("ol_orderstatus"), F.col("o_orderdate").alias("ol_orderdate"),
        date_key("o_orderdate").alias("ol_orderdatekey"),
        F.col("o_orderpriority").alias("ol_orderpriority"), F.col("o_clerk").alias("ol_clerk"),
        F.col("o_shippriority").alias("ol_shippriority"), F.col("o_comment").alias("ol_comment"),
        F.col("l_partkey").alias("ol_partkey"), F.col("l_suppkey").alias("ol_suppkey"),
        F.col("l_linenumber").alias("ol_linenumber"), F.col("l_quantity").alias("ol_quantity"),
        F.col("l_extendedprice").alias("ol_extendedprice"), F.col("l_discount").alias("ol_discount"),
        F.col("l_tax").alias("ol_tax"), F.col("l_returnflag").alias("ol_returnflag"),
        F.col("l_linestatus").alias("ol_linestatus"), F.col("l_shipdate").alias("ol_shipdate"),
        F.col("l_commitdate").alias("ol_commitdate"), F.col("l_receiptdate").alias("ol_receiptdate"),
        F.col("l_shipinstruct").alias("ol_shipinstruct"), F.col("l_shipmode").alias("ol_shipmode"),
        F.col("l_comment").alias("ol_line_comment"),
    )


TOTAL_PRICE_RULES = {"valid_total_price": "total_price > 0"}


def _fact_by_day_part(fact: DataFrame) -> DataFrame:
    return fact.groupBy("ol_orderdatekey", "ol_orderdate", "ol_partkey").agg(
        F.sum("ol_extendedprice").alias("price"), F.sum("ol_quantity").alias("qty"))


def sales_by_brand(fact: DataFrame, part: DataFrame) -> DataFrame:
    """Extended price and quantity per day, brand and part type over lines whose part exists.

    ``TOTAL_PRICE_RULES`` hold for the groups that the stored table keeps.
    """
    daily = _fact_by_day_part(fact)
    p = part.select("p_partkey", "p_brand", "p_type")
    j = daily.join(p, daily["ol_partkey"] == p["p_partkey"], "inner")
    totals = j.groupBy(
        "ol_orderdatekey", F.col("ol_orderdate").alias("orderdate"),
        F.col("p_brand").alias("brand"), F.col("p_type").alias("type"),
    ).agg(F.sum("price").alias("total_price"), F.sum("qty").alias("total_quantity"))
    return totals


def sales_by_manufacturer(fact: DataFrame, part: DataFrame) -> DataFrame:
    """Extended price and quantity per day and manufacturer; lines with no part count under NULL."""
    daily = _fact_by_day_part(fact)
    p = part.select("p_partkey", "p_mfgr")
    j = daily.join(p, daily["ol_partkey"] == p["p_partkey"], "left")
    return j.groupBy(
        F.col("ol_orderdatekey").alias("orderdatekey"), F.col("ol_orderdate").alias("orderdate"),
        F.col("p_mfgr").alias("mfgr"),
    ).agg(F.sum("price").alias("total_price"), F.sum("qty").alias("total_quantity"))


def keep_positive_totals(totals: DataFrame) -> DataFrame:
    """The groups whose total price is above 0."""
    return drop_violations(totals, TOTAL_PRICE_RULES)


# --------------------------------------------------------------------------------------------
# Daily landing snapshots and key reconciliation
# --------------------------------------------------------------------------------------------
class KeyRangeError(ValueError):
    """A key lies outside the range that day scoping can hold without collisions."""


def check_key_bound(df: DataFrame, key: str) -> None:
    """Raise ``KeyRangeError`` if any key is negative or at least 100,000,000."""
    if df.where(key_out_of_bound(key)).limit(1).count():
        raise KeyRangeError(f"{key} outside [0, 100000000): day-scoped keys would collide")


def daily_snapshots(df: DataFrame, start: str, end: str, key: str,
                    date_col: str | None = None) -> DataFrame:
    """One copy of ``df`` per day ``start <= d < end`` (ISO dates), with a ``snapshot_day`` column.

    The key becomes day-scoped (``yyyyMMdd * 100000000 + key``) and, when ``date_col`` is given,
    that column becomes the snapshot day. Each row is copied by a generator in its own task, so
    there is no join and every input partition writes its own copies.
    """
    days = F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1),
                      F.expr("INTERVAL 1 DAY"))
    stamped = df.select("*", F.explode(days).alias("snapshot_day"))
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(day_scoped_key("snapshot_day", key).alias(c))
        elif c == date_col:
            cols.append(F.col("snapshot_day").alias(c))
        else:
            cols.append(F.col(c))
    return stamped.select(*cols, "snapshot_day")


def reconcile_keys(left: DataFrame, left_key: str, left_name: str,
                   right: DataFrame, right_key: str, right_name: str) -> DataFrame:
    """Key range, distinct key count and row count of two tables, one row each."""
    def describe(df, key, name):
        return df.agg(F.min(key).cast("long").alias("min_key"), F.max(key).cast("long").alias("max_key"),
                      F.count_distinct(key).alias("distinct_keys"),
                      F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "min_key", "max_key", "distinct_keys",
                    "row_count")
    return describe(left, left_key, left_name).unionByName(describe(right, right_key, right_name))


# --------------------------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------------------------
def order_line_fact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_line_fact(load(spark, tables_dir, "orders"), load(spark, tables_dir, "lineitem"))


def sales_by_region_segment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {n: load(spark, tables_dir, n) for n in ("orders", "lineitem", "customer", "nation", "region")}
    return sales_by_region_segment(t["orders"], t["lineitem"], t["customer"], t["nation"],
                                   t["region"])


def customer_dim_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_dim(load(spark, tables_dir, "customer_stg"), load(spark, tables_dir, "nation"),
                        load(spark, tables_dir, "region"))


def date_dim_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_dim(load(spark, tables_dir, "landed_orders"))


def landing_fact_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_line_stream_fact(load(spark, tables_dir, "landed_orders"),
                                  load(spark, tables_dir, "landed_lines"))


def sales_by_brand_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_positive_totals(sales_by_brand(landing_fact_frame(spark, tables_dir),
                                               load(spark, tables_dir, "part_stg")))


def sales_by_manufacturer_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_positive_totals(sales_by_manufacturer(landing_fact_frame(spark, tables_dir),
                                                      load(spark, tables_dir, "part_stg")))


def reconcile_landed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_keys(load(spark, tables_dir, "landed_orders"), "o_orderkey", "landed_orders",
                          load(spark, tables_dir, "landed_lines"), "l_orderkey", "landed_lines")


def first_n_order_keys(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` smallest non-NULL line order keys, ascending, one row per line (top-k)."""
    li = load(spark, tables_dir, "lineitem")
    return li.where(F.col("l_orderkey").isNotNull()).select("l_orderkey") \
        .orderBy("l_orderkey").limit(n)


# --------------------------------------------------------------------------------------------
# Jobs that write tables
# --------------------------------------------------------------------------------------------
def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def part_dim_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write table ``part_dim`` (every staged part) and a report of ``valid_partkey`` beside it."""
    run = new_run_dir(spark, "part_dim")
    return write_with_report(load(spark, tables_dir, "part_stg"), PART_RULES, f"{run}/part_dim",
                             f"{run}/rule_report")


def customer_dim_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, customer_dim_frame(spark, tables_dir), "customer_nation_region_dim")


def date_dim_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, date_dim_frame(spark, tables_dir), "date_dim")


def sales_by_brand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write table ``orders_brand_aggregated`` and a report of the groups that its rule dropped."""
    run = new_run_dir(spark, "brand-sales")
    totals = sales_by_brand(landing_fact_frame(spark, tables_dir), load(spark, tables_dir, "part_stg"))
    return write_with_report(totals, TOTAL_PRICE_RULES, f"{run}/orders_brand_aggregated",
                             f"{run}/rule_report", drop=True)


def sales_by_manufacturer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write table ``orders_mfgr_aggregated`` and a report of the groups that its rule dropped."""
    run = new_run_dir(spark, "manufacturer-sales")
    totals = sales_by_manufacturer(landing_fact_frame(spark, tables_dir),
                                   load(spark, tables_dir, "part_stg"))
    return write_with_report(totals, TOTAL_PRICE_RULES, f"{run}/orders_mfgr_aggregated",
                             f"{run}/rule_report", drop=True)


def source_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: load(spark, tables_dir, n) for n in SOURCE_DIMENSIONS + SOURCE_FACTS}


def stage_source_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Copy the seven source tables to ``<name>_stg`` in a staging database."""
    from lakeworks.session import run_database
    db = database or run_database(spark, new_run_dir(spark, "staging"), "staging")
    return stage_tables(spark, source_tables(spark, tables_dir), db)


def retail_batch_job(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Nightly job: stage sources, write the order-line fact, then the region/segment report.

    Steps run in dependency order and each writes a table; a failing step stops the job and leaves
    the tables written so far. Adaptive execution sizes the order-line join and splits a hot order key.
    """
    from lakeworks.session import run_database
    db = database or run_database(spark, new_run_dir(spark, "retail-job"), "retail")
    stage_tables(spark, source_tables(spark, tables_dir), db).collect()
    fact = order_line_fact(spark.table(f"{db}.orders_stg"), spark.table(f"{db}.lineitem_stg"))
    fact.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.orders_lineitem_fct")
    report = sales_by_region_segment_from_fact(
        spark.table(f"{db}.orders_lineitem_fct"), spark.table(f"{db}.customer_stg"),
        spark.table(f"{db}.nation_stg"), spark.table(f"{db}.region_stg"))
    report.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.orders_region_mktsegment")
    return spark.table(f"{db}.orders_region_mktsegment")
