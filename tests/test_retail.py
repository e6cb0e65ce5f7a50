"""Retail star schema: Spark plans against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_matches_sql, spark_rows
from lakeworks.plans import retail, retail_sql


@pytest.mark.parametrize("fn,sql", [
    (retail.order_line_fact_query, retail_sql.ORDER_LINE_FACT_SQL),
    (retail.sales_by_region_segment_query, retail_sql.SALES_BY_REGION_SEGMENT_SQL),
    (retail.customer_dim_frame, retail_sql.CUSTOMER_DIM_SQL),
    (retail.date_dim_frame, retail_sql.DATE_DIM_SQL),
    (retail.sales_by_brand_frame, retail_sql.SALES_BY_BRAND_SQL),
    (retail.sales_by_manufacturer_frame, retail_sql.SALES_BY_MANUFACTURER_SQL),
    (retail.reconcile_landed_keys, retail_sql.RECONCILE_LANDED_KEYS_SQL),
    (retail.first_n_order_keys, retail_sql.FIRST_N_ORDER_KEYS_SQL),
    (retail.landing_fact_frame, retail_sql.LANDING_ORDER_LINE_FACT_SQL),
])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, where):
    tables = request.getfixturevalue(where)
    assert_matches_sql(fn(spark, tables), sql, tables)


def test_flagship_counts_orders_without_lines(spark):
    orders = spark.createDataFrame(
        [(1, 10, "O", 1.0, dt.datetime(1996, 1, 2), "1-URGENT"),
         (2, 10, "F", 1.0, dt.datetime(1996, 3, 4), "2-HIGH")],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string")
    lines = spark.createDataFrame(
        [(1, 5, 6, 1, 2.0, 100.0, 0.10, 0.05, "N", "O", dt.datetime(1996, 1, 9))],
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz")
    cust = spark.createDataFrame([(10, "c", 1, 0.0, "BUILDING")],
                                 "c_custkey long, c_name string, c_nationkey int, c_acctbal double, "
                                 "c_mktsegment string")
    nation = spark.createDataFrame([(1, "N1", 0)], "n_nationkey int, n_name string, n_regionkey int")
    region = spark.createDataFrame([(0, "R0")], "r_regionkey int, r_name string")
    fact = retail.order_line_fact(orders, lines)
    assert fact.count() == 2
    got = fact.where("ol_orderkey = 1").select("ol_netprice", "ol_grossprice").first()
    assert got[0] == pytest.approx(90.0) and got[1] == pytest.approx(94.5)
    out = retail.sales_by_region_segment(orders, lines, cust, nation, region).first()
    assert out["no_orders"] == 2 and out["no_customers"] == 1
    assert out["avg_price"] == pytest.approx(94.5)


def test_date_dim_edges(spark):
    orders = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2024, 3, 1),), (None,)],
                                   "o_orderdate date")
    rows = spark_rows(retail.date_dim(orders).orderBy("date"))
    assert [r[0] for r in rows] == [20240228, 20240229, 20240301]
    assert rows[0][3] == 202402
    empty = spark.createDataFrame([(None,)], "o_orderdate date")
    assert retail.date_dim(empty).count() == 0


def test_snapshots_scope_keys_and_check_bound(spark):
    orders = spark.createDataFrame([(7, dt.date(1996, 1, 1)), (7, dt.date(1996, 1, 1))],
                                   "o_orderkey long, o_orderdate date")
    snap = retail.daily_snapshots(orders, "2022-01-01", "2022-01-03", "o_orderkey", "o_orderdate")
    rows = sorted(spark_rows(snap.select("o_orderkey", "o_orderdate")))
    assert rows[0] == (20220101 * 100_000_000 + 7, dt.date(2022, 1, 1))
    assert len(rows) == 4
    bad = spark.createDataFrame([(100_000_000,)], "o_orderkey long")
    with pytest.raises(retail.KeyRangeError):
        retail.check_key_bound(bad, "o_orderkey")


def test_salted_landing_join_gives_the_same_rows(spark, sf01):
    from rowcompare import assert_same_rows as same

    from lakeworks.session import load
    orders, lines = load(spark, sf01, "landed_orders"), load(spark, sf01, "landed_lines")
    plain = retail.order_line_stream_fact(orders, lines)
    salted = retail.order_line_stream_fact(orders, lines, salt_buckets=5)
    assert salted.columns == plain.columns
    same(spark_rows(salted), spark_rows(plain))
