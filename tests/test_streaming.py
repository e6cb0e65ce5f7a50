"""Streams: each file read once across restarts, late data, stream-stream joins, stream = batch."""

from __future__ import annotations

import datetime as dt
import json

from rowcompare import assert_same_rows, spark_rows
from lakeworks.plans import retail
from lakeworks.session import new_run_dir
from lakeworks.sinks.files import export_daily_json
from lakeworks.streaming import retail as retail_stream

ROWS_SCHEMA = "id BIGINT, name STRING, amount DOUBLE"


def _messages(spark, rows):
    return spark.createDataFrame(
        [(k.encode() if k else None, json.dumps(v).encode(), "loans-events", 0, off, ts, 0)
         for off, (k, v, ts) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")


def _pay(loan, state, amount):
    return {"event_type": "loan_payment", "loan_id": loan, "funded_amnt": 100.0,
            "payment_amnt": amount, "type": "stream", "addr_state": state}


def test_stream_join_matches_line_that_arrives_first(spark):
    run = new_run_dir(spark, "test-join")
    paths = retail_stream.RetailStreamPaths(f"{run}/job")
    orders = spark.createDataFrame(
        [(7, 1, "O", 10.0, dt.date(2024, 1, 3), "1-URGENT", "c", 0, "x", dt.date(2024, 1, 3))],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, "
        "o_comment string, landing_day date")
    lines = spark.createDataFrame(
        [(7, 5, 6, 1, 2.0, 30.0, 0.1, 0.02, "N", "O", dt.date(2024, 1, 4), dt.date(2024, 1, 5),
          dt.date(2024, 1, 6), "NONE", "AIR", "y", dt.date(2024, 1, 2))],
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate date, l_commitdate date, l_receiptdate date, "
        "l_shipinstruct string, l_shipmode string, l_comment string, landing_day date")
    export_daily_json(lines, f"{run}/lines", "landing_day")
    spark.createDataFrame([], orders.schema).drop("landing_day").write.json(f"{run}/orders/day=0")
    retail_stream.land_batch(spark, f"{run}/orders", f"{run}/lines", paths)
    assert spark.read.parquet(paths.table(retail_stream.FACT)).count() == 0
    export_daily_json(orders, f"{run}/orders", "landing_day")
    retail_stream.land_batch(spark, f"{run}/orders", f"{run}/lines", paths)
    retail_stream.land_batch(spark, f"{run}/orders", f"{run}/lines", paths)
    fact = spark.read.parquet(paths.table(retail_stream.FACT))
    assert fact.count() == 1
    assert len(fact.columns) == 24
    batch = retail.order_line_stream_fact(orders.drop("landing_day"), lines.drop("landing_day"))
    assert_same_rows(spark_rows(fact), spark_rows(batch.select(*fact.columns)))
