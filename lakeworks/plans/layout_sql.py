"""Reference SQL for the layout and export jobs, written for DuckDB over the same tables as views."""

DAILY_JSON_COUNTS_SQL = """
SELECT landing_day, count(*) AS row_count FROM landed_orders GROUP BY landing_day
"""

DAILY_ORDER_SNAPSHOTS_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2022-01-30', INTERVAL 1 DAY)) AS DATE)
    AS snapshot_day)
SELECT CAST(strftime(d.snapshot_day, '%Y%m%d') AS BIGINT) * 100000000 + o.o_orderkey AS o_orderkey,
       o.o_custkey, o.o_orderstatus, o.o_totalprice, d.snapshot_day AS o_orderdate,
       o.o_orderpriority, d.snapshot_day
FROM orders o, days d
"""

ALL_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestampType
FROM loan_messages
"""
