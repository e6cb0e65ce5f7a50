"""Reference SQL for the landing check, written for DuckDB over the same tables as views."""

LANDING_PROBLEMS_SQL = """
WITH l AS (
  SELECT *, l_orderkey AS order_key,
         count(*) OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice,
                        l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate,
                        l_shipinstruct, l_shipmode, l_comment) AS copies,
         count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS numbered
  FROM landed_lines),
o AS (SELECT *, o_orderkey AS order_key, count(*) OVER (PARTITION BY o_orderkey) AS copies FROM landed_orders),
found AS (
  SELECT order_key, 'order_without_lines' AS problem, landing_day FROM o
  WHERE order_key NOT IN (SELECT l_orderkey FROM landed_lines)
  UNION ALL SELECT order_key, 'lines_without_order', landing_day FROM l
  WHERE order_key NOT IN (SELECT o_orderkey FROM landed_orders)
  UNION ALL SELECT order_key, 'repeated_order', landing_day FROM o WHERE copies > 1
  UNION ALL SELECT order_key, 'repeated_line', landing_day FROM l WHERE copies > 1
  UNION ALL SELECT order_key, 'changed_line', landing_day FROM l WHERE copies < numbered)
SELECT order_key, problem, count(*) AS row_count, min(landing_day) AS first_day, max(landing_day) AS last_day
FROM found GROUP BY order_key, problem
"""
