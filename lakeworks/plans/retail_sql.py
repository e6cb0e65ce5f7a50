"""Reference SQL for the retail queries, written for DuckDB over the same tables registered as views.

Tests run these next to the Spark plans and compare the results. Each constant is named for what
it computes.
"""

ORDER_LINE_FACT_SQL = """
SELECT o.o_orderkey AS ol_orderkey, o.o_custkey AS ol_custkey, o.o_orderstatus AS ol_orderstatus,
       CAST(o.o_orderdate AS DATE) AS ol_orderdate,
       CAST(strftime(CAST(o.o_orderdate AS DATE), '%Y%m%d') AS INTEGER) AS ol_orderdatekey,
       o.o_orderpriority AS ol_orderpriority,
       l.l_partkey AS ol_partkey, l.l_suppkey AS ol_suppkey, l.l_linenumber AS ol_linenumber,
       l.l_quantity AS ol_quantity, l.l_extendedprice AS ol_extendedprice,
       l.l_discount AS ol_discount,
       l.l_extendedprice - l.l_extendedprice * l.l_discount AS ol_netprice,
       l.l_tax AS ol_tax,
       (l.l_extendedprice - l.l_extendedprice * l.l_discount) * (1 + l.l_tax) AS ol_grossprice,
       l.l_returnflag AS ol_returnflag, l.l_linestatus AS ol_linestatus,
       CAST(l.l_shipdate AS DATE) AS ol_shipdate
FROM orders o LEFT JOIN lineitem l ON o.o_orderkey = l.l_orderkey
"""

SALES_BY_REGION_SEGMENT_SQL = """
WITH fact AS (
  SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, l.l_quantity,
         l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax) AS gross
  FROM orders o LEFT JOIN lineitem l ON o.o_orderkey = l.l_orderkey
)
SELECT CAST(year(f.o_orderdate) AS INTEGER) AS order_year, r.r_name AS region, n.n_name AS nation,
       c.c_mktsegment AS mkt_segment,
       count(DISTINCT f.o_custkey) AS no_customers, count(DISTINCT f.o_orderkey) AS no_orders,
       CAST(sum(f.gross) AS DOUBLE) AS total_price, CAST(avg(f.gross) AS DOUBLE) AS avg_price,
       CAST(min(f.gross) AS DOUBLE) AS min_price, CAST(max(f.gross) AS DOUBLE) AS max_price,
       CAST(sum(f.l_quantity) AS DOUBLE) AS total_qty
FROM fact f
LEFT JOIN customer c ON f.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY ALL
"""

CUSTOMER_DIM_SQL = """
SELECT c.*, n.n_nationkey, n.n_name, n.n_regionkey, r.r_regionkey, r.r_name
FROM customer_stg c
LEFT JOIN nation n ON CAST(c.c_nationkey AS BIGINT) = CAST(n.n_nationkey AS BIGINT)
LEFT JOIN region r ON CAST(n.n_regionkey AS BIGINT) = CAST(r.r_regionkey AS BIGINT)
"""

DATE_DIM_SQL = """
WITH b AS (SELECT min(o_orderdate) AS lo, max(o_orderdate) AS hi FROM landed_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
      FROM b WHERE lo IS NOT NULL)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(strftime(date, '%Y%m') AS INTEGER) AS year_month
FROM d
"""

PART_DIM_SQL = "SELECT * FROM part_stg"

LANDING_FACT_SQL = """
SELECT CAST(o.o_orderdate AS DATE) AS orderdate,
       CAST(strftime(CAST(o.o_orderdate AS DATE), '%Y%m%d') AS INTEGER) AS orderdatekey,
       l.l_partkey AS partkey,
       CAST(CAST(l.l_extendedprice AS FLOAT) AS DOUBLE) AS price,
       CAST(CAST(l.l_quantity AS FLOAT) AS DOUBLE) AS qty
FROM landed_orders o JOIN landed_lines l ON o.o_orderkey = l.l_orderkey
"""

SALES_BY_BRAND_SQL = f"""
WITH fact AS ({LANDING_FACT_SQL})
SELECT f.orderdatekey AS ol_orderdatekey, f.orderdate, p.p_brand AS brand, p.p_type AS type,
       sum(f.price) AS total_price, sum(f.qty) AS total_quantity
FROM fact f JOIN part_stg p ON f.partkey = p.p_partkey
GROUP BY ALL
HAVING sum(f.price) > 0
"""

SALES_BY_MANUFACTURER_SQL = f"""
WITH fact AS ({LANDING_FACT_SQL})
SELECT f.orderdatekey, f.orderdate, p.p_mfgr AS mfgr,
       sum(f.price) AS total_price, sum(f.qty) AS total_quantity
FROM fact f LEFT JOIN part_stg p ON f.partkey = p.p_partkey
GROUP BY ALL
HAVING sum(f.price) > 0
"""

RECONCILE_LANDED_KEYS_SQL = """
SELECT 'landed_orders' AS table_name, min(o_orderkey) AS min_key, max(o_orderkey) AS max_key,
       count(DISTINCT o_orderkey) AS distinct_keys, count(*) AS row_count FROM landed_orders
UNION ALL
SELECT 'landed_lines', min(l_orderkey), max(l_orderkey), count(DISTINCT l_orderkey), count(*)
FROM landed_lines
"""

FIRST_N_ORDER_KEYS_SQL = """
SELECT l_orderkey FROM lineitem WHERE l_orderkey IS NOT NULL ORDER BY l_orderkey LIMIT 1000
"""

LANDING_ORDER_LINE_FACT_SQL = """
SELECT o.o_orderkey AS ol_orderkey, o.o_custkey AS ol_custkey, o.o_orderstatus AS ol_orderstatus,
       CAST(o.o_orderdate AS DATE) AS ol_orderdate,
       CAST(strftime(CAST(o.o_orderdate AS DATE), '%Y%m%d') AS INTEGER) AS ol_orderdatekey,
       o.o_orderpriority AS ol_orderpriority, o.o_clerk AS ol_clerk,
       o.o_shippriority AS ol_shippriority, o.o_comment AS ol_comment,
       l.l_partkey AS ol_partkey, l.l_suppkey AS ol_suppkey, l.l_linenumber AS ol_linenumber,
       CAST(l.l_quantity AS FLOAT) AS ol_quantity,
       CAST(l.l_extendedprice AS FLOAT) AS ol_extendedprice,
       CAST(l.l_discount AS FLOAT) AS ol_discount, CAST(l.l_tax AS FLOAT) AS ol_tax,
       l.l_returnflag AS ol_returnflag, l.l_linestatus AS ol_linestatus,
       l.l_shipdate AS ol_shipdate, l.l_commitdate AS ol_commitdate,
       l.l_receiptdate AS ol_receiptdate, l.l_shipinstruct AS ol_shipinstruct,
       l.l_shipmode AS ol_shipmode, l.l_comment AS ol_line_comment
FROM landed_orders o JOIN landed_lines l ON o.o_orderkey = l.l_orderkey
"""

STAGED_ROW_COUNTS_SQL = """
SELECT 'region' AS source_table, 'region_stg' AS staged_table, count(*) AS row_count FROM region
UNION ALL SELECT 'nation', 'nation_stg', count(*) FROM nation
UNION ALL SELECT 'customer', 'customer_stg', count(*) FROM customer
UNION ALL SELECT 'supplier', 'supplier_stg', count(*) FROM supplier
UNION ALL SELECT 'part', 'part_stg', count(*) FROM part
UNION ALL SELECT 'orders', 'orders_stg', count(*) FROM orders
UNION ALL SELECT 'lineitem', 'lineitem_stg', count(*) FROM lineitem
"""
