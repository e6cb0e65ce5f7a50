"""Reference SQL for the customer merge, written for DuckDB over the same tables as views."""

CUSTOMER_COLUMNS = ("c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, "
                    "c_mktsegment, c_comment")

CUSTOMER_CDC_UPSERT_SQL = f"""
WITH src AS (SELECT DISTINCT {CUSTOMER_COLUMNS} FROM customer_cdc)
SELECT {CUSTOMER_COLUMNS} FROM customer_stg t
WHERE t.c_custkey NOT IN (SELECT c_custkey FROM src WHERE c_custkey IS NOT NULL)
UNION ALL
SELECT {CUSTOMER_COLUMNS} FROM src
"""

CUSTOMER_CHANGE_FEED_SQL = f"""
WITH src AS (SELECT DISTINCT {CUSTOMER_COLUMNS} FROM customer_cdc)
SELECT {CUSTOMER_COLUMNS}, 'insert' AS _change_type, 1::BIGINT AS _commit_version FROM src
WHERE c_custkey IS NULL OR c_custkey NOT IN (SELECT c_custkey FROM customer_stg)
UNION ALL
SELECT {', '.join('t.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))}, 'update_preimage', 1
FROM customer_stg t JOIN src s ON t.c_custkey = s.c_custkey
UNION ALL
SELECT {', '.join('s.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))}, 'update_postimage', 1
FROM customer_stg t JOIN src s ON t.c_custkey = s.c_custkey
"""

CUSTOMER_ROWS_SQL = f"SELECT {CUSTOMER_COLUMNS} FROM customer_stg"

CUSTOMER_RESTORE_SQL = f"""
WITH src AS (SELECT DISTINCT {CUSTOMER_COLUMNS} FROM customer_cdc),
merged AS ({CUSTOMER_CDC_UPSERT_SQL})
SELECT {', '.join('m.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))}, 'delete' AS _change_type,
       2::BIGINT AS _commit_version
FROM merged m WHERE m.c_custkey IS NULL OR m.c_custkey NOT IN (SELECT c_custkey FROM customer_stg)
UNION ALL
SELECT {', '.join('m.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))}, 'update_preimage', 2
FROM merged m JOIN customer_stg t ON m.c_custkey = t.c_custkey
WHERE ROW({', '.join('m.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))})
      IS DISTINCT FROM ROW({', '.join('t.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))})
UNION ALL
SELECT {', '.join('t.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))}, 'update_postimage', 2
FROM merged m JOIN customer_stg t ON m.c_custkey = t.c_custkey
WHERE ROW({', '.join('m.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))})
      IS DISTINCT FROM ROW({', '.join('t.' + c.strip() for c in CUSTOMER_COLUMNS.split(','))})
"""

CUSTOMER_HISTORY_SQL = """
WITH source AS (SELECT DISTINCT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment,
                       c_comment FROM customer_cdc),
changed AS (SELECT s.c_custkey FROM customer_stg s JOIN source n USING (c_custkey)
            WHERE (s.c_name, s.c_address, s.c_nationkey, s.c_phone, s.c_acctbal, s.c_mktsegment, s.c_comment)
              IS DISTINCT FROM
                  (n.c_name, n.c_address, n.c_nationkey, n.c_phone, n.c_acctbal, n.c_mktsegment, n.c_comment)),
versions AS (
  SELECT s.*, 0::BIGINT AS from_version, CASE WHEN c_custkey IN (FROM changed) THEN 1::BIGINT END AS to_version
  FROM customer_stg s
  UNION ALL
  SELECT n.*, 1, NULL FROM source n
  WHERE c_custkey IS NULL OR c_custkey IN (FROM changed) OR c_custkey NOT IN (SELECT c_custkey FROM customer_stg))
SELECT v.* EXCLUDE (from_version, to_version), n_name, r_name, from_version, to_version
FROM versions v LEFT JOIN (SELECT DISTINCT n_nationkey, n_name, n_regionkey FROM nation) ON c_nationkey = n_nationkey
LEFT JOIN (SELECT DISTINCT r_regionkey, r_name FROM region) ON n_regionkey = r_regionkey
"""
