"""Reference SQL for the loan queries, written for DuckDB over the same tables registered as views."""

CLEAN_LOANS_SQL = """
SELECT CASE WHEN regexp_matches(issue_d, '^[A-Z][a-z]{2}-[0-9]{4}$')
            THEN CAST(try_strptime(issue_d, '%b-%Y') AS DATE) END AS loan_issue_date, *
FROM loans WHERE length(addr_state) = 2
"""

LOAN_REPORT_BY_APPLICATION_TYPE_SQL = f"""
WITH clean AS ({CLEAN_LOANS_SQL})
SELECT addr_state, application_type, sum(loan_amnt) AS total_loan_amnt,
       avg(loan_amnt) AS avg_loan_amnt
FROM clean WHERE loan_issue_date > DATE '2016-12-01'
GROUP BY ALL ORDER BY total_loan_amnt DESC
"""

LOAN_REPORT_BY_PURPOSE_SQL = f"""
WITH clean AS ({CLEAN_LOANS_SQL})
SELECT addr_state, purpose, sum(loan_amnt) AS total_loan_amnt, avg(loan_amnt) AS avg_loan_amnt
FROM clean WHERE loan_issue_date > DATE '2015-12-01'
GROUP BY ALL ORDER BY total_loan_amnt DESC
"""

LOAN_COUNTS_BY_STATE_SQL = """
SELECT addr_state, count(*) AS count FROM loans GROUP BY ALL ORDER BY count
"""

LOANS_PER_VALID_STATE_SQL = """
SELECT addr_state, count(*) AS count FROM loans GROUP BY ALL HAVING length(addr_state) = 2
"""

REPLACED_SCHEMA_SQL = """
SELECT addr_state, count(*) AS count, sum(loan_amnt) AS total_loan_amnt
FROM loans GROUP BY ALL HAVING length(addr_state) = 2
"""

LOAN_COLUMN_PROFILE_SQL = """
SELECT 'addr_state' AS column_name, count(*) AS row_count, count(*) - count(addr_state) AS null_count,
       count(DISTINCT addr_state) AS distinct_count, min(addr_state) AS min_text,
       max(addr_state) AS max_text, CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num
FROM loans
UNION ALL
SELECT 'purpose', count(*), count(*) - count(purpose), count(DISTINCT purpose), min(purpose),
       max(purpose), NULL, NULL FROM loans
UNION ALL
SELECT 'application_type', count(*), count(*) - count(application_type),
       count(DISTINCT application_type), min(application_type), max(application_type), NULL, NULL
FROM loans
UNION ALL
SELECT 'loan_amnt', count(*), count(*) - count(loan_amnt), count(DISTINCT loan_amnt), NULL, NULL,
       min(loan_amnt), max(loan_amnt) FROM loans
"""

LITERAL_VIEW_JOIN_SQL = """
WITH merge_table(addr_state, count) AS (
  VALUES ('IA', 10::BIGINT), ('CA', 2500::BIGINT), ('OR', NULL::BIGINT))
SELECT m.addr_state, m.count, count(l.addr_state) AS loans_rows
FROM merge_table m LEFT JOIN loans l ON m.addr_state = l.addr_state
GROUP BY m.addr_state, m.count
"""

ALL_LOANS_SQL = "SELECT * FROM loans"

# The versioned per-state counts scenario, one statement per version.
STATE_COUNTS_V0_SQL = LOANS_PER_VALID_STATE_SQL
STATE_COUNTS_V1_SQL = f"SELECT * FROM ({STATE_COUNTS_V0_SQL}) WHERE addr_state <> 'IA'"
STATE_COUNTS_V2_SQL = f"""
SELECT addr_state, CASE WHEN addr_state = 'WA' THEN 270000 ELSE count END AS count
FROM ({STATE_COUNTS_V1_SQL})
"""
STATE_COUNTS_V3_SQL = f"""
WITH v2 AS ({STATE_COUNTS_V2_SQL}),
src(addr_state, count) AS (VALUES ('IA', 10::BIGINT), ('CA', 2500::BIGINT), ('OR', NULL::BIGINT))
SELECT * FROM v2 WHERE addr_state NOT IN (SELECT addr_state FROM src)
UNION ALL SELECT * FROM src
"""

REVERT_STATE_COUNTS_SQL = f"""
WITH v3 AS ({STATE_COUNTS_V3_SQL}), v1 AS ({STATE_COUNTS_V1_SQL})
SELECT v3.addr_state, v3.count, 'delete' AS _change_type, 4::BIGINT AS _commit_version
FROM v3 WHERE addr_state NOT IN (SELECT addr_state FROM v1)
UNION ALL
SELECT v1.addr_state, v1.count, 'insert', 4 FROM v1 WHERE addr_state NOT IN (SELECT addr_state FROM v3)
UNION ALL
SELECT v3.addr_state, v3.count, 'update_preimage', 4
FROM v3 JOIN v1 USING (addr_state) WHERE v3.count IS DISTINCT FROM v1.count
UNION ALL
SELECT v1.addr_state, v1.count, 'update_postimage', 4
FROM v3 JOIN v1 USING (addr_state) WHERE v3.count IS DISTINCT FROM v1.count
"""

STATE_CHANGE_HISTORY_SQL = f"""
WITH v0 AS ({STATE_COUNTS_V0_SQL}), v1 AS ({STATE_COUNTS_V1_SQL}),
v3 AS ({STATE_COUNTS_V3_SQL}),
src(addr_state) AS (VALUES ('IA'), ('CA'), ('OR'))
SELECT 0::BIGINT AS version, 'CREATE TABLE AS SELECT' AS operation,
       (SELECT count(*) FROM v0) AS num_inserted, 0::BIGINT AS num_updated, 0::BIGINT AS num_deleted
UNION ALL
SELECT 1, 'DELETE', 0, 0, (SELECT count(*) FROM v0 WHERE addr_state = 'IA')
UNION ALL
SELECT 2, 'UPDATE', 0, (SELECT count(*) FROM v1 WHERE addr_state = 'WA'), 0
UNION ALL
SELECT 3, 'MERGE', (SELECT count(*) FROM src WHERE addr_state NOT IN (SELECT addr_state FROM v1)),
       (SELECT count(*) FROM src WHERE addr_state IN (SELECT addr_state FROM v1)), 0
UNION ALL
SELECT 4, 'RESTORE',
       (SELECT count(*) FROM v1 WHERE addr_state NOT IN (SELECT addr_state FROM v3)),
       (SELECT count(*) FROM v1 JOIN v3 USING (addr_state) WHERE v1.count IS DISTINCT FROM v3.count),
       (SELECT count(*) FROM v3 WHERE addr_state NOT IN (SELECT addr_state FROM v1))
"""
