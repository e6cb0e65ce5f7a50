"""Reference SQL for the loan event queries, written for DuckDB over the same tables as views.

A payload field is NULL when missing, when its JSON kind does not fit the declared type, or when
the payload is not valid JSON, matching the permissive parsing of the Spark plans.
"""

DECODED_EVENTS_SQL = """
WITH m AS (SELECT timezone('UTC', "timestamp") AS ts, decode(key) AS k,
                  CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
           FROM loan_messages)
SELECT ts AS "timestamp", k AS key,
  CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END
    AS event_type,
  CASE WHEN json_type(j, '$.loan_id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$.loan_id') AS INTEGER) END AS loan_id,
  CASE WHEN json_type(j, '$.funded_amnt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(CAST(json_extract(j, '$.funded_amnt') AS DOUBLE) AS FLOAT) END AS funded_amnt,
  CASE WHEN json_type(j, '$.payment_amnt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(CAST(json_extract(j, '$.payment_amnt') AS DOUBLE) AS FLOAT) END AS payment_amnt,
  CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
  CASE WHEN json_type(j, '$.addr_state') = 'VARCHAR' THEN json_extract_string(j, '$.addr_state') END
    AS addr_state
FROM m
"""

PAYMENTS_SQL = f"SELECT * FROM ({DECODED_EVENTS_SQL}) WHERE event_type = 'loan_payment'"

DAILY_TOTALS_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS eventdate, addr_state,
       sum(CAST(funded_amnt AS DOUBLE)) AS total_funded,
       sum(CAST(payment_amnt AS DOUBLE)) AS total_payment, count(*) AS total_payments
FROM ({PAYMENTS_SQL}) GROUP BY ALL
"""

ACTIVE_STATES_PER_DAY_SQL = f"""
SELECT eventdate, count(*) AS count FROM ({DAILY_TOTALS_SQL}) GROUP BY eventdate ORDER BY eventdate
"""

WINDOWED_TOTALS_FLAT_SQL = f"""
WITH p AS ({PAYMENTS_SQL}),
w AS (SELECT *, unnest([time_bucket(INTERVAL 5 MINUTE, "timestamp"),
                        time_bucket(INTERVAL 5 MINUTE, "timestamp") - INTERVAL 5 MINUTE]) AS window_start
      FROM p)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, addr_state,
       sum(CAST(funded_amnt AS DOUBLE)) AS total_funded,
       sum(CAST(payment_amnt AS DOUBLE)) AS total_payment, count(*) AS total_payments
FROM w GROUP BY ALL
"""

PAYMENT_RULE_REPORT_SQL = f"""
WITH b AS ({DECODED_EVENTS_SQL})
SELECT 'valid_kafka_message' AS rule, count(*) FILTER (WHERE key IS NOT NULL) AS passed,
       count(*) FILTER (WHERE key IS NULL) AS failed FROM b
UNION ALL
SELECT 'valid_timestamp',
       count(*) FILTER (WHERE event_type = 'loan_payment' AND "timestamp" > TIMESTAMP '2012-01-01'),
       count(*) FILTER (WHERE event_type = 'loan_payment'
                        AND NOT coalesce("timestamp" > TIMESTAMP '2012-01-01', false)) FROM b
UNION ALL
SELECT 'valid_payment',
       count(*) FILTER (WHERE event_type = 'loan_payment' AND payment_amnt > 0),
       count(*) FILTER (WHERE event_type = 'loan_payment' AND NOT coalesce(payment_amnt > 0, false))
FROM b
"""

RAW_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestampType
FROM loan_messages
"""

GOLD_PAYMENT_RULE_REPORT_SQL = f"""
SELECT 'valid_total_payment' AS rule, count(*) FILTER (WHERE total_payment > 0) AS passed,
       count(*) FILTER (WHERE NOT coalesce(total_payment > 0, false)) AS failed
FROM ({DAILY_TOTALS_SQL})
"""

_ONCE = '(SELECT DISTINCT ON (topic, "partition", "offset") * FROM loan_messages)'

LOAN_REPAYMENTS_SQL = f"""
WITH p AS ({PAYMENTS_SQL.replace("FROM loan_messages", "FROM " + _ONCE)}),
paid AS (SELECT loan_id, count(*) AS payments, coalesce(sum(CAST(payment_amnt AS DOUBLE)), 0) AS total_paid,
                max("timestamp") AS last_payment FROM p GROUP BY loan_id)
SELECT b.loan_id, b.funded_amnt, coalesce(payments, 0) AS payments, coalesce(total_paid, 0) AS total_paid,
       last_payment, coalesce(total_paid, 0) / nullif(b.funded_amnt, 0) AS paid_share
FROM (SELECT DISTINCT loan_id, funded_amnt FROM loans) b LEFT JOIN paid USING (loan_id)
"""
