"""Loan cleaning, reports, table writes and the versioned per-state counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_matches_sql, assert_same_rows, spark_rows
from lakeworks.functions.dates import month_start
from lakeworks.plans import loans, loans_sql


@pytest.mark.parametrize("fn,sql", [
    (loans.clean_loans_table, loans_sql.CLEAN_LOANS_SQL),
    (loans.loan_report_by_application_type, loans_sql.LOAN_REPORT_BY_APPLICATION_TYPE_SQL),
    (loans.loan_report_by_purpose, loans_sql.LOAN_REPORT_BY_PURPOSE_SQL),
    (loans.loan_counts_by_state, loans_sql.LOAN_COUNTS_BY_STATE_SQL),
    (loans.loan_column_profile, loans_sql.LOAN_COLUMN_PROFILE_SQL),
    (loans.literal_view_join, loans_sql.LITERAL_VIEW_JOIN_SQL),
    (loans.loans_per_valid_state, loans_sql.LOANS_PER_VALID_STATE_SQL),
    (loans.replace_table_schema, loans_sql.REPLACED_SCHEMA_SQL),
    (loans.external_loans_table, loans_sql.ALL_LOANS_SQL),
    (loans.delete_state_rows, loans_sql.STATE_COUNTS_V1_SQL),
    (loans.update_state_count, loans_sql.STATE_COUNTS_V2_SQL),
    (loans.upsert_state_counts, loans_sql.STATE_COUNTS_V3_SQL),
    (loans.state_counts_as_of, loans_sql.STATE_COUNTS_V1_SQL),
    (loans.revert_state_counts, loans_sql.REVERT_STATE_COUNTS_SQL),
    (loans.state_change_history, loans_sql.STATE_CHANGE_HISTORY_SQL),
    (loans.loan_versions_job, loans_sql.STATE_COUNTS_V1_SQL),
])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, where):
    tables = request.getfixturevalue(where)
    assert_matches_sql(fn(spark, tables), sql, tables)


def test_month_start_edges(spark):
    df = spark.createDataFrame([("Mar-2016",), ("junk",), (None,), ("",), ("2016-03",)], "s string")
    got = [r[0] for r in df.select(month_start("s")).collect()]
    assert got == [dt.date(2016, 3, 1), None, None, None, None]


def test_report_excludes_cutoff_month(spark):
    rows = spark.createDataFrame(
        [(dt.date(2016, 12, 1), "CA", "Individual", 10.0), (dt.date(2017, 1, 1), "CA", "Individual", 5.0),
         (None, "CA", "Individual", 7.0)],
        "loan_issue_date date, addr_state string, application_type string, loan_amnt double")
    out = spark_rows(loans.loan_report(rows, "2016-12-01", "application_type"))
    assert out == [("CA", "Individual", 5.0, 5.0)]


def test_export_csv_round_trip(spark, sf01):
    back = loans.export_loans_csv(spark, sf01)
    src = loans.loans_frame(spark, sf01)
    assert back.count() == src.count()
    assert back.inputFiles() and len(back.inputFiles()) == 8
    assert_same_rows(spark_rows(back.select(F.col("loan_id").cast("long"))),
                     spark_rows(src.select("loan_id")))
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)


def test_preview_rows_are_table_rows(spark, sf01):
    got = loans.preview_loans(spark, sf01)
    assert got.count() == 10
    assert got.exceptAll(loans.loans_frame(spark, sf01)).count() == 0
