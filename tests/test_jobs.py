"""Whole jobs: landing check, repayments, customer history, widening files and closing windows."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from rowcompare import assert_matches_sql
from lakeworks.plans import customers_sql, history, landing, landing_sql, payments_sql, repayments
from lakeworks.session import load


@pytest.mark.parametrize("fn,sql", [
    (landing.landing_audit_job, landing_sql.LANDING_PROBLEMS_SQL),
    (repayments.loan_repayment_job, payments_sql.LOAN_REPAYMENTS_SQL),
    (history.customer_history_job, customers_sql.CUSTOMER_HISTORY_SQL),
])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, where):
    tables = request.getfixturevalue(where)
    assert_matches_sql(fn(spark, tables), sql, tables)


def test_every_payment_is_in_the_report_or_set_aside(spark, sf01, tmp_path):
    loans, messages = load(spark, sf01, "loans"), load(spark, sf01, "loan_messages")
    report = repayments.repayment_job(loans, messages.union(messages.limit(50)), str(tmp_path))
    counted = report.agg({"payments": "sum"}).first()[0]
    aside = spark.read.parquet(f"{tmp_path}/{repayments.UNMATCHED}").count()
    assert aside and counted + aside == repayments.unique_payments(messages).count()


def test_conflicting_changes_write_nothing(spark, sf01, tmp_path):
    tables = [load(spark, sf01, name) for name in ("customer_stg", "customer_cdc", "nation", "region")]
    other = tables[1].where("c_custkey IS NOT NULL").limit(1).selectExpr("* EXCEPT (c_name)", "'other' AS c_name")
    tables[1] = tables[1].unionByName(other)
    with pytest.raises(history.ConflictingRows):
        history.customer_history(*tables, f"{tmp_path}/history")
    assert not (tmp_path / "history").exists()
