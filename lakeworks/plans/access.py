"""Customer data as seen by a reader, and who can read or change which table.

``masked_customers`` shows phone and address only to members of ``managers``;
``visible_customers`` keeps rows by per-group row policies; ``table_access`` lists effective
SELECT and MODIFY privileges from grants, revocations and group memberships.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators.governance import effective_access, filter_rows, mask_columns, reader_groups
from lakeworks.session import load

# Column -> group whose members see the value; everyone else sees REDACTED.
CUSTOMER_MASKS = {"c_phone": "managers", "c_address": "managers"}

# Row policies: (group, predicate); a reader sees rows that any of its groups' predicates accept.
CUSTOMER_ROW_POLICIES = (
    ("managers", "TRUE"),
    ("loan_officers", "c_acctbal >= 0"),
    ("marketing", "c_mktsegment = 'HOUSEHOLD'"),
)


def masked_customers(spark: SparkSession, tables_dir: str, reader: str) -> DataFrame:
    groups = reader_groups(load(spark, tables_dir, "memberships"), reader)
    return mask_columns(load(spark, tables_dir, "customer_stg"), CUSTOMER_MASKS, groups)


def visible_customers(spark: SparkSession, tables_dir: str, reader: str,
                      policies: Sequence = CUSTOMER_ROW_POLICIES) -> DataFrame:
    groups = reader_groups(load(spark, tables_dir, "memberships"), reader)
    return filter_rows(load(spark, tables_dir, "customer_stg"), policies, groups)


def table_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_access(load(spark, tables_dir, "grants"), load(spark, tables_dir, "memberships"),
                            load(spark, tables_dir, "securables"))
