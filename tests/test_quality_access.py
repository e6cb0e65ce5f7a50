"""Quality rules, masking, row policies and effective access."""

from __future__ import annotations

import datetime as dt

import pytest

from rowcompare import assert_matches_sql, assert_same_rows, spark_rows
from lakeworks.operators import governance as gov
from lakeworks.operators import quality as q
from lakeworks.plans import access, access_sql

RULES = {"valid_state": "length(addr_state) = 2"}


def test_expectation_actions(spark):
    df = spark.createDataFrame([("CA",), ("12",), ("Cal",), (None,)], "addr_state string")
    kept, obs = q.expect(df, RULES, "states")
    assert kept.count() == 4
    assert q.observed_counts(obs, RULES) == {"valid_state": (2, 2)}
    assert sorted(r[0] for r in q.drop_violations(df, RULES).collect()) == ["12", "CA"]
    report = spark_rows(q.expectation_report(df, RULES))
    assert report == [("valid_state", 2, 2)]
    with pytest.raises(Exception, match="valid_state"):
        q.fail_on_violation(df, RULES).collect()


def test_masking_and_row_policies(spark):
    customers = spark.createDataFrame([(1, "555", "addr", 10.0, "HOUSEHOLD"),
                                       (2, None, None, -5.0, "BUILDING")],
                                      "c_custkey long, c_phone string, c_address string, "
                                      "c_acctbal double, c_mktsegment string")
    members = spark.createDataFrame([("boss@x", "managers"), ("mk@x", "marketing"),
                                     ("odd@x", "Managers")], "user_name string, group_name string")
    boss = gov.mask_columns(customers, access.CUSTOMER_MASKS, gov.reader_groups(members, "boss@x"))
    assert spark_rows(boss.select("c_phone"))[0][0] == "555"
    nobody = gov.mask_columns(customers, access.CUSTOMER_MASKS, gov.reader_groups(members, "x@x"))
    assert {r[0] for r in nobody.select("c_phone").collect()} == {"REDACTED"}
    odd = gov.mask_columns(customers, access.CUSTOMER_MASKS, gov.reader_groups(members, "odd@x"))
    assert {r[0] for r in odd.select("c_address").collect()} == {"REDACTED"}
    mk = gov.filter_rows(customers, access.CUSTOMER_ROW_POLICIES, gov.reader_groups(members, "mk@x"))
    assert [r[0] for r in mk.select("c_custkey").collect()] == [1]
    assert gov.filter_rows(customers, access.CUSTOMER_ROW_POLICIES, []).count() == 0


def test_usage_needed_on_schema_and_catalog(spark):
    t = dt.datetime(2024, 1, 1)
    grants = spark.createDataFrame([
        ("g", "SELECT", "TABLE", "c.s.t", "GRANT", t),
        ("g", "USAGE", "CATALOG", "c", "GRANT", t),
        ("u2@x", "USAGE", "SCHEMA", "c.s", "GRANT", t),
        ("u2@x", "ALL PRIVILEGES", "TABLE", "c.s.t", "GRANT", t),
        ("u2@x", "MODIFY", "TABLE", "c.s.t", "REVOKE", t),
    ], "principal string, privilege string, securable_type string, securable_name string, "
       "action string, action_ts timestamp")
    members = spark.createDataFrame([("u1@x", "g", t), ("u2@x", "g", t)],
                                    "user_name string, group_name string, added_at timestamp")
    objects = spark.createDataFrame([("c.s.t", "TABLE", "c", "s", "t", "o")],
                                    "full_name string, securable_type string, catalog_name string, "
                                    "schema_name string, table_name string, owner string")
    got = spark_rows(gov.effective_access(grants, members, objects))
    assert_same_rows(got, [("u2@x", "c.s.t", "SELECT"), ("u2@x", "c.s.t", "MODIFY")])


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_effective_access_matches_sql(spark, request, where):
    tables = request.getfixturevalue(where)
    assert_matches_sql(access.table_access(spark, tables), access_sql.EFFECTIVE_ACCESS_SQL, tables)


def test_access_through_groups_is_listed_once_and_not_compared_for_each_user(spark):
    # Made-up users: all are in two groups that may read the same tables, and some also hold a table themselves.
    at = dt.datetime(2024, 1, 1)
    rights = [(g, "USAGE", at, "GRANT", place) for g in ("g1", "g2") for place in ("c", "c.s")]
    rights += [(g, "SELECT", at, "GRANT", f"c.s.t{i}") for g in ("g1", "g2") for i in range(5)]
    rights += [("u0@x", "SELECT", at, "GRANT", "c.s.t1"), ("u1@x", "MODIFY", at, "GRANT", "c.s.t1")]
    grants = spark.createDataFrame(rights, "principal string, privilege string, action_ts timestamp, action string, securable_name string")
    members = spark.createDataFrame([(f"u{i}@x", g) for i in range(6) for g in ("g1", "g2")], "user_name string, group_name string")
    objects = spark.createDataFrame([(f"c.s.t{i}", "TABLE", "c", "s") for i in range(5)],
                                    "full_name string, securable_type string, catalog_name string, schema_name string")
    found = gov.effective_access(grants, members, objects)
    assert_same_rows(spark_rows(found), [(f"u{i}@x", f"c.s.t{t}", "SELECT") for i in range(6) for t in range(5)]
                     + [("u1@x", "c.s.t1", "MODIFY")])
    # The full list, of users times tables, is not shuffled again to drop repeats.
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
