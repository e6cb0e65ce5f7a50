"""Row changes, change capture, replay to a version, and history on hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, spark_rows
from lakeworks.operators import changes as ch
from lakeworks.operators.versions import VersionedTable
from lakeworks.session import new_run_dir

SCHEMA = "addr_state string, count bigint"


def test_version_walkthrough(spark):
    # made-up starting counts for the walk-through
    base = spark.createDataFrame([("CA", 50), ("IA", 3), ("OR", 8), ("WA", 20)], SCHEMA)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'test-versions')}/t", ["addr_state"])
    table.create(base)
    table.delete(F.col("addr_state") == "IA")
    table.update(F.col("addr_state") == "WA", {"count": F.lit(270000)})
    table.merge(spark.createDataFrame([("IA", 10), ("CA", 2500), ("OR", None)], SCHEMA))
    table.restore(1)
    assert_same_rows(spark_rows(table.as_of(3)),
                     [("CA", 2500), ("IA", 10), ("OR", None), ("WA", 270000)])
    assert_same_rows(spark_rows(table.current()), [("CA", 50), ("OR", 8), ("WA", 20)])
    hist = [tuple(r) for r in table.history().select(
        "version", "operation", "num_inserted", "num_updated", "num_deleted").collect()]
    assert hist == [(0, "CREATE TABLE AS SELECT", 4, 0, 0), (1, "DELETE", 0, 0, 1),
                    (2, "UPDATE", 0, 1, 0), (3, "MERGE", 1, 2, 0), (4, "RESTORE", 0, 3, 1)]
    for v in range(5):
        replayed = ch.state_as_of(table.as_of(0), table.changes(1), ["addr_state"], v)
        assert_same_rows(spark_rows(replayed), spark_rows(table.as_of(v)))


def test_retried_commit_gives_each_change_row_once(spark, monkeypatch):
    table = VersionedTable(spark, f"{new_run_dir(spark, 'test-retry')}/t", ["addr_state"])
    table.create(spark.createDataFrame([("CA", 1), ("IA", 2)], SCHEMA))

    def crash(*args):
        raise RuntimeError("lost after the change rows were written")

    with monkeypatch.context() as broken:
        broken.setattr(ch, "change_counts", crash)
        with pytest.raises(RuntimeError):
            table.delete(F.col("addr_state") == "IA")
    assert table.changes().count() == 0  # not committed, so not visible
    table.delete(F.col("addr_state") == "IA")
    assert table.changes().count() == 1


def test_upsert_semantics(spark):
    schema = "k long, v string"
    target = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "n"), (None, "n"), (3, "c")], schema)
    state, changes = ch.upsert(target, source, ["k"])
    assert_same_rows(spark_rows(state), [(1, "a"), (2, None), (3, "c"), (None, "n")])
    kinds = sorted(r[0] for r in changes.select("_change_type").collect())
    assert kinds == ["insert", "insert", "update_postimage", "update_preimage"]
    again, _ = ch.upsert(state, source, ["k"])
    assert again.where("k IS NOT NULL").exceptAll(state.where("k IS NOT NULL")).count() == 0


def test_conflicting_source_rows_fail(spark):
    schema = "k long, v string"
    target = spark.createDataFrame([(1, "a")], schema)
    source = spark.createDataFrame([(1, "x"), (1, "y")], schema)
    with pytest.raises(ch.MergeConflict):
        ch.upsert(target, source, ["k"])


def test_delete_and_update_keep_null_conditions(spark):
    df = spark.createDataFrame([("CA", 1), (None, 2)], SCHEMA)
    assert ch.delete_where(df, F.col("addr_state") == "CA").count() == 1
    updated = ch.update_where(df, F.col("addr_state") == "CA", {"count": F.col("count") + 10})
    assert_same_rows(spark_rows(updated), [("CA", 11), (None, 2)])


def test_capture_changes_skips_equal_rows(spark):
    before = spark.createDataFrame([("CA", 1), ("OR", None), ("WA", 3)], SCHEMA)
    after = spark.createDataFrame([("CA", 1), ("OR", 5), ("IA", 2)], SCHEMA)
    got = spark_rows(ch.capture_changes(before, after, ["addr_state"], 7)
                     .select("addr_state", "count", "_change_type", "_commit_version"))
    assert_same_rows(got, [("OR", None, "update_preimage", 7), ("OR", 5, "update_postimage", 7),
                           ("WA", 3, "delete", 7), ("IA", 2, "insert", 7)])


def test_capture_changes_null_keys_as_multisets(spark):
    schema = "k long, v string"
    before = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (1, "x")], schema)
    after = spark.createDataFrame([(None, "a"), (None, "c"), (1, "x")], schema)
    got = spark_rows(ch.capture_changes(before, after, ["k"], 3).select("k", "v", "_change_type"))
    assert_same_rows(got, [(None, "a", "delete"), (None, "b", "delete"), (None, "c", "insert")])
    base = before
    replayed = ch.state_as_of(base, ch.capture_changes(before, after, ["k"], 1), ["k"], 1)
    assert_same_rows(spark_rows(replayed), spark_rows(after))


def test_upsert_with_explicit_columns(spark):
    schema = "k long, a string, b string"
    target = spark.createDataFrame([(1, "a1", "b1")], schema)
    source = spark.createDataFrame([(1, "A1", "B1", "ignored"), (2, "A2", "B2", "ignored")],
                                   "k long, a string, b string, extra string")
    state, _ = ch.upsert(target, source, ["k"], update_cols=["a"], insert_cols=["k", "b"])
    assert_same_rows(spark_rows(state), [(1, "A1", "b1"), (2, None, "B2")])


def test_history_from_change_rows(spark):
    base = spark.createDataFrame([("CA", 50), ("IA", 3)], SCHEMA)
    changes = ch.delete_changes(base, F.col("addr_state") == "IA", 1).unionByName(
        ch.update_changes(ch.delete_where(base, F.col("addr_state") == "IA"),
                          F.col("addr_state") == "CA", {"count": F.lit(1)}, 3))
    hist = spark_rows(ch.change_history(base, changes, 3, {0: "CREATE", 1: "DELETE", 2: "NONE",
                                                           3: "UPDATE"}).orderBy("version"))
    assert hist == [(0, "CREATE", 2, 0, 0), (1, "DELETE", 0, 0, 1), (2, "NONE", 0, 0, 0),
                    (3, "UPDATE", 0, 1, 0)]


def test_merging_the_same_batch_twice_is_idempotent(spark, sf01):
    from lakeworks.plans import customers
    from lakeworks.session import load

    table = customers.merge_batches(spark, load(spark, sf01, "customer_stg"),
                                    [load(spark, sf01, "customer_cdc")])
    once = table.current()
    table.merge(load(spark, sf01, "customer_cdc"))
    twice = table.current()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    second = table.changes(2, 2)
    pre = second.where("_change_type = 'update_preimage'").drop("_change_type", "_commit_version")
    post = second.where("_change_type = 'update_postimage'").drop("_change_type", "_commit_version")
    assert pre.count() > 0 and pre.exceptAll(post).count() == 0
    inserted = second.where("_change_type = 'insert'")
    assert inserted.where("c_custkey IS NOT NULL").count() == 0


def test_revert_from_change_rows_matches_restore(spark):
    # made-up starting counts
    base = spark.createDataFrame([("CA", 50), ("IA", 3), ("OR", 8), ("WA", 20)], SCHEMA)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'test-revert')}/t", ["addr_state"])
    table.create(base)
    table.delete(F.col("addr_state") == "IA")
    table.merge(spark.createDataFrame([("IA", 10), ("CA", 2500), ("OR", None)], SCHEMA))
    derived = ch.revert_to(table.as_of(0), table.changes(1), ["addr_state"], 1, 3)
    table.restore(1)
    cols = ["addr_state", "count", "_change_type", "_commit_version"]
    assert_same_rows(spark_rows(derived.select(*cols)), spark_rows(table.changes(3, 3).select(*cols)))
