"""Customer change capture: merge staged customer changes, keep a change feed and past states.

The customer table is a ``VersionedTable`` keyed by ``c_custkey``: version 0 is the staged
customer table and each merge of a batch of changes commits a new version with its change rows
(``insert``; ``update_preimage`` and ``update_postimage`` for every matched row, even when the
values are equal). The change operation column of a batch is ignored: only the key match decides
between update and insert. NULL keys never match, so each distinct NULL-key row is inserted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators import changes as ch
from lakeworks.operators.versions import VersionedTable
from lakeworks.session import load, new_run_dir, run_database
from lakeworks.sinks.tables import SchemaMismatch, append_rows, create_table

KEYS = ["c_custkey"]

# Declared schema of the staged change table.
CDC_SCHEMA = ("cdc_operation STRING, c_custkey BIGINT, c_name STRING, c_address STRING, "
              "c_nationkey BIGINT, c_phone STRING, c_acctbal DECIMAL(18,2), "
              "c_mktsegment STRING, c_comment STRING")


def customer_table(spark: SparkSession, base: DataFrame, root: str | None = None) -> VersionedTable:
    """A versioned customer table whose version 0 is ``base``."""
    root = root or f"{new_run_dir(spark, 'customers')}/customers"
    table = VersionedTable(spark, root, KEYS)
    table.create(base)
    return table


def merge_batches(spark: SparkSession, base: DataFrame, batches: Sequence[DataFrame],
                  root: str | None = None) -> VersionedTable:
    """Merge each batch in order, committing versions 1, 2, ... with their change rows."""
    table = customer_table(spark, base, root)
    for batch in batches:
        table.merge(batch)
    return table


def state_from_changes(table: VersionedTable, version: int) -> DataFrame:
    """The table at ``version`` rebuilt from version 0 and the stored change rows."""
    return ch.state_as_of(table.as_of(0), table.changes(1), KEYS, version)


def history_counts(table: VersionedTable) -> DataFrame:
    return table.history().select("version", "num_inserted", "num_updated", "num_deleted")


# --------------------------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------------------------
def customer_cdc_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table after merging the staged changes (committed as version 1)."""
    table = merge_batches(spark, load(spark, tables_dir, "customer_stg"),
                          [load(spark, tables_dir, "customer_cdc")])
    return table.current()


def customer_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows of the merge, version 1."""
    table = merge_batches(spark, load(spark, tables_dir, "customer_stg"),
                          [load(spark, tables_dir, "customer_cdc")])
    return table.changes(1, 1)


def customer_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage changes in a declared table, merge them as version 1, list history, read changes."""
    run = new_run_dir(spark, "customer-merge")
    db = run_database(spark, run)
    staged = f"{db}.customer_cdc_updates"
    create_table(spark, staged, CDC_SCHEMA)
    append_rows(load(spark, tables_dir, "customer_cdc"), staged)
    table = customer_table(spark, load(spark, tables_dir, "customer_stg"), f"{run}/customers")
    table.merge(spark.table(staged))
    table.history()
    return table.changes(1)


def append_batch(spark: SparkSession, target_rows: DataFrame, batch: DataFrame,
                 wrong_batch: DataFrame | None = None) -> DataFrame:
    """Append ``batch`` to a table holding ``target_rows`` by column name; a batch of another
    shape (``wrong_batch``) is refused without writing. Returns the table afterwards."""
    run = new_run_dir(spark, "append")
    db = run_database(spark, run)
    name = f"{db}.customers"
    target_rows.write.format("parquet").saveAsTable(name)
    append_rows(batch, name)
    if wrong_batch is not None:
        try:
            append_rows(wrong_batch, name)
            raise AssertionError("a batch of another shape was appended")
        except SchemaMismatch:
            pass
    return spark.table(name)


def customer_restore(spark: SparkSession, tables_dir: str, batches: Sequence[DataFrame] | None = None,
                     version: int = 0) -> DataFrame:
    """Merge the change batches, then restore the customer table to ``version`` (by default the
    staged table before any merge); returns the change rows of the restore: deletes of keys added
    since, pre- and post-images of rows whose values changed, inserts of rows removed since."""
    batches = batches if batches is not None else [load(spark, tables_dir, "customer_cdc")]
    table = merge_batches(spark, load(spark, tables_dir, "customer_stg"), batches)
    restored = table.restore(version)
    return table.changes(restored, restored)
