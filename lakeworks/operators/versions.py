"""A versioned table on plain Parquet: each commit stores its change rows and a history entry.

Layout under ``root``::

    state/version=N/      the table as of version N (written once, never rewritten)
    changes/_commit_version=N/   change rows of version N
    history/              one row per version: version, operation, row counts, commit time

Readers see a version only after its history row is written, which is the last step of a commit.
There is a single writer per table and no isolation from concurrent writers; deployments that
need transactions can store the same DataFrames in a transactional format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators import changes as ch
from lakeworks.session import path_exists

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("num_inserted", T.LongType()),
    T.StructField("num_updated", T.LongType()),
    T.StructField("num_deleted", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


class VersionedTable:
    """Per-version states, change rows and history of one table, keyed by ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    # -- paths -------------------------------------------------------------------------------
    def _state_path(self, version: int) -> str:
        return f"{self.root}/state/version={version}"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    # -- reads -------------------------------------------------------------------------------
    def history(self) -> DataFrame:
        """One row per committed version, oldest first."""
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path).orderBy("version")

    def latest_version(self) -> int:
        if not path_exists(self.spark, self.history_path):
            return -1
        row = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path) \
            .agg(F.max("version")).first()
        return -1 if row[0] is None else int(row[0])

    def as_of(self, version: int | None = None) -> DataFrame:
        """The table as it stood at ``version`` (latest when None)."""
        v = self.latest_version() if version is None else version
        if v < 0 or v > self.latest_version():
            raise ValueError(f"no version {version}")
        return self.spark.read.parquet(self._state_path(v))

    def current(self) -> DataFrame:
        return self.as_of(None)

    def changes(self, start: int = 1, end: int | None = None) -> DataFrame:
        """Change rows of versions ``start`` to ``end``, both included.

        The schema is given explicitly, so a table whose versions changed no rows yet reads as
        an empty change table.
        """
        committed = self.latest_version()
        return ch.changes_since(self._all_changes(), start, committed if end is None else min(end, committed))

    def _all_changes(self) -> DataFrame:
        schema = self._change_schema(self.spark.read.parquet(self._state_path(0)))
        return self.spark.read.schema(schema).parquet(self.changes_path)

    # -- commits -----------------------------------------------------------------------------
    def _commit(self, state: DataFrame, change_rows: DataFrame | None, operation: str,
                counts: tuple[int, int, int] | None = None) -> int:
        version = self.latest_version() + 1
        state.write.mode("overwrite").parquet(self._state_path(version))
        if change_rows is not None:
            # A commit that is retried replaces the change rows that its failed attempt left.
            change_rows.drop(ch.COMMIT_VERSION).write.mode("overwrite") \
                .parquet(f"{self.changes_path}/{ch.COMMIT_VERSION}={version}")
            if counts is None:
                got = ch.change_counts(ch.changes_since(self._all_changes(), version, version)).first()
                counts = (0, 0, 0) if got is None else (
                    got["num_inserted"], got["num_updated"], got["num_deleted"])
        entry = self.spark.createDataFrame(
            [(version, operation, *counts)],
            "version long, operation string, num_inserted long, num_updated long, num_deleted long",
        ).withColumn("committed_at", F.current_timestamp())
        entry.write.mode("append").parquet(self.history_path)
        return version

    def create(self, df: DataFrame, operation: str = "CREATE TABLE AS SELECT") -> int:
        """Record ``df`` as version 0; fails if the table already has versions."""
        if self.latest_version() >= 0:
            raise ValueError(f"table at {self.root} already exists")
        self.spark.createDataFrame([], self._change_schema(df)) \
            .write.mode("overwrite").partitionBy(ch.COMMIT_VERSION).parquet(self.changes_path)
        df.write.mode("overwrite").parquet(self._state_path(0))
        rows = self.spark.read.parquet(self._state_path(0)).count()
        self.spark.createDataFrame(
            [(0, operation, rows, 0, 0)],
            "version long, operation string, num_inserted long, num_updated long, num_deleted long",
        ).withColumn("committed_at", F.current_timestamp()) \
            .write.mode("overwrite").parquet(self.history_path)
        return 0

    @staticmethod
    def _change_schema(df: DataFrame) -> T.StructType:
        return T.StructType(df.schema.fields + [
            T.StructField(ch.CHANGE_TYPE, T.StringType()),
            T.StructField(ch.COMMIT_VERSION, T.LongType())])

    def delete(self, cond) -> int:
        cur = self.current()
        version = self.latest_version() + 1
        return self._commit(ch.delete_where(cur, cond), ch.delete_changes(cur, cond, version),
                            "DELETE")

    def update(self, cond, assignments: Mapping[str, Column]) -> int:
        cur = self.current()
        version = self.latest_version() + 1
        return self._commit(ch.update_where(cur, cond, assignments),
                            ch.update_changes(cur, cond, assignments, version), "UPDATE")

    def merge(self, source: DataFrame, update_cols: Sequence[str] | None = None,
              insert_cols: Sequence[str] | None = None) -> int:
        """Upsert ``source`` by the table's keys; conflicting source rows fail before writing."""
        cur = self.current()
        version = self.latest_version() + 1
        state, change_rows = ch.upsert(cur, source, self.keys, version, update_cols, insert_cols)
        return self._commit(state, change_rows, "MERGE")

    def restore(self, version: int) -> int:
        """Commit a new version equal to ``version``, with the change rows of the rollback."""
        cur = self.current()
        new_version = self.latest_version() + 1
        target = self.as_of(version)
        return self._commit(target, ch.capture_changes(cur, target, self.keys, new_version),
                            "RESTORE")
