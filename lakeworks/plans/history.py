"""A customer dimension that keeps every version of a customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import load, new_run_dir

KEY = "c_custkey"


class ConflictingRows(ValueError):
    """Several different source rows would change the same customer."""


def source_rows(changes: DataFrame, columns: list[str]) -> DataFrame:
    """The rows to merge; those that are equal count once. Fails if two of them share a key."""
    rows = changes.select(*columns).distinct()
    conflict = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count > 1").first()
    if conflict:
        raise ConflictingRows(f"{conflict['count']} different rows for {KEY} {conflict[KEY]}")
    return rows


def place_names(nation: DataFrame, region: DataFrame) -> DataFrame:
    """(c_nationkey, n_name, r_name), one row per key, so that no customer is multiplied."""
    nations = nation.groupBy(F.col("n_nationkey").cast("long").alias("c_nationkey")).agg(
        F.min(F.struct("n_name", "n_regionkey")).alias("n"))
    regions = region.groupBy(F.col("r_regionkey").alias("key")).agg(F.min("r_name").alias("r_name"))
    return (nations.join(regions, F.col("n.n_regionkey") == F.col("key"), "left")
            .select("c_nationkey", "n.n_name", "r_name"))


def customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Version 0, the customers, and version 1, with the changes merged by key, in one table.

    Each row holds from ``from_version`` up to, not including, ``to_version`` (NULL: still current). A match
    takes all source values, NULLs included; if none of them differs, the customer keeps its one row. Source
    rows without a match, also those without a key, are new customers.
    """
    columns = customers.columns
    new = source_rows(changes, columns).select(F.col(KEY), F.struct(*[
        F.col(c).cast(customers.schema[c].dataType).alias(c) for c in columns]).alias("new"))
    old = customers.select(F.col(KEY), F.struct(*columns).alias("old"))

    def version(row: str, first: Column | int, end: Column | int | None) -> Column:
        return F.struct(F.col(row).alias("row"), F.lit(first).cast("long").alias("from_version"),
                        F.lit(end).cast("long").alias("to_version"))

    both = old.join(new, KEY, "full")
    same = F.col("new").isNull() | F.col("old").eqNullSafe(F.col("new"))
    versions = (F.when(F.col("old").isNull(), F.array(version("new", 1, None)))
                .when(same, F.array(version("old", 0, None)))
                .otherwise(F.array(version("old", 0, 1), version("new", 1, None))))
    return both.select(F.explode(versions).alias("v")).select("v.row.*", "v.from_version", "v.to_version")


def customer_history(customers: DataFrame, changes: DataFrame, nation: DataFrame, region: DataFrame,
                     path: str) -> DataFrame:
    """Store the versions of all customers, each with the nation and region it had, at ``path``.

    Conflicting changes raise ``ConflictingRows`` before anything is written.
    """
    versions = customer_versions(customers, changes).join(place_names(nation, region), "c_nationkey", "left")
    history = versions.select(*customers.columns, "n_name", "r_name", "from_version", "to_version")
    history.write.mode("overwrite").parquet(path)
    return customers.sparkSession.read.schema(history.schema).parquet(path)


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the staged customer changes and return the stored history."""
    tables = [load(spark, tables_dir, name) for name in ("customer_stg", "customer_cdc", "nation", "region")]
    return customer_history(*tables, f"{new_run_dir(spark, 'customer-history')}/customer_history")
