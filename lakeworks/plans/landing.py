"""Check landed orders and order lines against each other before the fact is built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import load

DAY = "landing_day"


def fingerprint(df: DataFrame, without: str) -> Column:
    """A hash of all columns but one; NULL equals NULL, and equals no other value."""
    columns = [F.col(c) for c in df.columns if c != without]
    return F.xxhash64(*columns, F.array(*[c.isNull() for c in columns]))


def _found(rows: Column | str, first: Column | str, last: Column | str) -> list[Column]:
    return [F.sum(rows).alias("row_count"), F.min(first).alias("first_day"), F.max(last).alias("last_day")]


def landing_problems(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order key and problem: how many rows it concerns, and their first and last landing day.

    * ``order_without_lines``, ``lines_without_order``: the other side has no row of the key;
    * ``repeated_order``: a key that landed more than once, all its rows;
    * ``repeated_line``: lines that equal another one in everything but the landing day;
    * ``changed_line``: all rows of a line number whose rows differ in anything else.

    No rows are paired. Lines are counted by their fingerprint first, then by line number and by order, so
    the rows of a key that holds very many are spread over all tasks.
    """
    ordered = orders.groupBy(F.col("o_orderkey").alias("order_key")).agg(
        *_found(F.lit(1), DAY, DAY)).select("order_key", F.struct("row_count", "first_day", "last_day").alias("orders"))
    equal = (lines.groupBy(F.col("l_orderkey").alias("order_key"), "l_linenumber", fingerprint(lines, DAY).alias("print"))
             .agg(*_found(F.lit(1), DAY, DAY)))

    def total(only: Column, name: str) -> Column:
        rows = F.sum(F.when(only, F.col("row_count")))
        days = F.min(F.when(only, F.col("first_day"))), F.max(F.when(only, F.col("last_day")))
        return F.struct(rows.alias("row_count"), days[0].alias("first_day"), days[1].alias("last_day")).alias(name)

    numbered = equal.groupBy("order_key", "l_linenumber").agg(
        *_found("row_count", "first_day", "last_day"), (F.count("*") > 1).alias("changed"),
        total(F.col("row_count") > 1, "repeated"))
    landed = numbered.groupBy("order_key").agg(
        total(F.lit(True), "lines"), total(F.col("changed"), "changed"),
        F.struct(F.sum("repeated.row_count").alias("row_count"), F.min("repeated.first_day").alias("first_day"),
                 F.max("repeated.last_day").alias("last_day")).alias("repeated"))
    both = ordered.join(landed, "order_key", "full")

    def problem(name: str, rows: str, where: Column) -> Column:
        return F.when(where, F.struct(F.lit(name).alias("problem"), *[
            F.col(f"{rows}.{c}").alias(c) for c in ("row_count", "first_day", "last_day")]))

    problems = F.array(
        problem("order_without_lines", "orders", F.col("lines").isNull()),
        problem("lines_without_order", "lines", F.col("orders").isNull()),
        problem("repeated_order", "orders", F.col("orders.row_count") > 1),
        problem("repeated_line", "repeated", F.col("repeated.row_count").isNotNull()),
        problem("changed_line", "changed", F.col("changed.row_count").isNotNull()))
    return both.select("order_key", F.explode(F.array_compact(problems)).alias("p")).select("order_key", "p.*")


def landing_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All problems of the landed orders and lines."""
    return landing_problems(load(spark, tables_dir, "landed_orders"), load(spark, tables_dir, "landed_lines"))
