"""The order join with a deadline, and upkeep of partitioned tables, on small made-up rows."""

from datetime import date

from pyspark.sql import functions as F

from lakeworks.operators.upkeep import merge_small_files
from lakeworks.session import new_run_dir, run_database
from lakeworks.streaming.retail import RetailStreamPaths

ORDER = "o_orderkey long, o_custkey long, o_orderdate date, landing_day date"
LINE = ("l_orderkey long, l_linenumber int, l_partkey long, l_quantity double, l_extendedprice double, "
        "landing_day date")


def day(n):
    return date(2024, 3, n)


def test_only_partitions_with_several_small_files_are_merged(spark):
    run = new_run_dir(spark, "test-upkeep")
    table = f"{run_database(spark, run)}.parts"
    rows = spark.range(300).select((F.col("id") % 50).alias("n"), F.expr("date'2024-03-01' + int(id % 3)").alias("day"))
    for i in range(3):
        part = rows.where(f"n % 3 = {i}").where("day < '2024-03-03'" if i else "true")
        part.repartition("day").write.mode("append").partitionBy("day").saveAsTable(table)

    def files():
        found = spark.table(table).select("day", "_metadata.file_path").distinct().collect()
        return {d: {r.file_path for r in found if r.day == d} for d in (day(1), day(2), day(3))}

    before, old = spark.table(table).collect(), files()
    report = {r.day: (r.row_count, r.files_before, r.files_after, r.rewritten)
              for r in merge_small_files(spark, table, "day", f"{run}/first").collect()}
    n = {d: sum(r.day == d for r in before) for d in old}
    assert report == {day(1): (n[day(1)], 3, 1, True), day(2): (n[day(2)], 3, 1, True), day(3): (n[day(3)], 1, 1, False)}
    assert sorted(spark.table(table).collect()) == sorted(before)
    assert files()[day(3)] == old[day(3)] and not files()[day(1)] & old[day(1)]
    again = merge_small_files(spark, table, "day", f"{run}/second").collect()
    assert not any(r.rewritten for r in again) and all(r.files_after == 1 for r in again)
