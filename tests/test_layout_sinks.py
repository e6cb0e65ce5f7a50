"""File layout, exports, checked writes, sampling and scalar helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, spark_rows
from lakeworks.functions.dates import date_key, date_range, day_scoped_key
from lakeworks.operators.layout import cluster, layout_report
from lakeworks.session import load, new_run_dir
from lakeworks.sinks.files import compact, export_daily_json, read_daily_json


def _ranges(spark, path, col):
    return [(r["min_value"], r["max_value"]) for r in layout_report(spark, path, col).collect()]


def test_clustering_keeps_rows_and_narrows_ranges(spark, sf01):
    loans = load(spark, sf01, "loans")
    run = new_run_dir(spark, "test-cluster")
    loans.repartition(8).write.parquet(f"{run}/before")
    cluster(spark.read.parquet(f"{run}/before"), ["addr_state"], f"{run}/after", files=8,
            src=f"{run}/before")
    after = spark.read.parquet(f"{run}/after")
    assert after.exceptAll(loans).count() == 0 and loans.exceptAll(after).count() == 0
    def overlaps(rs):
        return sum(1 for i, a in enumerate(rs) for b in rs[i + 1:]
                   if a[0] is not None and b[0] is not None and a[0] < b[1] and b[0] < a[1])
    assert overlaps(_ranges(spark, f"{run}/after", "addr_state")) < \
        overlaps(_ranges(spark, f"{run}/before", "addr_state"))
    with pytest.raises(ValueError):
        cluster(after, ["addr_state"], f"{run}/after", src=f"{run}/after")


def test_zorder_on_two_columns_keeps_rows(spark, sf01):
    lines = load(spark, sf01, "landed_lines").select("l_orderkey", "l_partkey", "l_shipmode")
    run = new_run_dir(spark, "test-z")
    cluster(lines, ["l_partkey", "l_shipmode"], f"{run}/z", files=4)
    back = spark.read.parquet(f"{run}/z")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_compaction_caps_rows_and_refuses_same_path(spark, sf01):
    run = new_run_dir(spark, "test-compact")
    msgs = load(spark, sf01, "loan_messages")
    msgs.write.option("maxRecordsPerFile", 500).parquet(f"{run}/small")
    out = compact(spark, f"{run}/small", f"{run}/big", rows_per_file=2000)
    assert out.exceptAll(msgs).count() == 0 and msgs.exceptAll(out).count() == 0
    per_file = out.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 2000
    with pytest.raises(ValueError):
        compact(spark, f"{run}/small", f"{run}/small")


def test_daily_json_rerun_replaces_only_written_days(spark):
    run = new_run_dir(spark, "test-json")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = spark.createDataFrame([(1, d1), (2, d1), (3, d2)], "k long, landing_day date")
    export_daily_json(rows, f"{run}/out", "landing_day")
    export_daily_json(spark.createDataFrame([(9, d1)], "k long, landing_day date"), f"{run}/out",
                      "landing_day")
    back = read_daily_json(spark, f"{run}/out", "k long")
    assert_same_rows(spark_rows(back.select("k", "landing_day")), [(9, d1), (3, d2)])


def test_csv_export_keeps_empty_strings_and_nulls_apart(spark):
    from lakeworks.session import new_run_dir
    from lakeworks.sinks.files import export_csv, read_csv_text
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", "x")], "k string, v string")
    path = f"{new_run_dir(spark, 'test-csv')}/t"
    export_csv(df, path)
    assert {tuple(r) for r in read_csv_text(spark, path).collect()} == {("a", ""), ("b", None), ("c", "x")}


def test_zorder_tells_texts_with_a_common_beginning_apart(spark):
    from lakeworks.operators.layout import zorder_value
    df = spark.range(260).select(F.format_string("BRAND-%02d", F.col("id") % 26).alias("brand"))
    assert df.select(zorder_value(df, ["brand"]).alias("z")).distinct().count() > 20


def test_date_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 28), 5)], "d date, k long")
    got = df.select(date_key("d"), date_key("d", "yyyyMM"), date_key("d", "yyyy"),
                    day_scoped_key("d", "k"), F.size(date_range("d", F.lit("2024-03-01")))).first()
    assert tuple(got) == (20240228, 202402, 2024, 20240228 * 100_000_000 + 5, 3)


def test_csv_readers_name_and_type_columns(spark):
    from lakeworks.sinks.files import export_csv
    from lakeworks.sources.files import read_csv, read_csv_frame

    run = new_run_dir(spark, "test-csv")
    rows = spark.createDataFrame([(1, 'a, "quoted"', 2.5, None), (2, "", 3.0, "x")],
                                 "k long, s string, p double, t string")
    export_csv(rows, f"{run}/headed", files=2)
    export_csv(rows, f"{run}/bare", files=2, header=False)
    frame = read_csv_frame(spark, f"{run}/headed")
    assert [f.dataType.simpleString() for f in frame.schema.fields] == [
        "bigint", "string", "double", "string"]
    bare = read_csv(spark, f"{run}/bare", header=False)
    assert bare.columns == ["_c0", "_c1", "_c2", "_c3"]
    assert sorted(r[1] for r in bare.collect() if r[1]) == ['a, "quoted"']
