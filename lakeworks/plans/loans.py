"""Loan portfolio: cleaning, reports, profiles, table writes and the per-state versioned counts.

Loans arrive as exported by the lender: state codes can be NULL, empty, lower case or not two
characters, and the issue month is text like ``Mar-2016`` that is sometimes unparsable. The
cleaned table keeps rows with a two-character state and adds ``loan_issue_date`` (first of the
issue month, NULL if unparsable), stored partitioned by that date so reports filtering on it read
only the months they need.

Scale: the state column is skewed (one state holds a large share), which only matters for
grouping; every aggregation here is a hash aggregate with map-side partial aggregation, so the hot
state is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.dates import month_start
from lakeworks.operators.profile import preview, profile_columns
from lakeworks.operators.versions import VersionedTable
from lakeworks.session import load, new_run_dir, run_database
from lakeworks.sinks.files import export_csv, organized_by, read_csv_text
from lakeworks.sinks.tables import SchemaMismatch, materialize, save_external, save_table

STATE_RULES = {"valid_state": "length(addr_state) = 2"}

# Columns profiled by the reporting job.
PROFILED_COLUMNS = ("addr_state", "purpose", "application_type", "loan_amnt")

# The per-state counts scenario: rows merged into the table at version 3 (state, count).
SCENARIO_MERGE_ROWS = [("IA", 10), ("CA", 2500), ("OR", None)]
SCENARIO_OPERATIONS = {0: "CREATE TABLE AS SELECT", 1: "DELETE", 2: "UPDATE", 3: "MERGE",
                       4: "RESTORE"}


def valid_state() -> Column:
    return F.coalesce(F.length("addr_state") == 2, F.lit(False))


def clean_loans(loans: DataFrame) -> DataFrame:
    """Rows with a two-character state, led by ``loan_issue_date`` (first of the issue month)."""
    return loans.where(valid_state()).select(month_start("issue_d").alias("loan_issue_date"),
                                             *loans.columns)


def loan_report(clean: DataFrame, after: str, dimension: str) -> DataFrame:
    """Total and mean loan amount per state and ``dimension`` for loans issued strictly after the
    ``after`` date (NULL dates excluded), largest total first."""
    return (clean.where(F.col("loan_issue_date") > F.to_date(F.lit(after)))
            .groupBy("addr_state", dimension)
            .agg(F.sum("loan_amnt").alias("total_loan_amnt"), F.avg("loan_amnt").alias("avg_loan_amnt"))
            .orderBy(F.col("total_loan_amnt").desc()))


def counts_by_state(loans: DataFrame) -> DataFrame:
    """Rows per raw ``addr_state`` value (NULL and invalid codes are their own groups), fewest first."""
    return loans.groupBy("addr_state").agg(F.count(F.lit(1)).alias("count")).orderBy("count")


def counts_per_valid_state(loans: DataFrame) -> DataFrame:
    """Rows per ``addr_state``, keeping only two-character codes."""
    return loans.groupBy("addr_state").agg(F.count(F.lit(1)).alias("count")).where(valid_state())


def counts_and_amounts_per_valid_state(loans: DataFrame) -> DataFrame:
    return loans.groupBy("addr_state").agg(F.count(F.lit(1)).alias("count"),
                                           F.sum("loan_amnt").alias("total_loan_amnt")) \
        .where(valid_state())


# --------------------------------------------------------------------------------------------
# Queries over a folder of tables
# --------------------------------------------------------------------------------------------
def loans_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "loans")


def clean_loans_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned loans partitioned by issue month and read them back."""
    run = new_run_dir(spark, "clean-loans")
    path = f"{run}/loans_silver_partitioned"
    organized_by(clean_loans(loans_frame(spark, tables_dir)), ["loan_issue_date"]) \
        .write.mode("overwrite").partitionBy("loan_issue_date").parquet(path)
    back = spark.read.parquet(path)
    return back.select("loan_issue_date", *[c for c in back.columns if c != "loan_issue_date"])


def loan_report_by_application_type(spark: SparkSession, tables_dir: str,
                                    after: str = "2016-12-01") -> DataFrame:
    return loan_report(clean_loans(loans_frame(spark, tables_dir)), after, "application_type")


def loan_report_by_purpose(spark: SparkSession, tables_dir: str,
                           after: str = "2015-12-01") -> DataFrame:
    return loan_report(clean_loans(loans_frame(spark, tables_dir)), after, "purpose")


def loan_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_by_state(loans_frame(spark, tables_dir))


def loan_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_columns(loans_frame(spark, tables_dir), PROFILED_COLUMNS)


def preview_loans(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return preview(loans_frame(spark, tables_dir), n)


def literal_view_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the scenario's literal rows as view ``merge_table`` and count loans per state."""
    from lakeworks.sources.files import register_view
    register_view(spark, SCENARIO_MERGE_ROWS, "merge_table", "addr_state string, count bigint")
    (loans_frame(spark, tables_dir).groupBy("addr_state").agg(F.count("addr_state").alias("loans_rows"))
     .createOrReplaceTempView("loans_per_state"))
    return spark.sql("""
        SELECT m.addr_state, m.count, coalesce(l.loans_rows, 0) AS loans_rows
        FROM merge_table m LEFT JOIN loans_per_state l ON m.addr_state = l.addr_state""")


def loans_per_valid_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create table ``loan_by_state_delta`` from the per-state counts; a rerun must ask to replace."""
    run = new_run_dir(spark, "loans-per-state")
    db = run_database(spark, run)
    name = f"{db}.loan_by_state_delta"
    query = counts_per_valid_state(loans_frame(spark, tables_dir))
    materialize(query, name)
    return materialize(query, name, replace=True)


def replace_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the per-state counts with counts and totals, replacing the schema on request.

    A plain overwrite with the new schema is refused first and leaves the old table intact.
    """
    run = new_run_dir(spark, "replace-schema")
    db = run_database(spark, run)
    name = f"{db}.loan_by_state"
    loans = loans_frame(spark, tables_dir)
    save_table(counts_per_valid_state(loans), name, "overwrite")
    wider = counts_and_amounts_per_valid_state(loans)
    try:
        save_table(wider, name, "overwrite")
        raise AssertionError("overwrite with another schema was not refused")
    except SchemaMismatch:
        pass
    save_table(wider, name, "overwrite", replace_schema=True)
    return spark.table(name)


def external_loans_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write loans to a chosen location and register an external table over it."""
    run = new_run_dir(spark, "external-loans")
    db = run_database(spark, run)
    return save_external(loans_frame(spark, tables_dir), f"{db}.loans_external", f"{run}/loans_ext")


def export_loans_csv(spark: SparkSession, tables_dir: str, files: int = 8) -> DataFrame:
    """Export loans as headed CSV in ``files`` files and read them back as text."""
    run = new_run_dir(spark, "export-csv")
    path = f"{run}/loans_csv"
    export_csv(loans_frame(spark, tables_dir), path, files=files, header=True)
    return read_csv_text(spark, path)


# --------------------------------------------------------------------------------------------
# The per-state versioned counts
# --------------------------------------------------------------------------------------------
def state_counts_table(spark: SparkSession, tables_dir: str, root: str | None = None,
                       upto: int = 4) -> VersionedTable:
    """Build the versioned per-state counts up to version ``upto``:

    0 counts per two-character state; 1 delete ``IA``; 2 set ``WA`` to 270000; 3 merge the
    literal rows (matched rows replaced whole, NULL overwriting, new keys inserted); 4 restore 1.
    """
    root = root or f"{new_run_dir(spark, 'state-counts')}/loan_by_state_delta"
    table = VersionedTable(spark, root, ["addr_state"])
    table.create(counts_per_valid_state(loans_frame(spark, tables_dir)))
    if upto >= 1:
        table.delete(F.col("addr_state") == "IA")
    if upto >= 2:
        table.update(F.col("addr_state") == "WA", {"count": F.lit(270000)})
    if upto >= 3:
        source = spark.createDataFrame(SCENARIO_MERGE_ROWS, "addr_state string, count bigint")
        table.merge(source)
    if upto >= 4:
        table.restore(1)
    return table


def delete_state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_counts_table(spark, tables_dir, upto=1).as_of(1)


def update_state_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_counts_table(spark, tables_dir, upto=2).as_of(2)


def upsert_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_counts_table(spark, tables_dir, upto=3).as_of(3)


def state_counts_as_of(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    return state_counts_table(spark, tables_dir, upto=3).as_of(version)


def revert_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_counts_table(spark, tables_dir, upto=4).changes(4, 4)


def state_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_counts_table(spark, tables_dir, upto=4).history() \
        .select("version", "operation", "num_inserted", "num_updated", "num_deleted")


def loan_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole walk-through: create, delete, update, merge, read version 1, restore it."""
    table = state_counts_table(spark, tables_dir, upto=3)
    table.as_of(1)
    table.restore(1)
    return table.current()


def loans_reporting_job(spark: SparkSession, tables_dir: str, after: str = "2016-12-01",
                        database: str | None = None) -> DataFrame:
    """Append loans to bronze; rebuild the cleaned silver table partitioned by issue month with
    each month's files ordered by state; store column statistics; run the state and
    application-type report, which reads only the months after the cut-off."""
    db = database or run_database(spark, new_run_dir(spark, "loans-reporting"), "loans")
    bronze, silver = f"{db}.delta_bronze", f"{db}.loans_silver_partitioned"
    save_table(loans_frame(spark, tables_dir), bronze, "append")
    cleaned = clean_loans(spark.table(bronze))
    ordered = organized_by(cleaned, ["loan_issue_date", "addr_state"]) \
        .sortWithinPartitions("loan_issue_date", "addr_state")
    save_table(ordered, silver, "overwrite", partition_by=["loan_issue_date"], replace_schema=True)
    spark.sql(f"ANALYZE TABLE {silver} COMPUTE STATISTICS FOR COLUMNS "
              + ", ".join(PROFILED_COLUMNS))
    return loan_report(spark.table(silver), after, "application_type")
