"""Loan file stream: exported loan CSV files into bronze, valid states into silver, counts in gold.

Bronze infers the CSV schema once, on first start, and saves it beside its checkpoint; restarts
reuse it, so later files cannot silently change column types. Silver keeps ``addr_state`` and
``loan_status`` of rows whose state code has exactly two characters, and counts the dropped rows.
Gold is refreshed from all of silver as a batch.

Loan rows can also be published as key/value messages on a topic (``publish_loans``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.functions.messages import encode_messages
from lakeworks.operators.quality import drop_violations
from lakeworks.plans.loans import STATE_RULES
from lakeworks.sinks.messages import write_topic
from lakeworks.sources.ingest import run_to_end, stream_files


@dataclass
class LoanFilePaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    @property
    def schema_location(self) -> str:
        return f"{self.root.rstrip('/')}/schemas/loans_stats_stream_bronze"


BRONZE, SILVER, GOLD = "loans_stats_stream_bronze", "loans_stats_stream_silver", "loans_stats_stream_gold"


def bronze(spark: SparkSession, csv_folder: str, paths: LoanFilePaths,
           trigger: dict | None = None) -> StreamingQuery:
    rows = stream_files(spark, csv_folder, "csv", schema_location=paths.schema_location)
    return (rows.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint(BRONZE))
            .trigger(**(trigger or {"availableNow": True})).start(paths.table(BRONZE)))


def silver(spark: SparkSession, paths: LoanFilePaths, trigger: dict | None = None) -> StreamingQuery:
    """Rows with a two-character state; the number dropped is observed as ``silver_dropped``."""
    schema = spark.read.parquet(paths.table(BRONZE)).schema
    rows = spark.readStream.schema(schema).parquet(paths.table(BRONZE))
    ok = F.coalesce(F.length("addr_state") == 2, F.lit(False))
    observed = rows.observe("silver_dropped", F.count_if(~ok).alias("dropped"))
    kept = drop_violations(observed, STATE_RULES).select("addr_state", "loan_status")
    return (kept.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint(SILVER))
            .trigger(**(trigger or {"availableNow": True})).start(paths.table(SILVER)))


def refresh_gold(spark: SparkSession, paths: LoanFilePaths) -> DataFrame:
    counts = spark.read.parquet(paths.table(SILVER)).groupBy("addr_state") \
        .agg(F.count(F.lit(1)).alias("count"))
    counts.write.mode("overwrite").parquet(paths.table(GOLD))
    return spark.read.parquet(paths.table(GOLD))


def run_loan_file_job(spark: SparkSession, csv_folder: str, paths: LoanFilePaths) -> DataFrame:
    """Process the files available now through bronze and silver, then refresh gold."""
    run_to_end(bronze(spark, csv_folder, paths))
    run_to_end(silver(spark, paths))
    return refresh_gold(spark, paths)


def publish_loans(spark: SparkSession, loans_folder: str, topic: str, checkpoint: str,
                  bootstrap_servers: str | None = None, message_folder: str | None = None,
                  trigger: dict | None = None, glob: str | None = None) -> StreamingQuery:
    """Stream loan rows from a folder of Parquet files and publish each as a message: key is the
    loan id as text; value is JSON with ``loan_id``, ``funded_amnt`` and ``addr_state``."""
    schema = spark.read.parquet(loans_folder if not glob else f"{loans_folder}/{glob}").schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    loans = reader.parquet(loans_folder)
    messages = encode_messages(loans, "loan_id", ["loan_id", "funded_amnt", "addr_state"])
    return write_topic(messages, topic, checkpoint, bootstrap_servers, message_folder, trigger)
