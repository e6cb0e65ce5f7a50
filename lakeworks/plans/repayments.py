"""Match payments from the event topic with the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.messages import decode_payload
from lakeworks.plans.payments import PAYMENT_EVENT, messages_frame
from lakeworks.session import load, new_run_dir

REPORT, UNMATCHED = "loan_repayments", "payments_without_loan"


def unique_payments(records: DataFrame) -> DataFrame:
    """Payments of the topic: loan_id, payment_amnt and broker time. A record that was delivered again, with
    the same topic, partition and offset, counts once."""
    once = records.dropDuplicates(["topic", "partition", "offset"])
    return (once.select(F.col("timestamp").cast("timestamp").alias("timestamp"), decode_payload("value").alias("payload"))
            .where(F.col("payload.event_type") == PAYMENT_EVENT)
            .select(F.col("payload.loan_id").cast("long").alias("loan_id"),
                    F.col("payload.payment_amnt").cast("double").alias("payment_amnt"), "timestamp"))


def repayment_job(loans: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """What each loan has paid, one row per loan, and a table of payments that belong to no loan.

    Payments are matched once and stored by whether they have a loan. Table ``payments_without_loan`` holds
    one of the two parts, and the report, table ``loan_repayments``, sums up the other one. So the payments of the
    report and the unmatched ones always add up to all payments.
    """
    spark = loans.sparkSession
    book = loans.select("loan_id", "funded_amnt").dropDuplicates(["loan_id"])
    payments = unique_payments(records)
    known = F.coalesce("known", F.lit(False)).alias("known")
    matched = payments.join(book.select("loan_id", F.lit(True).alias("known")), "loan_id", "left")
    matched = matched.select(*payments.columns, known)
    matched.write.mode("overwrite").partitionBy("known").parquet(f"{root}/payments")
    matched = spark.read.schema(matched.schema).parquet(f"{root}/payments")
    matched.where("NOT known").drop("known").write.mode("overwrite").parquet(f"{root}/{UNMATCHED}")
    paid = matched.where("known").groupBy("loan_id").agg(
        F.count("*").alias("payments"), F.sum("payment_amnt").alias("total_paid"), F.max("timestamp").alias("last_payment"))
    total = F.coalesce("total_paid", F.lit(0.0))
    report = book.join(paid, "loan_id", "left").select(
        F.col("loan_id").cast("long").alias("loan_id"), "funded_amnt", F.coalesce("payments", F.lit(0)).alias("payments"),
        total.alias("total_paid"), "last_payment",
        F.when(F.col("funded_amnt") != 0, total / F.col("funded_amnt")).alias("paid_share"))
    report.write.mode("overwrite").parquet(f"{root}/{REPORT}")
    return spark.read.schema(report.schema).parquet(f"{root}/{REPORT}")


def loan_repayment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repayment report over the whole loan book and topic."""
    return repayment_job(load(spark, tables_dir, "loans"), messages_frame(spark, tables_dir),
                         new_run_dir(spark, "repayments"))
