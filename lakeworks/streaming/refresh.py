"""Payment jobs that keep running: windows that close, and refreshes that log their rule counts.

Both take the batches of a stream one by one and write what a batch adds into a folder of its own. If a
batch is repeated after a crash, it replaces that folder, so nothing is counted or logged twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeworks.operators.quality import Rules, expect, observed_counts
from lakeworks.plans import payments as pay
from lakeworks.streaming.payments import BRONZE, GOLD_COMPLETE, SILVER, EventJobPaths

CLOSED, LATE, OPEN, WATERMARK = ("payment_windows_closed", "payments_late", "payment_windows_open",
                                 "payment_watermark")
RULE_LOG = "loans_events_rule_log"


def _write_batch(df: DataFrame, paths: EventJobPaths, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{paths.table(table)}/batch={batch_id}")


def read_batches(spark: SparkSession, paths: EventJobPaths, table: str) -> DataFrame:
    """All that the batches so far wrote into a table."""
    return spark.read.parquet(paths.table(table)).drop("batch")


def close_windows(payments: DataFrame, paths: EventJobPaths, delay: str = "1 hour", size: str = "10 minutes",
                  slide: str = "5 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Payment totals per state in sliding windows, each written once, when its time is over.

    The watermark is the latest broker time of all batches so far, less ``delay``. A window that ends at
    or before it is closed: its totals go to table ``payment_windows_closed`` and leave the state. A
    payment that comes later than that still counts in its other windows that are open; for each closed one
    it is set aside in table ``payments_late`` with the window it missed. So the state holds no more than
    the open windows. It is kept in two places in turn, and a repeated batch finds the state it began with.
    """
    spark = payments.sparkSession

    def state(table: str, batch_id: int) -> str:
        return f"{paths.table(table)}/turn={batch_id % 2}"

    def write(batch: DataFrame, batch_id: int) -> None:
        began = spark.read.parquet(state(WATERMARK, batch_id - 1)).first().watermark if batch_id else None
        placed = batch.withColumn("event_window", F.window("timestamp", size, slide)).persist()
        reached = placed.agg(F.unix_micros(F.expr(f"max(timestamp) - INTERVAL {delay}"))).first()[0]
        watermark = max((t for t in (began, reached) if t is not None), default=None)

        def ended(by: int | None) -> Column:
            return F.coalesce(F.unix_micros("event_window.end") <= F.lit(by).cast("long"), F.lit(False))

        late = ended(began)
        _write_batch(placed.where(late), paths, LATE, batch_id)
        totals = placed.where(~late).groupBy("event_window", "addr_state").agg(*pay.total_columns())
        if batch_id:
            earlier = spark.read.parquet(state(OPEN, batch_id - 1))
            totals = (totals.unionByName(earlier).groupBy("event_window", "addr_state")
                      .agg(*[F.sum(c).alias(c) for c in ("total_funded", "total_payment", "total_payments")]))
        totals = totals.persist()
        over = ended(watermark)
        _write_batch(totals.where(over), paths, CLOSED, batch_id)
        totals.where(~over).write.mode("overwrite").parquet(state(OPEN, batch_id))
        (spark.createDataFrame([(watermark,)], "watermark long").coalesce(1)
         .write.mode("overwrite").parquet(state(WATERMARK, batch_id)))
        placed.unpersist()
        totals.unpersist()

    return (payments.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(CLOSED))
            .trigger(**(trigger or {"availableNow": True})).start())


def refresh_events(records: DataFrame, paths: EventJobPaths, trigger: dict | None = None) -> StreamingQuery:
    """Refresh bronze, silver and gold with each batch of topic records, and log what each rule found.

    Bronze and silver gain the new rows; the daily totals in gold are computed anew over all of silver.
    Table ``loans_events_rule_log`` gets one row per rule and batch: delivery (month of the batch's latest
    broker time), rule, passed and failed. Rules drop nothing. Runs every hour until stopped, or as
    ``trigger`` says.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        counts: dict[str, tuple[int, int]] = {}

        def store(df: DataFrame, rules: Rules, path: str) -> None:
            rows, observed = expect(df, rules)
            rows.write.mode("overwrite").parquet(path)
            counts.update(observed_counts(observed, rules))

        bronze, silver = (f"{paths.table(table)}/batch={batch_id}" for table in (BRONZE, SILVER))
        store(pay.decode_events(batch), pay.BRONZE_RULES, bronze)
        new = spark.read.parquet(bronze)
        store(pay.payments(new), pay.SILVER_RULES, silver)
        store(pay.daily_totals(read_batches(spark, paths, SILVER)), pay.GOLD_RULES, paths.table(GOLD_COMPLETE))
        delivery = new.agg(F.date_format(F.max("timestamp"), "yyyy-MM")).first()[0]
        log = spark.createDataFrame([(delivery, rule, *n) for rule, n in counts.items()],
                                    "delivery string, rule string, passed long, failed long")
        _write_batch(log.coalesce(1), paths, RULE_LOG, batch_id)

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(RULE_LOG))
            .trigger(**(trigger or {"processingTime": "1 hour"})).start())
