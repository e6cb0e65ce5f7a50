"""Publishing key/value messages to a topic, or offline to a folder, on a timed trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_topic(df: DataFrame, topic: str, checkpoint: str, bootstrap_servers: str | None = None,
                folder: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``key``/``value`` rows to ``topic``.

    With a broker the Kafka sink is used; offline the messages are appended as Parquet files of
    message records in ``folder``. The default trigger fires every 30 seconds; the checkpoint
    records what was sent, so a restart does not resend it.
    """
    trig = trigger or {"processingTime": "30 seconds"}
    if bootstrap_servers:
        return (df.select("key", "value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).trigger(**trig).start())
    if not folder:
        raise ValueError("give bootstrap_servers or a message folder")
    out = df.select("key", "value", F.lit(topic).alias("topic"))
    return (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**trig).start(folder))
