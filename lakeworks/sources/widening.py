"""Load JSON files whose columns grow over time into one table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeworks.sources.ingest import read_text_file, write_text_file


def _version(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/schema/{number}.json"


def latest_schema(spark: SparkSession, root: str) -> tuple[int, T.StructType]:
    """Number and columns of the last saved version of the table's schema; 0 and none at first."""
    number, schema = 0, T.StructType([])
    while text := read_text_file(spark, _version(root, number + 1)):
        number, schema = number + 1, T.StructType.fromJson(json.loads(text))
    return number, schema


def load_widening(spark: SparkSession, path: str, root: str, hints: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append new JSON files under ``path`` (one record a line) to the table at ``root``.

    A column that no file had before widens the table: it gets its type from ``hints``, or text, and the
    widened schema is saved as a new version before its rows are written. Earlier rows keep NULL there, and
    no file is read again. The checkpoint knows the files loaded, so a run without new ones changes nothing.
    """
    hinted = {field.name: field for field in T.StructType.fromDDL(hints).fields}

    def write(batch: DataFrame, batch_id: int) -> None:
        number, schema = latest_schema(spark, root)
        names = batch.select(F.explode(F.json_object_keys("value")).alias("name")).distinct().collect()
        found = {row.name for row in names} - set(schema.names)
        if found:
            # Hinted columns come in the order of the hints.
            new = [name for name in hinted if name in found] + sorted(found - set(hinted))
            schema = T.StructType(schema.fields + [hinted.get(n, T.StructField(n, T.StringType())) for n in new])
            write_text_file(spark, _version(root, number + 1), schema.json())
        rows = batch.select(F.from_json("value", schema).alias("row")).select("row.*")
        rows.write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")

    lines = spark.readStream.option("recursiveFileLookup", "true").text(path)
    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_widened(spark: SparkSession, root: str) -> DataFrame:
    """The table with all columns found so far."""
    schema = latest_schema(spark, root)[1]
    return spark.read.schema(schema).parquet(f"{root}/rows").select(*[f"`{name}`" for name in schema.names])
