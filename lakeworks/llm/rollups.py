"""Token totals kept up to date by signed changes instead of recounts.

A batch of changes inserts, deletes or revises documents. It is reduced to signed sums per source,
language and tokenizer version and stored in a folder of its own, so committing a batch twice changes
nothing. The totals are the sums over all committed batches.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import path_exists

KEYS = ("source", "lang", "tokenizer")
_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PIECE = 100_000  # characters given to the tokenizer at once, cut before white space


def _pieces(text: str) -> Iterator[str]:
    """Parts of a long text that are cut between a word and the single space before the next one.

    Where no such place follows soon, as in a very long run of spaces, the text is cut anyway; each such cut
    can add a token."""
    start = 0
    while len(text) - start > _PIECE:
        limit = start + 2 * _PIECE
        cut = text.find(" ", start + _PIECE, limit)
        while cut > 0 and not (text[cut - 1].isalpha() and text[cut + 1:cut + 2].isalpha()):
            cut = text.find(" ", cut + 1, limit)
        if cut < 0:
            cut = limit
        yield text[start:cut]
        start = cut
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k", folder: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, source, lang) with ``tokenizer`` and ``n_tokens`` in place of the text.

    The tokenizer is the rank file ``<tokenizer>.tiktoken`` in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names. It is read once and sent to the executors, so they need
    no copy. Null and empty texts have no tokens.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = (line.split() for line in ranks.value.splitlines() if line)
        encoding = tiktoken.Encoding(tokenizer, pat_str=_PATTERN, special_tokens={},
                                     mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        for batch in batches:
            counts = [sum(len(encoding.encode_ordinary(p)) for p in _pieces(text.as_py() or ""))
                      for text in batch.column("text")]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(counts, pa.int64())],
                                             names=[*kept.schema.names, "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
            .withColumn("tokenizer", F.lit(tokenizer)))


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals under ``store``; False if it was committed before.

    ``changes`` holds source, lang, tokenizer, old_tokens and new_tokens: an insert has null
    old_tokens, a delete null new_tokens, a revision both. A batch that failed halfway leaves no
    success mark and is written anew. A batch name holds letters, digits, ``-`` and ``_``.
    """
    if not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a batch name: {batch!r}")
    folder = f"{store}/batch_{batch}"
    if path_exists(changes.sparkSession, f"{folder}/_SUCCESS"):
        return False
    documents = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
    tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    (changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))
     .write.mode("overwrite").parquet(folder))
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches.

    Null sources and languages are groups of their own; groups without documents are left out.
    """
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{store}/batch_*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    folders = [status.getPath().getParent().toString() for status in found or []]
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    batches = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return (batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))
