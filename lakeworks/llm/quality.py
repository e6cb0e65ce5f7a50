"""Document quality by weak supervision: rules vote or abstain, and their votes are weighed.

No single rule decides. How often each rule is right about good and about bad documents is estimated by
expectation maximisation from nothing but the rules' agreement over the whole corpus; a document's votes
then give the probability that it is good. Spark counts how often each combination of votes occurs, so the
estimate covers every document and works on a table whose size depends on the number of rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import staged
from lakeworks.session import load

WINDOW = 5  # words that count as repeated if they occur in the same order again
MIN_WORDS, MAX_REPEATED = 10, 20  # in percent; a document that breaks one of these never stays
SYMBOLS, BLANKS = "#*$%&|<>", " \t\n\x0b\x0c\r"
# For a look at the letters of words: others than A-Z count as letters, sentence marks are left out.
LETTERS = bytes(range(128)) + b"x" * 128, b".,;:!?\"'()-"
SHORT = 3  # bytes
MIN_PROBABILITY = 0.5
ROUNDS, TOLERANCE = 500, 1e-9

# Rule: measure, the value up to which it votes good, and the value from which it votes bad.
RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", 0.01, 0.05),
    "plain words": ("-try_divide(n_plain_words, n_words)", -0.8, -0.6),
    "short words": ("CASE WHEN n_words >= 30 THEN -n_short_words / n_words END", -0.2, -0.1),
    "capitals": ("try_divide(n_capital_words, n_words)", 0.1, 0.3),
    "repeated words": ("try_divide(n_repeat_words, n_words)", 0.2, 0.3),
    "repeated lines": ("try_divide(n_dup_lines, n_lines)", 0.1, 0.4),
    "stutter": ("try_divide(n_stutters, n_words)", 0.02, 0.1),
    "long words": ("try_divide(word_chars, n_words)", 8, 14),
    "few words": ("-n_words", -50, -9),
}


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    n = len(words)
    if n <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    if len(numbers) == n:
        return 0
    window = word
    for i in range(1, WINDOW):  # windows that are equal so far share a number
        window, times = np.unique(window[:-1] * n + word[i:], return_inverse=True, return_counts=True)[1:]
        if len(times) == len(window):
            return 0
    change = np.zeros(n + 1, np.int64)
    again = np.nonzero(times[window] > 1)[0]
    change[again] += 1
    change[again + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            words = text.encode("utf-8", "surrogatepass").split()
            plain = [w for w in text.encode("utf-8", "surrogatepass").translate(*LETTERS).split() if w.isalpha()]
            lines = [line for line in text.split("\n") if line.strip(BLANKS)]
            rows.append((len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated_words(words), len(lines),
                         sum(map(bytes.isupper, words)), sum(map(eq, words, words[1:])), len(plain),
                         sum(len(word) <= SHORT for word in plain)))
        columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                         names=["doc_id", *MEASURES])


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capital_words", "n_stutters", "n_plain_words", "n_short_words"]


def vote(measure: str, good: float, bad: float) -> Column:
    """1 for a good document, -1 for a bad one, 0 where the rule abstains or can't measure."""
    value = F.expr(measure)
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0).cast("tinyint")


def good_probability(votes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a document is good for each combination of votes (rows), which occurs ``counts``
    times, and the share of right votes of each rule on good (first row) and bad documents.

    Abstaining says nothing. The start is a plain majority, so good keeps its meaning. One vote of each kind
    is added to all rules, for both classes, so that no rule is ever taken as infallible.
    """
    good = (1 + (votes > 0).sum(axis=1)) / (2 + (votes != 0).sum(axis=1))
    for _ in range(ROUNDS):
        weight = np.stack([good, 1 - good]) * counts
        said_good, said_bad = weight @ (votes > 0) + 1, weight @ (votes < 0) + 1
        share = said_good / (said_good + said_bad)
        # No rule may be worse than chance: where it praises bad documents more, it says nothing.
        share = np.where(share[0] >= share[1], share, said_good.sum(axis=0) / (said_good + said_bad).sum(axis=0))
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.log(prior)[:, None] + np.log(share) @ (votes > 0).T + np.log(1 - share) @ (votes < 0).T
        before, good = good, 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -700, 700)))
        if np.allclose(good, before, rtol=0, atol=TOLERANCE):
            break
    return good, np.stack([share[0], 1 - share[1]])


def judge_quality(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Measures, votes and verdict for every document.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns one row per document
    row: doc_id, the counts in ``MEASURES``, votes (one for each of ``RULES``, in their order: 1 good, -1 bad,
    0 abstains), probability (that the document is good), base_failed (under ``MIN_WORDS`` words, or
    more than ``MAX_REPEATED`` percent of them repeated) and kept. Words end at ASCII white space. Null, empty and
    blank texts have no words and fail; null and repeated ids are kept as they are.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = texts.mapInArrow(_measures, ", ".join(["doc_id long", *(f"{m} long" for m in MEASURES)]))
    measured = (staged(measured, "text_measures")
                .withColumn("votes", F.array(*[vote(*rule) for rule in RULES.values()])))
    patterns = measured.groupBy("votes").count().collect()  # at most 3 to the power of the number of rules
    good, _ = good_probability(np.array([p.votes for p in patterns], int).reshape(-1, len(RULES)),
                               np.array([p["count"] for p in patterns], float))
    weighed = docs.sparkSession.createDataFrame(
        [(p.votes, float(g)) for p, g in zip(patterns, good)], "votes array<tinyint>, probability double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measured.join(F.broadcast(weighed), "votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability))
            .select("doc_id", *MEASURES, "votes", "probability", "base_failed", "kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the whole document table."""
    return judge_quality(load(spark, tables_dir, "documents"))
