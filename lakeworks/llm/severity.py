"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

One weight per feature serves all grades; ordered thresholds split the score into grades. Features
are the words of a document and their beginnings, which catch inflected forms. The model is fitted on
a bounded sample of labelled documents and then scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import row_key, rows_by_key, staged
from lakeworks.session import load

SAMPLE = 12_000  # labelled documents that the model is fitted on
FEATURES = 3_000  # most telling features that it keeps
MIN_CHANCE = 0.3  # a document counts as toxic from this chance of a grade above 0
_WORD = re.compile(r"\w+")
_STARTS = (4, 5, 6)


def text_features(text: str | None) -> set[str]:
    """Distinct words in lower case, and the beginnings of longer words with a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in _STARTS if len(w) > n}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray  # ascending; one less than there are grades

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold."""
        return _sigmoid(np.asarray(scores, float)[:, None] - self.thresholds)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
                penalty: float = 2e-4, steps: int = 400, rate: float = 0.05):
    """Weights and thresholds that maximise the penalised likelihood, by Adam on the whole sample.

    ``rows`` and ``columns`` are the places of the ones in the feature matrix. The first threshold is
    free and the others follow at exp(gap) distances, which keeps them in order.
    """
    n, cuts = len(grades), int(grades.max())
    x = np.concatenate([np.zeros(n_features), np.zeros(1), np.zeros(max(0, cuts - 1))])
    first, second = np.zeros_like(x), np.zeros_like(x)
    at = np.arange(n)
    for step in range(1, steps + 1):
        w, gaps = x[:n_features], np.exp(x[n_features + 1:])
        theta = x[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, w[columns], n)
        below = np.concatenate([np.zeros((n, 1)), _sigmoid(theta - score[:, None]), np.ones((n, 1))], 1)
        upper, lower = below[at, grades + 1], below[at, grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope_up, slope_low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        d_score = (slope_up - slope_low) / n
        d_theta = np.zeros(cuts + 2)
        np.add.at(d_theta, grades + 1, -slope_up / n)
        np.add.at(d_theta, grades, slope_low / n)
        d_theta = d_theta[1:-1]
        tail = np.cumsum(d_theta[::-1])[::-1]
        grad = np.concatenate([np.bincount(columns, d_score[rows], n_features) + penalty * w,
                               tail[:1], tail[1:] * gaps])
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        x -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    return x[:n_features], x[n_features] + np.concatenate([[0], np.cumsum(np.exp(x[n_features + 1:]))])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("toxic"),
                 pa.array([sorted(text_features(t.as_py())) for t in part.column("text")],
                          pa.list_(pa.string()))], names=["row", "toxic", "features"])


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                 n_features: int = FEATURES) -> SeverityModel:
    """Fit a severity model to documents labelled toxic (1) or not (0).

    Toxic documents fall into two grades: 2 where a document holds more of the words that only toxic
    documents use than the median toxic one, else 1. At most ``sample`` labelled documents are used,
    drawn by a hash of their id, so the tables built here are bounded.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(sample))
    chosen = staged(chosen, "labelled")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = staged(texts.select(row_key("doc_id", "text").alias("row"), F.col("toxic").cast("int").alias("toxic"),
                               F.col("text").cast("string").alias("text"))
                  .mapInArrow(_featured, "row long, toxic int, features array<string>"), "features")
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic or n_toxic == n:
        return SeverityModel({}, np.array([np.inf if not n_toxic else -np.inf]))
    counts = (rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).where("all >= 3"))
    gap = F.col("toxic") / n_toxic - (F.col("all") - F.col("toxic")) / (n - n_toxic)
    telling = gap * gap / (F.col("all") / n * (1 - F.col("all") / (n + 1)))
    kept = counts.orderBy(telling.desc(), "feature").limit(n_features).collect()
    names = [r["feature"] for r in kept]
    only_toxic = [r["feature"] for r in kept if r["toxic"] >= 0.98 * r["all"] and "*" not in r["feature"]]
    known = F.array(*[F.lit(x) for x in names])
    sparse = rows.select("toxic", F.array_intersect("features", known).alias("features")).collect()
    place = {name: i for i, name in enumerate(names)}
    marks = set(only_toxic)
    held = np.array([len(marks.intersection(r["features"])) for r in sparse])
    toxic = np.array([r["toxic"] for r in sparse])
    grades = toxic + (toxic * (held > np.median(held[toxic == 1])))
    row = np.repeat(np.arange(len(sparse)), [len(r["features"]) for r in sparse])
    column = np.array([place[f] for r in sparse for f in r["features"]], np.int64)
    weights, thresholds = fit_ordinal(row, column, grades, len(names))
    return SeverityModel({f: float(w) for f, w in zip(names, weights)}, thresholds)


def _scores(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights
        for batch in batches:
            scores = [sum(weights[f] for f in weights.keys() & text_features(t.as_py()))
                      for t in batch.column("text")]
            above = model.above(np.array(scores))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(above.sum(axis=1)),
                 pa.array((above > 0.5).sum(axis=1).astype(np.int32)), pa.array(above[:, 0] > MIN_CHANCE)],
                names=["doc_id", "row", "expected_severity", "grade", "toxic"])
    return run


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every document.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns one row per document
    row: doc_id, row (a key of id and text), expected_severity (0 to the highest grade), grade (the
    median one) and toxic (see ``MIN_CHANCE``). Null and empty texts have no features and get the severity
    of the thresholds alone.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key("doc_id", "text").alias("row"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scores(model), "doc_id long, row long, expected_severity double, "
                                           "grade int, toxic boolean")


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of the whole document table, learned from the table of labels."""
    docs = load(spark, tables_dir, "documents")
    return severity(docs, fit_severity(docs, load(spark, tables_dir, "labels"))).drop("row")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that the model does not find toxic, with all their columns."""
    toxic = staged(severity(docs, model).where("toxic").select("row").distinct(), "toxic")
    return rows_by_key(docs, row_key("doc_id", "text"), toxic, "left_anti")
