"""Sample documents so that sources, languages and topics reach target shares of all tokens.

Tokens are summed per source, language and topic. Iterative proportional fitting scales these cells to
one target margin after another until all hold. The scale of a cell gives the probability with which
its documents are drawn. Small cells that lack tokens for their target are kept whole and do not hold
back the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import row_key, staged
from lakeworks.session import load

MARGINS = ("source", "lang", "topic")
TOPICS = {"legal": r"(?i)licen[sc]e|copyright|warranty", "contact": r"@[\w-]+\.|\+\d"}
# Targets are present shares to these powers: 1 keeps a margin's mix, 0 makes its shares equal.
EVENNESS = {"source": 0.85, "lang": 0.85, "topic": 1.0}
TOLERANCE, MAX_SWEEPS = 1e-3, 30
SHORT = 0.01  # share of all tokens that cells too small for their target may hold together


def topic_of(text: Column) -> Column:
    """The first topic whose pattern a text holds, else general."""
    topic = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def _cell(docs: DataFrame) -> list[Column]:
    named = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in ("source", "lang")]
    return [*named, topic_of(F.coalesce(F.col("text"), F.lit(""))).alias("topic")]


def even_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares for one margin: its present shares, evened out by a power below 1."""
    present = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    total = present.agg(F.sum("target")).first()[0] or 1.0
    return present.withColumn("target", F.col("target") / total)


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Scale cells (source, lang, topic, tokens) to target shares (margin, target) of every margin.

    Returns the cells with ``weight``, their raked share of all tokens. Sweeps end when no margin is
    off by more than ``TOLERANCE``, or after ``MAX_SWEEPS`` where targets contradict each other.
    Categories without tokens or without a target get no weight.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    raked = cells.where("tokens > 0").withColumn("weight", F.col("tokens") / total)
    for _ in range(MAX_SWEEPS):
        off = F.lit(0.0)
        for margin, target in targets.items():
            now = raked.groupBy(margin).agg(F.sum("weight").alias("now")).join(target, margin)
            raked = (raked.join(now, margin)
                     .withColumn(f"off_{margin}", F.abs(F.col("now") - F.col("target")))
                     .withColumn("weight", F.col("weight") * F.col("target") / F.col("now"))
                     .drop("now", "target"))
            off = F.greatest(off, f"off_{margin}")
        raked = staged(raked.withColumn("off", off).drop(*[f"off_{m}" for m in targets]), "raked")
        if (raked.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
        raked = raked.drop("off")
    return raked.drop("off")


def full_scale(cells: DataFrame) -> float:
    """The ratio of wanted to present tokens from which on cells (tokens, ratio) are kept whole.

    The cells above it hold at most ``SHORT`` of all tokens. Ratios are summed up in steps of about a
    hundredth, so what is collected does not grow with the number of cells.
    """
    steps = (cells.groupBy(F.floor(F.log2("ratio") * 64).alias("step"))
             .agg(F.sum("tokens").alias("tokens"), F.max("ratio").alias("ratio")).collect())
    left = SHORT * sum(s.tokens for s in steps)
    for step in sorted(steps, key=lambda s: -s.ratio):
        left -= step.tokens
        if left < 0:
            return step.ratio
    return 1.0


def mix(docs: DataFrame, powers: Mapping[str, float] = EVENNESS, seed: int = 11) -> DataFrame:
    """Draw documents so that their tokens meet the target shares.

    ``docs`` needs doc_id, text, source and lang. Returns the drawn rows with all their columns as
    ``document``, and source, lang, topic, probability and reached. The most wanted of the large cells
    is kept whole and all others in proportion, so their expected shares are exact among each other.
    Small cells that are wanted even more are kept whole too and fall short: ``reached`` is the part of
    its target that a cell can give, else 1. Null sources and languages are a category of their own.
    Texts without words weigh nothing and are drawn like the rest of their cell; a cell of such texts
    alone is left out. A draw depends on id, text and seed only: it repeats, and equal rows go together.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    cells = staged(docs.select(*_cell(docs), words.alias("n")).groupBy(*MARGINS)
                   .agg(F.sum("n").alias("tokens")), "cells")
    raked = rake(cells, {m: even_targets(cells, m, powers[m]) for m in MARGINS})
    ratio = raked.select(*MARGINS, "tokens", (F.col("weight") / F.col("tokens")).alias("ratio"))
    wanted = F.col("ratio") / full_scale(ratio)
    chances = staged(ratio.select(*MARGINS, F.least(wanted, F.lit(1.0)).alias("probability"),
                                  F.least(1 / wanted, F.lit(1.0)).alias("reached")), "chances")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key("doc_id", "text")), 11) / float(1 << 53)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       *_cell(docs), draw.alias("draw"))
    return rows.join(chances, list(MARGINS)).where("draw < probability").drop("draw")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn from the whole table, with their cell, probability and reached part of its target."""
    return (mix(load(spark, tables_dir, "documents"))
            .select("document.doc_id", *MARGINS, "probability", "reached"))
