"""Data-quality rules ("expectations") applied to a step's output.

A rule is a name and a boolean Column (or SQL text). A row passes a rule only when the predicate is
TRUE; FALSE and NULL both fail. Three actions are offered:

* ``expect`` keeps every row and records passed/failed counts as observed metrics,
* ``drop_violations`` removes rows that fail any rule,
* ``fail_on_violation`` stops the job at the first failing row, naming the rule.

``expectation_report`` computes the counts as a small table in one aggregation pass. All of them
work on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rules = Mapping[str, "Column | str"]

FAILURE_PREFIX = "expectation failed: "


class ExpectationFailed(RuntimeError):
    """An update broke a rule whose action is to fail; its output keeps the previous contents."""

    def __init__(self, rule: str):
        super().__init__(f"{FAILURE_PREFIX}{rule}")
        self.rule = rule


def _pred(rule) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def passes(rule) -> Column:
    """TRUE when the rule holds; FALSE when it fails or is NULL."""
    return F.coalesce(_pred(rule), F.lit(False))


def all_pass(rules: Rules) -> Column:
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & passes(rule)
    return cond


def _metric_columns(rules: Rules) -> list[Column]:
    cols = []
    for name, rule in rules.items():
        ok = passes(rule)
        cols.append(F.count_if(ok).alias(f"{name}_passed"))
        cols.append(F.count_if(~ok).alias(f"{name}_failed"))
    return cols


def expect(df: DataFrame, rules: Rules, name: str | None = None):
    """Keep all rows and attach passed/failed counts per rule.

    Returns ``(df, observation)`` for a batch DataFrame; read ``observation.get`` after an action.
    For a stream, pass ``name``: the counts then appear in the query progress under that name.
    """
    metrics = _metric_columns(rules)
    if df.isStreaming:
        return df.observe(name or "expectations", *metrics), None
    obs = Observation(name) if name else Observation()
    return df.observe(obs, *metrics), obs


def observed_counts(observation: Observation, rules: Rules) -> dict[str, tuple[int, int]]:
    """``{rule: (passed, failed)}`` from an observation that has been filled by an action."""
    got = observation.get
    return {r: (int(got[f"{r}_passed"]), int(got[f"{r}_failed"])) for r in rules}


def expectation_report(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed``, computed in a single pass."""
    agg = df.agg(*_metric_columns(rules))
    entries = [
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_passed").alias("passed"),
                 F.col(f"{r}_failed").alias("failed"))
        for r in rules
    ]
    return agg.select(F.inline(F.array(*entries)))


def drop_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only rows that pass every rule."""
    return df.where(all_pass(rules))


def violation_count(df: DataFrame, rules: Rules) -> DataFrame:
    """A one-row count of rows that fail at least one rule."""
    return df.agg(F.count_if(~all_pass(rules)).alias("dropped"))


def fail_on_violation(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows unchanged, but evaluating a row that fails a rule raises an error naming the rule.

    The check sits inside a filter, so the optimizer cannot prune it away as it would an unused
    column.
    """
    check = F.lit(True)
    for name, rule in reversed(list(rules.items())):
        check = F.when(passes(rule), check).otherwise(
            F.raise_error(F.lit(f"{FAILURE_PREFIX}{name}")).cast("boolean"))
    return df.where(check)
