"""Chat formatting with a template that is only known as a function of the turns.

The turns of a conversation are rendered as growing prefixes. What a rendering adds to the one
before is the span of the newest turn; if it does not continue the earlier output, the template
rewrites history, and no loss mask can be placed for that conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Render = Callable[[list[Turn]], str]

# Control strings of chat formats, like role marks, hold one of these characters before another one.
_OPENING = re.compile(r"[<\[|\\]")
_PROBE = "\ue000"  # a private-use character, which no template writes by itself


def escape(text: str) -> str:
    """Put a backslash after each character that can open a control string, and after backslashes."""
    return _OPENING.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"([<\[|\\])\\", r"\1", text)


def tagged_template(turns: list[Turn]) -> str:
    """Each turn between role marks; roles and texts are escaped."""
    return "".join(f"<|{escape(role)}|>\n{escape(text)}<|end|>\n" for role, text in turns)


def turn_spans(turns: list[Turn], render: Render) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and the span that each turn added to it.

    The spans are None if some rendering does not continue the one before.
    """
    spans, before = [], render([])
    for n in range(1, len(turns) + 1):
        now = render(turns[:n])
        if not now.startswith(before):
            return render(turns), None
        spans.append((len(before), len(now)))
        before = now
    return before, spans


def text_span(turns: list[Turn], n: int, span: tuple[int, int], render: Render) -> tuple[int, int]:
    """The part of a turn's span that its text fills, found by rendering the turn with other texts."""
    role, before = turns[n][0], turns[:n]
    empty = render([*before, (role, "")])
    start = render([*before, (role, _PROBE)]).index(_PROBE, span[0])
    return start, span[1] - (len(empty) - start)


def format_conversations(rows: DataFrame, render: Render = tagged_template,
                         loss_role: str = "assistant") -> DataFrame:
    """Format each conversation and mark the texts that a model should learn.

    ``rows`` needs conv_id, turn, role and text; other columns are ignored. Returns one row per
    conversation: conv_id, formatted, turn_spans and loss_spans (arrays of start and end in code
    points), rewrites_history (then both arrays are null). Turns are taken in the order of turn,
    then role and text, nulls first, so repeated turns stay. Null roles and texts are empty; rows
    without a conv_id form one conversation. A conversation has to fit into a task's memory.
    """
    grouped = (rows.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                               F.coalesce("text", F.lit("")).alias("text")).alias("t"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for turns in batch["turns"]:
                turns = [(t["role"], t["text"]) for t in turns]
                formatted, spans = turn_spans(turns, render)
                loss = spans and [text_span(turns, n, span, render)
                                  for n, span in enumerate(spans) if turns[n][0] == loss_role]
                as_rows = [None if x is None else [{"start": a, "end": b} for a, b in x]
                           for x in (spans, loss)]
                out.append((formatted, *as_rows, spans is None))
            yield pd.concat([batch[["conv_id"]].reset_index(drop=True), pd.DataFrame(
                out, columns=["formatted", "turn_spans", "loss_spans", "rewrites_history"])], axis=1)

    span = "array<struct<start: long, end: long>>"
    kind = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(run, f"conv_id {kind}, formatted string, turn_spans {span}, "
                                    f"loss_spans {span}, rewrites_history boolean")


def read_turn(formatted: str) -> Turn:
    """Role and text of one turn that ``tagged_template`` wrote."""
    role, _, text = formatted.removeprefix("<|").partition("|>\n")
    return unescape(role), unescape(text.removesuffix("<|end|>\n"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what conversations formatted by ``tagged_template`` say, read back from the output.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped) and formatted_chars.
    """
    from hashlib import sha256

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                text = row.formatted
                turns = [read_turn(text[s["start"]:s["end"]]) for s in row.turn_spans]
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in row.loss_spans)
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((row.conv_id, len(turns), sha256(said.encode()).hexdigest(), len(loss),
                            sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                             "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "turn_spans", "loss_spans").mapInPandas(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")
