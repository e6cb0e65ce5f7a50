"""Periodic runs against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random

from lakeworks.llm.repetition import collapse_repetition, repetition_report


def all_runs(words):
    """(start, length, period) of every run, by comparing words at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                run = words[start:i + period]
                shortest = next(p for p in range(1, period + 1) if run[p:] == run[:len(run) - p])
                if len(run) >= max(6, 4 * period) and shortest == period:
                    found.append((start, len(run), period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    rng = random.Random(11)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(4)):
            part = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 40))]
            words += (part * rng.randint(1, 7))[:200]
        texts.append(" ".join(words))
    return [*texts, None, "", " \n\t", "one", "é é é " * 9, "a\x0bb\x0ca\rb\na\tb a b", "x y " * 50_000, texts[0]]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rows = [(i if i % 50 else None, text, "x") for i, text in enumerate(made_up_texts())]
    rows.append(rows[7])
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((str(r.doc_id), r.collapsed, [tuple(x) for x in r.runs]) for r in collapse_repetition(docs).collect())
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        found = [(0, len(words), 2)] if len(words) > 50_000 else all_runs(words)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        want.append((str(doc_id), b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), found))
    assert got == sorted(want)
    assert sum(len(found) for _, _, found in want) > 300


def test_report_names_the_longest_run(spark):
    text = "a a a a a a x b c b c b c b c y d d d d d d d d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = sorted(map(tuple, repetition_report(docs).collect()))
    runs = "0,6,1\n7,8,2\n16,8,1\n"
    assert one == (1, 3, 7, 8, 2, 4000, hashlib.sha256(runs.encode()).hexdigest(),
                   hashlib.sha256(b"a x b c y d").hexdigest())
    assert none == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert repetition_report(docs.where("false")).count() == 0
