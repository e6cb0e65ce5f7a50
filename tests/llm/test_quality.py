"""Quality votes: counts against direct ones, and verdicts against planted junk, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from lakeworks.llm.quality import good_probability, judge_quality

KIND = "doc_id long, text string, votes string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.choice([2, 3, 5, 7]))) for _ in range(n))


def direct_counts(text):
    """Counts by their definition, one word at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_match_direct_ones(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " \n ", "a\n\na\n \n a\na", "é\x0b é x | <b>", "a b c d e a b c d e", "x y z " * 40_000,
              "\n".join([prose(rng, 12)] * 3)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, texts[0], "x"), (0, texts[0], "x")]
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                 for r in judge_quality(spark.createDataFrame(rows, KIND)).collect())
    want = []
    for doc_id, text, _ in rows:
        counts = direct_counts(text)
        want.append((str(doc_id), *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]))
    assert got == sorted(want)


def test_junk_goes_and_clean_documents_stay(spark):
    rng = random.Random(7)
    rows, clean = [], set()
    for i in range(600):
        text = prose(rng, rng.randint(12, 200))
        if i % 8 == 0:  # made-up junk: symbols after each word, or menus
            text = " ".join(f"{w}{rng.choice(['***', '%%%'])}" if i % 16 else f"{w} |" for w in text.split())
        else:
            clean.add(i)
        rows.append((i, text, "x"))
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, KIND)).where("kept").collect()}
    assert kept == clean


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(5)
    truth = rng.random(50_000) < 0.7
    right = np.array([[0.95, 0.9, 0.8, 0.7], [0.9, 0.6, 0.85, 0.7]])
    correct = rng.random((len(truth), 4)) < np.where(truth[:, None], right[0], right[1])
    votes = np.where(correct == truth[:, None], 1, -1) * (rng.random(correct.shape) < 0.8)
    patterns, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good, found = good_probability(patterns, counts)
    assert np.abs(found - right).max() < 0.05
    assert ((good[where.ravel()] > 0.5) == truth).mean() > 0.85


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], KIND)).count() == 0
