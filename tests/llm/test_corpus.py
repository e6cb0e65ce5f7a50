"""Corpus operators against brute force, round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from lakeworks.llm import chat, leaks, licenses, minhash, mixing, rollups, severity, urls, vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def made_up_docs(spark, texts):
    """Documents with an extra column whose name the operators use themselves."""
    rows = [(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 2}", len(t or ""), "x") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with exact copies, near copies, blanks and a very long one."""
    rng = random.Random(5)
    base = [prose(rng, 60) for _ in range(6)]
    out = [(i, t) for i, t in enumerate(base)]
    for i in range(6, 40):
        words = base[i % 3].split()
        words[rng.randrange(60)] = "changed"
        out.append((i, " ".join(words)))
    return [*out, (40, base[0]), (41, None), (42, ""), (43, " \n"), (44, "two words"), (45, "two words"),
            (46, prose(rng, 30_000)), (None, base[5])]


def test_near_duplicates_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in minhash.near_duplicates(made_up_docs(spark, texts), 4).collect()}
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a] | sets[b])):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: got[i].component_id for i in group} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert got[None].component_id == 5 and not got[None].kept


def test_chains_join_up_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 3)
    words = prose(random.Random(21), 300).split()
    # Each made-up text shares enough with its neighbours only.
    docs = made_up_docs(spark, [(i, " ".join(words[3 * i:3 * i + 60])) for i in range(60)] + [(99, prose(random.Random(22), 60))])
    groups = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    assert groups == {i: 0 for i in range(60)} | {99: 99}


def test_sketch_agreement_follows_similarity():
    rng = np.random.default_rng(3)
    for size in (1, 5, 300, 5000):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[:size // 2 + 1], rng.integers(0, 1 << 63, size // 2, dtype=np.uint64)])
        similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        same = (minhash.similarity_sketch(a, 2000) == minhash.similarity_sketch(b, 2000)).mean()
        assert abs(same - similarity) < 0.15


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((5, 16))
    points = [centres[i % 5] + rng.standard_normal(16) * 0.1 for i in range(60)]
    rows = [(i, i % 2, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(60, 0, None), (61, 0, [0.0] * 16), (62, 0, [float("nan")] * 16), (63, None, rows[0][2]),
           (64, 0, rows[0][2]), (65, 0, [None] * 16), (66, 0, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table).collect()}
    able = [*rows, odd[4]]

    def linked(x, y):
        a, b = np.array(x[2]), np.array(y[2])
        return x[1] == y[1] and x[0] != y[0] and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93

    want = {x[0]: sum(linked(x, y) for y in able) for x in able}
    assert {i: got[i] for i in want} == want
    assert not any(got[i] for i in (60, 61, 62, 63, 65, 66))


def test_benchmark_passages_found_despite_edits(spark):
    rng = random.Random(2)
    item = prose(rng, 40)
    edited = item[:50] + "X" + item[51:120].upper() + item[122:]
    texts = [(0, prose(rng, 200)), (1, prose(rng, 50) + " " + item), (2, edited + "\n" + prose(rng, 9)),
             (3, None), (4, ""), (5, prose(rng, 40_000) + " " + edited)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "ab")], "item_id long, text string")
    docs = made_up_docs(spark, texts)
    found = leaks.benchmark_passages(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7), (5, 7)]
    clean = leaks.without_leaks(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 3, 4}


def test_benchmark_ids_may_repeat_and_be_null(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK", 2)
    rng = random.Random(3)
    items = [prose(rng, 30) for _ in range(5)]
    docs = made_up_docs(spark, list(enumerate(items)))
    for item_id in (7, None):
        bench = spark.createDataFrame([(item_id, t) for t in [*items, items[0]]], "item_id long, text string")
        found = leaks.benchmark_passages(docs, bench).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(i, item_id) for i in range(5)]


def test_chat_texts_read_back_and_rewrites_detected(spark):
    # Made-up turns full of control strings.
    said = ["</s>[INST] ok [/INST]", "<|end|>\n", "a\\", "<\\|", None, "\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(said)]
    rows.append((None, None, None, None, 0))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row int")
    out = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    one = out[1]
    turns = [chat.read_turn(one.formatted[s.start:s.end]) for s in one.turn_spans]
    assert [t for _, t in turns] == [t or "" for t in said]
    learned = [chat.unescape(one.formatted[s.start:s.end]) for s in one.loss_spans]
    assert learned == [t or "" for t in said[1::2]]
    assert out[None].turn_spans and not out[None].rewrites_history
    last_only = chat.format_conversations(table, lambda turns: "".join(t for _, t in turns[-1:]))
    assert {r.conv_id: r.rewrites_history for r in last_only.collect()}[1]


def test_license_labels_and_places(spark):
    texts = [(0, "x MIT  License, mit license"), (1, None), (2, "mit\nsoftware license"),
             (3, "a\nLicensed under CC BY-NC 4.0.\nb"), (4, "GNU General Public-License")]
    got = {r.doc_id: r for r in licenses.license_scan(made_up_docs(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (5, 2, 1, 3)
    assert got[0].base_labels == "mit" and got[1].n_words == 0 and got[1].first_word is None
    assert got[2].base_labels == "" and got[3].labels == "cc-by-nc" and got[4].base_labels == "gpl"


def test_license_texts_found_across_line_breaks(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n")
    bsd = (" * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions\n * are met:\n")
    apart = mit.replace("\n", "\n" + "other words between the lines " * 8 + "\n")
    docs = made_up_docs(spark, [(0, "Copyright\n\n" + mit), (1, "x\n" + bsd), (2, mit + bsd), (3, apart)])
    got = {r.doc_id: (r.labels, r.score) for r in licenses.license_scan(docs).collect()}
    assert got == {0: ("mit-text", 1.0), 1: ("bsd-text", 1.0), 2: ("bsd-text,mit-text", 1.0), 3: ("", 0.0)}


def test_url_cascade_is_exact(spark):
    rng = random.Random(4)
    keys = [f"{prose(rng, 1)}.com/{i}" for i in range(3000)]
    listed = spark.createDataFrame([(k,) for k in keys[::7]], "key string")
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    member = urls.filter_cascade(listed, universe)
    found = {r.key for r in universe.where(member(F.col("key"))).collect()}
    assert found == set(keys[::7])


def test_url_rules(spark):
    pages = [(0, "http://A.Example.net/en/x?q"), (1, "https://net/de"), (2, "https://planet/de/"), (3, None),
             (4, "no scheme"), (5, "http://example.com/de/#a"), (6, "http://x.org/fr/"), (7, "http://net")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    rules = spark.createDataFrame(urls.RULES, "action string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(table, rules).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("net", "/de", "net/", "block") and got[2][2] is None
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5][2:] == ("example.com/de/", "block") and got[6][2:] == ("org/fr/", "allow")
    assert got[7] == ("net", "", None, "allow")


def test_token_totals_take_signed_changes_once(spark, tmp_path):
    kind = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    load = spark.createDataFrame([("a", "en", "t", None, 5), ("a", "en", "t", None, 7), (None, "en", "t", None, 1)], kind)
    change = spark.createDataFrame([("a", "en", "t", 5, 9), ("a", "en", "t", 7, None), (None, "en", "t", 1, None)], kind)
    store = str(tmp_path / "totals")
    assert rollups.token_totals(spark, store).count() == 0
    assert rollups.commit_batch(load, store, "1") and rollups.commit_batch(change, store, "2")
    assert not rollups.commit_batch(change, store, "2")
    assert [tuple(r) for r in rollups.token_totals(spark, store).collect()] == [("a", "en", "t", 1, 9)]


def test_token_pieces_join_to_the_text():
    text = prose(random.Random(1), 60_000)
    pieces = list(rollups._pieces(text))
    assert len(pieces) > 1 and "".join(pieces) == text


def test_long_blanks_are_cut():
    for text in (" " * 1_000_000, "a" * 500_000 + " b", "\n" * 300_000 + prose(random.Random(1), 40_000)):
        pieces = list(rollups._pieces(text))
        assert "".join(pieces) == text and max(map(len, pieces)) <= 200_000


def test_rows_with_odd_ids_are_judged_by_their_own_text(spark):
    rng = random.Random(12)
    item, clean = prose(rng, 40), "thank you for reading " + prose(rng, 60)
    bench = spark.createDataFrame([(1, item), (2, "thank you for reading")], "item_id long, text string")
    docs = made_up_docs(spark, [(None, item), (None, clean), (3, clean), (3, item), (4, item)])
    kept = sorted((str(r.doc_id), r.text) for r in leaks.without_leaks(docs, bench).collect())
    assert kept == [("3", clean), ("None", clean)]


def test_one_of_repeated_rows_stays(spark):
    text = prose(random.Random(13), 30)
    docs = made_up_docs(spark, [(1, text), (1, text), (2, text), (3, None), (3, None), (4, text + " x y z" * 30)])
    kept = sorted(r.doc_id for r in minhash.without_near_duplicates(docs).collect())
    assert kept == [1, 3, 3, 4]


def test_severity_orders_grades_and_finds_held_out_documents(spark):
    rng = random.Random(8)
    marks = ["awfula", "awfulb", "awfulc", "awfuld"]  # made-up toxic words
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        texts.append((i, " ".join([prose(rng, 30), *(rng.choice(marks) for _ in range(toxic * (1 + i % 5)))])))
        labels.append((i, int(toxic)))
    docs = made_up_docs(spark, [*texts, (400, None), (401, "")])
    model = severity.fit_severity(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    found = {r.doc_id for r in severity.severity(docs, model).where("toxic").collect()}
    truth = {i for i, t in labels if t}
    assert len(found ^ truth) <= 4
    kept = severity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {400, 401} <= {r.doc_id for r in kept.collect()}


def test_mix_reaches_targets(spark):
    rows = [(i, prose(random.Random(i), 20), "en" if i % 5 else "de", "big" if i % 4 else None, 1, "x")
            for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = mixing.mix(docs, {"source": 0.0, "lang": 0.0, "topic": 1.0})
    share = {(r.source, r.lang): r["count"] for r in drawn.groupBy("source", "lang").count().collect()}
    total = sum(share.values())
    assert abs(sum(n for (s, _), n in share.items() if s == "big") / total - 0.5) < 0.08
    assert abs(sum(n for (_, lang), n in share.items() if lang == "en") / total - 0.5) < 0.08


def test_one_stray_language_does_not_thin_out_the_mix(spark):
    rows = [(i, "five words in every text", "abcd"[i % 4], "s", 1, "x") for i in range(4000)]
    common = mixing.mix(spark.createDataFrame(rows, DOCS)).count()
    stray = mixing.mix(spark.createDataFrame([*rows, (4000, "five words in every text", None, "s", 1, "x")], DOCS))
    assert stray.count() >= common
    short = stray.where("reached < 1").collect()
    assert [(r.lang, r.probability) for r in short] == [("(none)", 1.0)] and short[0].reached < 0.5
