"""License notices in documents: named phrases, and blocks that hold most of a notice's words.

Blocks are lines, and windows of consecutive words that run across line breaks, as notices are often
wrapped. They are matched with notice templates by an exact set-similarity join. Words are ordered from
rare to frequent over the whole corpus. A block that holds at least the threshold share of a template's
words must hold one of the template's first, rarest words; texts and blocks too short are passed over;
the rest are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import chain
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import load

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # runs of digits, a-z and all beyond ASCII
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Notices by which works name their licence, and the labels they give.
TEMPLATES = {
    "Released under the MIT License": "mit-notice",
    "Licensed under the Apache License, Version 2.0": "apache-notice",
    "This work is licensed under the GNU General Public License, version 3": "gpl-notice",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit-text",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd-text",
}
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
_WORD = re.compile(WORD)


def words_of(text: str | None) -> list[str]:
    """Words of a text with A-Z lower-cased."""
    return _WORD.findall((text or "").translate(_LOWER))


def phrase_places(words: list[str], phrase: list[str]) -> list[int]:
    """Places where the phrase's words stand one after another."""
    found, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                found.append(at)
    except ValueError:
        return found


def most_in_window(places: list[tuple[int, str]], length: int) -> int:
    """The most distinct words within ``length`` consecutive places, given (place, word) in order."""
    inside: dict[str, int] = {}
    start = most = 0
    for place, word in places:
        inside[word] = inside.get(word, 0) + 1
        while places[start][0] <= place - length:
            first = places[start][1]
            inside[first] -= 1
            if not inside[first]:
                del inside[first]
            start += 1
        most = max(most, len(inside))
    return most


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many lines of all documents each of the given words stands."""
    pattern = r"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])(?:" + "|".join(words) + r")(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])"
    hits = (docs.select(F.explode(F.split("text", "\n")).alias("line"))
            .select(F.explode(F.array_distinct(F.regexp_extract_all(
                F.lower("line"), F.lit(pattern), 0))).alias("word")))
    return {w: n for w, n in hits.groupBy("word").count().collect()}  # at most one row per given word


def _match(templates: list[tuple[str, list[str], int]], phrases: Mapping[str, str], threshold: float):
    phrase_words = [(words_of(p), label) for p, label in phrases.items()]
    firsts: dict[str, list[tuple[int, int]]] = {}
    for t, (_, words, _) in enumerate(templates):
        for place, word in enumerate(words[:len(words) - ceil(threshold * len(words)) + 1]):
            firsts.setdefault(word, []).append((t, place))

    def blocks(text: str) -> Iterator[tuple[str, float]]:
        """Labels of the templates that each line holds, and the share of their words."""
        for line in text.split("\n"):
            block = set(words_of(line))
            seen = set()
            for t, place in sorted(x for word in block & firsts.keys() for x in firsts[word]):
                label, words, _ = templates[t]
                need = ceil(threshold * len(words))
                if t in seen or len(block) < need or len(words) - place < need:
                    continue
                seen.add(t)
                common = len(block.intersection(words))
                if common >= need:
                    yield label, common / len(words)

    def windows(text: list[str], known: set[str]) -> Iterator[tuple[str, float]]:
        """Labels of the templates that windows of the text hold, and the share of their words."""
        for t in {t for word in known & firsts.keys() for t, _ in firsts[word]}:
            label, words, length = templates[t]
            need = ceil(threshold * len(words))
            wanted = known.intersection(words)
            if len(wanted) >= need:
                common = most_in_window([(i, w) for i, w in enumerate(text) if w in wanted], length)
                if common >= need:
                    yield label, common / len(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                words = words_of(text)
                known = set(words)
                places, base, score = [], set(), 0.0
                for phrase, label in phrase_words:
                    if known.issuperset(phrase) and (found := phrase_places(words, phrase)):
                        places += found
                        base.add(label)
                labels = set(base)
                if not known.isdisjoint(firsts):
                    for label, share in chain(blocks(text), windows(words, known)):
                        labels.add(label)
                        score = max(score, share)
                out.append({"doc_id": doc_id, "n_words": len(words), "n_base": len(places),
                            "first_word": min(places, default=None),
                            "last_word": max(places, default=None),
                            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
                            "score": score})
            yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)
    return run


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                     ("first_word", pa.int64()), ("last_word", pa.int64()),
                     ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def license_scan(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES,
                 phrases: Mapping[str, str] = PHRASES, threshold: float = 0.8) -> DataFrame:
    """License labels of every document.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns one row per document
    row: doc_id, n_words, n_base (places of all phrases), first_word and last_word (smallest and
    largest such place in words from 0, else null), base_labels (of phrases), labels (of templates
    too; both distinct, sorted and joined by commas) and score (the largest share of a template's
    words in one line or window, if at least ``threshold``; else 0). A window is as long as the template
    and a share of 1 - ``threshold`` of other words. Null texts count as empty.

    Templates and phrases are a stated set of at most a few thousand entries and travel with the task.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lists = [(label, words_of(t)) for t, label in templates.items()]
    count = word_frequencies(docs, sorted(set().union(*(words for _, words in lists))))
    ordered = [(label, sorted(set(words), key=lambda w: (count.get(w, 0), w)), ceil(len(words) / threshold))
               for label, words in lists if words]
    return docs.mapInArrow(_match(ordered, phrases, threshold),
                           "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                           "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of the whole document table."""
    return license_scan(load(spark, tables_dir, "documents"))
