"""Removal of repeated passages, against a direct search for every window."""

from __future__ import annotations

import random
import re

import pytest

from sparkrec.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows: list[tuple]) -> list[tuple]:
    first: dict[tuple, float] = {}
    words = [(float("inf") if i is None else i, WORD.findall(t or "")) for i, t, *_ in rows]
    for doc, w in words:
        for at in range(len(w) - 12):
            key = tuple(w[at : at + 13])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc_id, *_), (doc, w) in zip(rows, words):
        gone = {at + i for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < doc for i in range(13)}
        out.append((doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out, key=repr)


def _found(spark, rows: list[tuple], files: int = 3) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, words string, at int").repartition(files)
    return sorted(map(tuple, passages.remove_repeated_passages(docs).collect()), key=repr)


@pytest.mark.parametrize("vocabulary", [2, 3000])
def test_equals_direct_search(spark, vocabulary):
    rng = random.Random(vocabulary)
    names = [f"w{i}é" for i in range(vocabulary)]

    def words(n: int) -> list[str]:
        return rng.choices(names, k=n)

    common, rows = words(30), []
    for i in range(150):
        text = words(rng.randint(0, 80))
        if i % 2:
            at = rng.randint(0, len(text))
            text[at:at] = common[rng.randint(0, 10) :]
        if i % 5 == 0 and rows:
            text += rng.choice(rows)[1].split()[5:40]
        rows.append((1000 - i, rng.choice([" ", "\n", " \t "]).join(text)))
    assert _found(spark, rows) == _expected(rows)


def test_odd_rows(spark):
    line = " ".join(f"a{i}" for i in range(13))
    rows = [
        (5, None), (6, ""), (7, " \n "), (8, "one"), (None, line + " end"), (None, line), (1, line), (2, line + "\x1cb"),
        (3, f"b {line} {line}"), (3, line), (3, line), (4, "word " * 30000), (9, "word " * 20), (10, "word " * 12),
    ]
    assert _found(spark, rows) == _expected(rows)
    assert _found(spark, [(1, None)]) == [(1, "", 0, 0)]


def test_empty_table(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_frequent_grams_change_nothing(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abc", k=60))) for i in range(60)]
    monkeypatch.setattr(passages, "FREQUENT", 0)
    assert _found(spark, rows) == _expected(rows)
