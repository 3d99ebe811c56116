"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from sparkrec.llm import languages, mixing

SYLLABLES = {"en": ["the", "and", "of", "ing", "tion"], "de": ["der", "und", "sch", "ein", "keit"]}


def _text(rng: random.Random, lang: str, n: int = 120) -> str:
    stop = {"en": "the of and to in".split(), "de": "der die und in den".split()}[lang]
    return " ".join(rng.choice(stop) if rng.random() < 0.3 else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang := rng.choice(["en", "de"])), lang if i % 3 else None, f"s{i % 3}") for i in range(120)]
    bad = [(200, rows[0][1], "en", "s0"), (201, None, "en", None), (202, "", None, "s1"), (203, "### $$$ " * 80, "en", "s1"), (204, "too short", "en", "s2")]
    docs = spark.createDataFrame([*rows, *bad, rows[5]], "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    pieces = {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    # Sources weigh 5, 2 and 1: the first is taken whole and again, the others in part.
    assert {r[0] for r in rows if r[3] == "s0"} <= pieces.keys() <= {r[0] for r in rows}
    for parts in pieces.values():
        copies = sum(length for _, length, _ in parts) / parts[0][2]
        assert copies in (1, 2)


def test_documents_without_labels_stay(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, _text(rng, "en"), None, "s") for i in range(50)], "doc_id long, text string, lang string, source string")
    assert languages.keep_known(docs).count() == 50


def test_empty_documents_are_taken_twice_at_most(spark):
    rows = [(i, "" if i % 20 == 0 else "some words here", "a" if i % 4 else "b") for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= mixing.MAX_REPEATS
