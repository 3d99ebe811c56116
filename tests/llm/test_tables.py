"""Vector search, URL filter and archive audit on small invented rows."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from sparkrec.llm import fixity, urls, vectors


@pytest.mark.parametrize("block", [2048, 3])
def test_top_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", block)
    rng = random.Random(4)
    rows = [(i, [rng.randint(-30, 30) / 64 for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(40)]
    odd = [(400, None), (401, [float("nan")] * 6), (402, [None, 1.0]), (403, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = vectors.top_matches(table.select("vec_id", vectors.whole_numbers(F.col("embedding")).alias("vector")), F.col("vec_id") % 50 == 0)
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found.collect()} == expected


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vectors.top_matches(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert vectors.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_longest_rule_wins(spark):
    pages = [
        ("http://Sub.Example.NET/en/1?x#y", "sub.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
        ("http://a.org?/fr/", "a.org", "", None, None),
        (None, "", "", None, "block"),
        ("no scheme", "", "", None, None),
    ]
    table = spark.createDataFrame([(i, p[0]) for i, p in enumerate(pages)], "page_id long, url string")
    for r in urls.judge(table, urls.RULES).collect():
        _, host, path, rule, verdict = pages[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_unruled_urls_follow_their_likeness(spark):
    rng = random.Random(6)
    good, bad = ["garden", "history", "library"], ["casino", "jackpot", "lottery"]
    rows = [(f"http://{rng.choice(good)}{i}.good.org/a", True) for i in range(200)]
    rows += [(f"http://{rng.choice(bad)}{i}.bad.org/a", False) for i in range(200)]
    models = urls.fit(spark.createDataFrame(rows, "url string, accepted boolean"))
    new = spark.createDataFrame([("http://library.other.com/a",), ("http://casino.other.com/a",)], "url string")
    first, second = [r.score >= models.threshold for r in urls.with_scores(new, models.counts).collect()]
    assert first and not second


def test_scores_equal_brute_force(spark):
    rng = random.Random(9)
    # Made-up hosts with so many different sequences that any shared count would show.
    rows = [("http://" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)), i % 2 == 0) for i in range(3000)]
    table = spark.createDataFrame(rows, "url string, accepted boolean")
    learned = {r.url for r in table.where(F.pmod(F.xxhash64("url"), F.lit(5)) != 0).collect()}
    counts = {True: collections.Counter(), False: collections.Counter()}
    for url, accepted in rows:
        framed = f"\x02{url}\x03"
        if url in learned:
            counts[accepted].update(framed[max(end - n, 0) : end] for end in range(1, len(framed) + 1) for n in range(min(end, 6) + 1))

    def log_likelihood(text, seen):
        total = 0.0
        for end in range(1, len(text) + 1):
            chance = 1 / 256
            for n in range(1, min(end, 6) + 1):
                chance = (seen[text[end - n : end]] + 2 * chance) / (max(seen[text[end - n : end - 1]], seen[text[end - n : end]]) + 2)
            total += math.log(chance)
        return total

    for r in urls.with_scores(table.limit(50), urls.fit(table).counts).collect():
        framed = f"\x02{r.url}\x03"
        expected = (log_likelihood(framed, counts[True]) - log_likelihood(framed, counts[False])) / len(framed)
        assert math.isclose(r.score, expected, abs_tol=1e-5)


def placed_records(pages):
    """The WARC records of ``pages``, whose ids are all different, with their offsets."""
    records = fixity.warc_records(pages)
    return records.join(fixity.catalog(records).select("page_id", "offset"), "page_id")


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "x" * (i * 37 % 900)) for i in range(600)] + [(600, None, None)], "page_id long, url string, html string")
    records = placed_records(pages)

    def audit(original, replica):
        return fixity.audit(fixity.catalog(original), fixity.catalog(replica))

    assert audit(records, records).count() == 0
    # Damage made up for the test.
    replica = records.where("page_id != 300").withColumn("record", F.when(F.col("page_id") == 7, F.lit("?").cast("binary")).otherwise(F.col("record")))
    found = {(r.page_id, r.state) for r in audit(records, replica).collect()}
    assert found == {(7, "changed"), (300, "missing")}
    assert {r.state for r in audit(replica.limit(0), records.limit(3)).collect()} == {"extra"}
    # A record that stands twice at its offset.
    twice = records.unionByName(records.where("page_id = 9"))
    assert [(r.page_id, r.state) for r in audit(records, twice).collect()] == [(9, "changed")]
    assert audit(twice, twice).count() == 0


def test_audit_equals_comparison_of_all_records(spark):
    # Random damage made up for the test, over several archives and tree ranges.
    rng = random.Random(8)
    ours = {(f"a{i % 3}", rng.randrange(1 << 30)): bytes(rng.choices(b"xyz", k=5)) for i in range(500)}
    theirs = {k: (b"#" if rng.random() < 0.05 else v) for k, v in ours.items() if rng.random() > 0.05}
    theirs |= {("a3" if i % 2 else "a0", i): b"new" for i in range(7)}

    def table(records):
        return fixity.catalog(spark.createDataFrame([(a, o, o, r) for (a, o), r in records.items()], "archive string, offset long, page_id long, record binary"))

    found = {(r.archive, r.offset): (r.original_bytes, r.replica_bytes) for r in fixity.audit(table(ours), table(theirs)).collect()}
    differing = {k for k in ours.keys() | theirs.keys() if ours.get(k) != theirs.get(k)}
    assert found == {k: tuple(None if k not in side else len(side[k]) for side in (ours, theirs)) for k in differing}


def test_records_follow_each_other(spark):
    pages = spark.createDataFrame([(i, "http://h", "é" * i) for i in range(20)], "page_id long, url string, html string")
    rows, at = sorted(placed_records(pages).collect(), key=lambda r: r.offset), 0
    for r in rows:
        assert r.offset == at
        at += len(r.record)
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert int(head.rsplit(b" ", 1)[1]) == len(body) - 4
