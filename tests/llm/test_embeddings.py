"""Clustering and hard-negative mining on invented vectors, against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sparkrec.llm import clusters, negatives


def _clusters(rows: list[tuple[int, list[int]]], k: int, rounds: int, seed: int) -> dict[int, tuple]:
    start = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in start]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in rows}
    total = {c: sum(d for d, own in found.values() if own == c) for _, c in found.values()}
    return {i: (c, d, total[c], sum(total.values()), centroids[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize("rounds", [1, 10])
def test_clusters_equal_brute_force(spark, rounds):
    rng = random.Random(5)
    centres = [[rng.randint(-300, 300) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.randint(-90, 90) for x in rng.choice(centres)]) for i in range(700)]
    # Copies, ties between centroids, and one vector far from the rest.
    rows += [(1000 + i, [7] * 6) for i in range(50)] + [(2000, [1 << 25] * 6)]
    odd = [(3000, None), (3001, []), (3002, [1 << 40] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, vector array<long>, cluster int").repartition(5)
    found = {r.vec_id: tuple(r)[1:] for r in clusters.cluster_vectors(table, rounds=rounds).collect()}
    assert found == _clusters(rows, 8, rounds, 3)


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [3, 4]), (None, [0, 0]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert {(r.vec_id, r.distance, r.inertia) for r in clusters.cluster_vectors(table).collect()} == {(1, 0, 0), (None, 0, 0)}
    assert clusters.cluster_vectors(table.limit(0)).count() == 0


def _negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    out = set()
    for a, label, v in rows:
        if a in anchors:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, own) for i, own, w in rows if i != a)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fit = [(i, -s) for s, i, own in scored if own != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
                out |= {(a, positive, rank + 1, i, -p, s) for rank, (i, s) in enumerate(fit)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 7]), [rng.randint(-9, 12) for _ in range(4)]) for i in range(900)]
    # Copies of one vector, a label of its own, and scores below zero.
    rows += [(1000 + i, i % 2, [5, 5, 5, 5]) for i in range(40)] + [(1100, 50, [1, 1, 1, 1]), (1120, 60, [-9, 0, 0, 0]), (1121, 60, [9, 0, 0, 0])]
    odd = [(1200, None, [1, 1, 1, 1]), (1220, 0, None), (None, 0, [9, 9, 9, 9]), (1240, 0, [1 << 40] * 4), (1260, 0, [None, 1, 1, 1])]
    table = spark.createDataFrame([(*r, 9) for r in rows + odd], "vec_id long, label int, vector array<long>, score int").repartition(7)
    found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert len(found) > 500
    assert {tuple(r) for r in found} == _negatives(rows, {r[0] for r in rows if r[0] % 20 == 0})


def test_hard_negatives_of_few_rows(spark):
    rows = [(0, 1, [10]), (0, 1, [10]), (1, 1, [10]), (2, 2, [5]), (2, 2, [5])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = negatives.hard_negatives(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 100, 50), (0, 1, 2, 2, 100, 50)]
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
