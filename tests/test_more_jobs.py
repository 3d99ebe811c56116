"""Category audiences, the dense core, similarity by rating, blend weight and hit rates,
against direct computation."""

import collections
import itertools
import math
import random

import pytest

from sparkrec.operators import categories
from sparkrec.operators.dense_core import dense_core_ratings
from sparkrec.operators.rated_alike import SIMILAR_BUSINESSES_BY_RATING_SQL, similar_businesses_by_rating
from sparkrec.plans import similarity
from tests import helpers
from tests.oracle import duckdb_result

R = "user_id string, business_id string, stars double"


def test_dense_core_equals_repeated_filtering(spark):
    rng = random.Random(1)
    rows = {(f"u{min(int(rng.expovariate(0.1)), 80)}", f"b{min(int(rng.expovariate(0.1)), 60)}") for _ in range(1200)}
    # A chain that falls apart one by one.
    rows |= {(f"c{i}", f"d{i + k}") for i in range(12) for k in range(4)}
    core = rows
    while True:
        users, businesses = (collections.Counter(r[i] for r in core) for i in (0, 1))
        kept = {r for r in core if users[r[0]] >= 4 and businesses[r[1]] >= 4}
        if kept == core:
            break
        core = kept
    r = spark.createDataFrame([(*x, 3.0) for x in rows], R)
    got = {(x.user_id, x.business_id, x.user_ratings, x.business_ratings) for x in dense_core_ratings(r, 4).collect()}
    assert got == {(u, b, users[u], businesses[b]) for u, b in core} and 0 < len(got) < len(rows)
    assert dense_core_ratings(r, 1000).count() == 0


def test_audiences_lie_within_five_percent(spark):
    rng = random.Random(2)
    names = ["A", "b c", "C", "rare"]
    businesses = [{"business_id": f"b{i}", "categories": " , ".join(rng.sample(names[:3], 2)) + ",, C"} for i in range(40)]
    businesses += [{"business_id": "x", "categories": "rare"}, {"business_id": "x", "categories": "rare"}, {"business_id": "y", "categories": None}]
    rows = [(f"u{rng.randint(0, 60000)}", f"b{min(int(rng.expovariate(0.2)), 39)}", 3.0) for _ in range(90000)] + [("u1", "x", 1.0), ("u2", "y", 1.0)]
    audience = collections.defaultdict(set)
    for user, business, _ in rows:
        for b in businesses:
            if b["business_id"] == business:
                for c in filter(None, map(str.strip, (b["categories"] or "").split(","))):
                    audience[c].add(user)
    got = categories.category_audience_overlap(helpers.businesses(spark, businesses), spark.createDataFrame(rows, R)).collect()
    assert {(r.category_1, r.category_2) for r in got} == set(itertools.combinations(sorted(names), 2)) and len(got) == 6
    for r in got:
        a, b = audience[r.category_1], audience[r.category_2]
        assert math.isclose(r.n_users_1, len(a), rel_tol=0.05) and math.isclose(r.n_users_2, len(b), rel_tol=0.05)
        assert abs(r.n_common - len(a & b)) <= 0.05 * len(a | b)


def test_similarity_by_rating_equals_reference(spark, sf001):
    got = {(r.business_id_1, r.business_id_2): r.similarity for r in similarity.similar_businesses_by_rating(spark, sf001).collect()}
    want = {(r.business_id_1, r.business_id_2): r.similarity for r in duckdb_result(SIMILAR_BUSINESSES_BY_RATING_SQL, sf001).itertuples()}
    assert got == pytest.approx(want, abs=1e-9)


def test_similarity_by_rating_finds_nearly_all_pairs(spark):
    rng = random.Random(3)
    stars = {}
    for pair in range(120):
        raters = {f"u{u}": rng.randint(1, 5) for u in rng.sample(range(900), rng.randint(5, 40))}
        stars[f"a{pair}"] = raters
        # The same listing once more, with some other raters and stars.
        stars[f"b{pair}"] = {u: s if rng.random() < 0.6 else rng.randint(1, 5) for u, s in raters.items() if rng.random() < 0.8}
    want = {}
    for a, b in itertools.combinations(sorted(stars), 2):
        users = stars[a].keys() | stars[b].keys()
        pairs = [(stars[a].get(u, 0), stars[b].get(u, 0)) for u in users]
        if 2 * sum(map(min, pairs)) >= sum(map(max, pairs)):
            want[a, b] = sum(map(min, pairs)) / sum(map(max, pairs))
    r = spark.createDataFrame([(u, b, float(s)) for b, own in stars.items() for u, s in own.items()], R)
    got = {(x.business_id_1, x.business_id_2): x.similarity for x in similar_businesses_by_rating(r).collect()}
    assert len(want) > 80 and len(got) >= 0.95 * len(want)
    assert all(want[pair] == pytest.approx(value) for pair, value in got.items())
