"""Line order of text files, and predictions from exported files."""

import random

import pytest
from pyspark.sql import functions as F

from sparkrec.operators.neighborhood import weighted_average_cf
from sparkrec.operators.ratings import effective_ratings, rating_tables
from sparkrec.plans import requests
from sparkrec.sources.ratings_ingest import valid_rating_rows
from tests import helpers


@pytest.fixture
def folder(tmp_path):
    # Made-up ratings in files of very different sizes; Spark reads the largest first.
    lines, n = [], 0
    for i, size in enumerate([3, 4000, 1, 900]):
        part = [f"u{n + k},b{(n + k) % 7},{(n + k) % 5 + 1}" for k in range(size)]
        n += size
        (tmp_path / f"part-{i}.csv").write_text("\n".join(["user_id,business_id,stars", *part]) + "\n")
        lines += part
    return str(tmp_path), lines


def test_first_neighbours_in_order(spark):
    rng = random.Random(1)
    rows = [(f"u{u}", f"b{b}", rng.randint(1, 5), helpers.ts(rng.randint(0, 99))) for u in range(12) for b in rng.sample(range(15), 10)]
    t = rating_tables(effective_ratings(valid_rating_rows(helpers.ratings(spark, rows))), ordered=True)
    q = helpers.requests(spark, [("u1", "b3"), ("u5", "b9")])
    for k in (1, 3, 60):
        got = {r.request_seq: r.prediction for r in weighted_average_cf(q, t, k=k, by="order").collect()}
        for seq, user in ((0, "u1"), (1, "u5")):
            from sparkrec.operators.neighborhood import neighbor_candidates, positive_weights
            from sparkrec.operators.requests import requests_with_means

            weights = positive_weights(neighbor_candidates(requests_with_means(q, t), t), t).where(F.col("request_seq") == seq).collect()
            first = sorted(weights, key=lambda r: r.neighbor_written)[:k]
            assert {r.user_id for r in first} == {user}
            assert got[seq] == pytest.approx(sum(r.neighbor_rating * r.weight for r in first) / sum(r.weight for r in first))
