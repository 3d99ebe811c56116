"""Point-in-time features against a direct count, with equal and missing times."""

import random

from sparkrec.operators.history import rating_history_features
from tests import helpers

SCHEMA = "review_id string, user_id string, business_id string, stars double, review_ts timestamp, loaded_at timestamp"


def test_history_equals_direct_count(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        written = helpers.ts(rng.randint(0, 40)) if rng.random() > 0.05 else None
        # Some reviews are loaded before their own date; many share a time.
        loaded = helpers.ts(rng.randint(0, 45))
        business = "hot" if i % 3 == 0 else f"b{rng.randint(0, 9)}"
        rows.append((f"r{i}", f"u{rng.randint(0, 20)}", business, float(rng.randint(1, 5)), written, loaded))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.review_id: r for r in rating_history_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == sum(r[4] is not None for r in rows)
    for rid, user, business, stars, written, _ in rows:
        if written is None:
            continue
        r = got[rid]
        assert (r.user_id, r.business_id, r.label, r.review_ts) == (user, business, stars, written)
        for column, value, count, mean in ((1, user, r.user_prior_count, r.user_prior_mean), (2, business, r.business_prior_count, r.business_prior_mean)):
            known = [x[3] for x in rows if x[column] == value and x[5] < written and x[0] != rid]
            assert count == len(known)
            assert mean is None if not known else abs(mean - sum(known) / len(known)) < 1e-9
