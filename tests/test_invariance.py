"""Results do not depend on input row order or partitioning."""

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import neighborhood, profiles, similarity
from sparkrec.operators.ratings import effective_ratings
from sparkrec.sources import feed
from sparkrec.sources.ratings_ingest import valid_rating_rows
from sparkrec.sources.tables import read_business_feed, read_businesses, read_ratings, read_requests


def _scrambled(df, seed, parts):
    return df.withColumn("_k", F.rand(seed)).repartition(parts).sortWithinPartitions("_k").drop("_k")


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("seed,parts", [(1, 3), (2, 11)])
def test_order_and_partitioning_do_not_matter(spark, sf0001, seed, parts):
    raw, req = read_ratings(spark, sf0001), read_requests(spark, sf0001)
    raw2, req2 = _scrambled(raw, seed, parts), _scrambled(req, seed + 1, parts)
    r, r2 = effective_ratings(valid_rating_rows(raw)), effective_ratings(valid_rating_rows(raw2))
    assert _rows(r) == _rows(r2)
    assert _rows(neighborhood.weighted_average_cf(req, r)) == _rows(neighborhood.weighted_average_cf(req2, r2))
    assert _rows(neighborhood.residual_cf(req, r)) == _rows(neighborhood.residual_cf(req2, r2))
    p, p2 = similarity.interactions(raw), similarity.interactions(raw2)
    assert _rows(similarity.exact_similar_pairs(p)) == _rows(similarity.exact_similar_pairs(p2))
    sig = similarity.minhash_signatures(p, similarity.user_index(p))
    sig2 = similarity.minhash_signatures(p2, similarity.user_index(p2))
    assert _rows(sig) == _rows(sig2)
    b, f = read_businesses(spark, sf0001), read_business_feed(spark, sf0001)
    up = profiles.upsert_business_profiles(b, feed.parse_business_feed(f))
    up2 = profiles.upsert_business_profiles(_scrambled(b, seed, parts), feed.parse_business_feed(_scrambled(f, seed, parts)))
    assert _rows(up) == _rows(up2)


def test_one_prediction_per_scorable_request(spark, sf0001):
    req = read_requests(spark, sf0001)
    r = effective_ratings(valid_rating_rows(read_ratings(spark, sf0001)))
    out = neighborhood.weighted_average_cf(req, r)
    scorable = req.where((F.length("user_id") > 0) & (F.length("business_id") > 0)).count()
    assert out.count() == out.select("request_seq").distinct().count() == scorable
