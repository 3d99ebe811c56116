import itertools
import random

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import similarity as sim
from sparkrec.sources.tables import read_ratings
from tests import helpers


def _pairs(spark, sets: dict[str, set[str]]):
    rows = [(u, b) for b, users in sets.items() for u in sorted(users)]
    return spark.createDataFrame(rows, "user_id string, business_id string")


def _brute_force(sets, threshold=0.5):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        k = len(sets[a] & sets[b])
        j = k / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_worked_signature_example(spark):
    pairs = sim.interactions(helpers.ratings(spark, helpers.SMALL_MATRIX))
    index = sim.user_index(pairs)
    assert [r.idx for r in index.orderBy("user_id").collect()] == list(range(6))
    coeffs = [(1, 1), (5, 2), (1, 3), (5, 4)]
    sig = {r.business_id: r.signature for r in sim.minhash_signatures(pairs, index, coeffs).collect()}
    assert sig == {"A": [1, 0, 3, 2], "B": [1, 1, 0, 1], "C": [1, 1, 0, 0], "D": [3, 0, 0, 1], "E": [0, 3, 0, 1]}
    sig_df = sim.minhash_signatures(pairs, index, coeffs)
    cands = sim.lsh_candidate_pairs(sim.lsh_band_buckets(sig_df, rows=2))
    assert {(r.business_id_1, r.business_id_2) for r in cands.collect()} == {("B", "C"), ("B", "D"), ("B", "E"), ("D", "E")}
    found = {(r.business_id_1, r.business_id_2): r.similarity for r in sim.verified_similar_pairs(cands, pairs).collect()}
    assert found == {("B", "C"): 0.75}
    exact = {(r.business_id_1, r.business_id_2): r.similarity for r in sim.exact_similar_pairs(pairs).collect()}
    assert exact == {("A", "B"): 0.5, ("B", "C"): 0.75}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prefix_filter_join_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    users = [f"u{k:03d}" for k in range(40)]
    heavy = users[:3]  # a few users rate almost everything
    sets = {}
    for b in range(30):
        base = set(rng.sample(users, rng.randint(1, 8))) | set(rng.sample(heavy, rng.randint(0, 3)))
        sets[f"b{b:02d}"] = base
    for b in range(5):  # near-copies, some at exactly one half
        src = sets[f"b{b:02d}"]
        sets[f"d{b:02d}"] = set(list(src)[: max(1, len(src) // 2)]) | {"z"}
    got = {(r.business_id_1, r.business_id_2): r.similarity for r in sim.exact_similar_pairs(_pairs(spark, sets)).collect()}
    want = _brute_force(sets)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_lsh_is_a_subset_of_exact_and_symmetric(spark, sf001):
    from sparkrec.sources.tables import read_ratings

    pairs = sim.interactions(read_ratings(spark, sf001))
    exact = {(r.business_id_1, r.business_id_2): r.similarity for r in sim.exact_similar_pairs(pairs).collect()}
    lsh = {(r.business_id_1, r.business_id_2): r.similarity for r in sim.minhash_similar_pairs(pairs, sim.minhash_signatures(pairs, sim.user_index(pairs))).collect()}
    assert set(lsh) <= set(exact)
    assert all(lsh[k] == pytest.approx(exact[k]) for k in lsh)
    assert all(a < b for a, b in exact)
    seeded = {(r.business_id_1, r.business_id_2) for r in sim.minhash_similar_pairs(pairs, sim.seeded_minhash_signatures(pairs, 7)).collect()}
    assert seeded <= set(exact)
    assert len(seeded) >= 0.95 * len(exact)


def test_unscoped_candidates_contain_scoped(spark, sf0001):
    from sparkrec.sources.tables import read_ratings

    pairs = sim.interactions(read_ratings(spark, sf0001))
    bands = sim.lsh_band_buckets(sim.minhash_signatures(pairs, sim.user_index(pairs)))
    scoped = {(r.business_id_1, r.business_id_2) for r in sim.lsh_candidate_pairs(bands).collect()}
    unscoped = {(r.business_id_1, r.business_id_2) for r in sim.lsh_candidate_pairs_unscoped(bands).collect()}
    assert scoped <= unscoped
    assert all(a < b for a, b in unscoped)


def test_dense_rank_is_gapless_across_ranges(spark):
    ids = spark.createDataFrame([(f"id{k:05d}", k % 3) for k in range(2000)], "key string, g int")
    ranked = sim.dense_rank_within(ids, ["g"], "key", n_ranges=7)
    for g in range(3):
        rows = ranked.where(F.col("g") == g).orderBy("key").collect()
        assert [r.pos for r in rows] == list(range(len(rows)))


def test_connected_components(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("c", "d")], "business_id_1 string, business_id_2 string")
    got = {r.business_id: (r.cluster_id, r.cluster_size) for r in sim.business_clusters(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2)}


def test_long_chain_is_one_cluster(spark):
    order = [f"n{k * 67 % 150:03d}" for k in range(150)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "business_id_1 string, business_id_2 string")
    rows = sim.business_clusters(edges).collect()
    assert len(rows) == 150 and {(r.cluster_id, r.cluster_size) for r in rows} == {("n000", 150)}


def test_similar_business_report(spark):
    sets = {"A": {"u1", "u2"}, "B": {"u1", "u2", "u3"}, "C": {"u1", "u2", "u3", "u4"}, "D": {"u9"}}
    rows = {r.business_id: r for r in sim.similar_business_report(_pairs(spark, sets)).collect()}
    assert set(rows) == {"A", "B", "C"}
    assert [m.business_id for m in rows["B"].matches] == ["C", "A"]
    assert rows["B"].best_match == "C" and rows["B"].best_similarity == pytest.approx(0.75)
    assert rows["A"].best_match == "B" and [m.business_id for m in rows["A"].matches] == ["B", "C"]
    assert {r.cluster_id for r in rows.values()} == {"A"} and rows["C"].cluster_size == 3


@pytest.mark.parametrize("num_hashes", [20, 30, 60])
def test_bands_follow_the_signature(spark, num_hashes):
    # Disjoint rater sets, and two businesses with the same raters.
    rows = [(f"u{b}_{i}", f"b{b:02d}") for b in range(20) for i in range(8)] + [(f"u0_{i}", "twin") for i in range(8)]
    pairs = spark.createDataFrame(rows, "user_id string, business_id string")
    signatures = sim.seeded_minhash_signatures(pairs, 5, num_hashes)
    bands = sim.lsh_band_buckets(signatures, rows=5)
    assert {r.n for r in bands.groupBy("business_id").agg(F.count("*").alias("n")).collect()} == {num_hashes // 5}
    assert bands.where("size(band_key) != 5").count() == 0
    assert [tuple(r) for r in sim.minhash_similar_pairs(pairs, signatures, rows=5).collect()] == [("b00", "twin", 1.0)]


def test_setting_recall_counts_each_setting(spark, odd):
    from sparkrec.plans import similarity as plans

    found = {(r.n_hashes, r.band_rows): r for r in plans.lsh_setting_recall(spark, odd).collect()}
    pairs = sim.interactions(read_ratings(spark, odd))
    similar = sim.exact_similar_pairs(pairs).count()
    coefficients = sim.linear_coefficients(60)
    for n in (30, 60):
        signatures = sim.minhash_signatures(pairs, sim.user_index(pairs), coefficients[:n]).cache()
        for rows in (2, 3, 5):
            candidates = sim.lsh_candidate_pairs(sim.lsh_band_buckets(signatures, rows))
            hits = sim.verified_similar_pairs(candidates, pairs).count()
            got = found.pop((n, rows))
            assert (got.n_bands, got.n_candidates, got.n_found, got.n_similar) == (n // rows, candidates.count(), hits, similar)
            assert got.recall == (hits / similar if similar else None)
        signatures.unpersist()
    assert not found
