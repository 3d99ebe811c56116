"""Set similarity of businesses by their rater sets: MinHash, LSH and exact Jaccard.

Scale notes.

* ``dense_rank_within`` numbers rows by a key inside groups without sorting a whole
  group in one task: Spark's range partitioning cuts the rows into key ranges, rows are
  numbered inside each (group, range), and per-range counts give each range's offset.
  The plan has the same size for any number of ranges.  The global user index is the
  case of a single group.
* Signatures are one hash aggregate per business with 30 ``min`` aggregates, partially
  aggregated on the map side, so the hottest business costs no more than a scan.
* Candidate pairs are verified with ``pair_overlap``, which expands each pair by the
  raters of its smaller business and probes the larger one by an equi-join on
  (business, user); rater arrays are never shipped per pair.
* ``exact_similar_pairs`` is a prefix-filtered set-similarity join: with raters
  ordered from rarest to most frequent, two sets with Jaccard >= t must share a rater
  among the first ``n - ceil(t*n) + 1`` of each, their sizes must be within a factor
  t, and the overlap still reachable from the shared rater's positions must suffice
  (the positional filter).  Frequent raters fall at the end of every set, so the pairs that a heavy
  user would generate by a plain self-join are never formed.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.expressions import is_present_id
from sparkrec.operators.components import connected_components
from sparkrec.session import materialize

NUM_HASHES = 30
ROWS_PER_BAND = 2
THRESHOLD = 0.5


def linear_coefficients(num_hashes: int = NUM_HASHES) -> list[tuple[int, int]]:
    """The fixed hash family: a_k = 1 + (389k + 211) mod 1023, b_k = 1 + (617k + 97) mod 1023."""
    return [(1 + (389 * k + 211) % 1023, 1 + (617 * k + 97) % 1023) for k in range(num_hashes)]


# A Mersenne prime, the modulus of the seeded hash family.
PRIME_MODULUS = 2**31 - 1


def seeded_coefficients(seed: int, num_hashes: int = NUM_HASHES) -> list[tuple[int, int]]:
    """Distinct (a, b) pairs drawn over the whole range [1, p - 1] of the prime modulus."""
    rng = random.Random(seed)
    out: list[tuple[int, int]] = []
    while len(out) < num_hashes:
        pair = (rng.randrange(1, PRIME_MODULUS), rng.randrange(1, PRIME_MODULUS))
        if pair not in out:
            out.append(pair)
    return out


def interactions(raw: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) over rows with both ids present; stars ignored."""
    return raw.where(is_present_id("user_id") & is_present_id("business_id")).select("user_id", "business_id").distinct()


def dense_rank_within(df: DataFrame, group_cols: list[str], key: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``pos``: the 0-based position of each row by ``key`` within its group.

    ``key`` must be unique within a group.  No task sorts more than one key range of
    one group.
    """
    by = [*group_cols, key]
    ranged = df.repartitionByRange(n_ranges, *by) if n_ranges else df.repartitionByRange(*by)
    # Written once, so that numbering and counting see the same ranges.
    b = materialize(ranged.withColumn("_range", F.spark_partition_id()), "ranked")
    rn = F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(key)) - 1
    counts = b.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    return b.withColumn("_rn", rn).join(offsets, [*group_cols, "_range"]).withColumn("pos", F.col("_off") + F.col("_rn")).drop(
        "_range", "_rn", "_off"
    )


def user_index(pairs: DataFrame) -> DataFrame:
    """Dense 0-based position of every interacting user in byte order, and the count."""
    users = pairs.select("user_id").distinct().withColumn("_g", F.lit(0))
    ranked = dense_rank_within(users, ["_g"], "user_id")
    n_users = users.select(F.count(F.lit(1))).scalar()
    return ranked.select("user_id", F.col("pos").cast("bigint").alias("idx"), n_users.alias("n_users"))


def business_rater_sets(pairs: DataFrame) -> DataFrame:
    """Distinct raters of each business, ascending, with their count."""
    return pairs.groupBy("business_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("raters"), F.count(F.lit(1)).alias("n_raters")
    )


def business_sizes(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_raters"))


def minhash_signatures(pairs: DataFrame, index: DataFrame, coefficients: list[tuple[int, int]] | None = None) -> DataFrame:
    """Signature[k] = min over the business's raters of (a_k*idx + b_k) mod N (64-bit)."""
    coefficients = coefficients or linear_coefficients()
    joined = pairs.join(index, "user_id")
    idx, n = F.col("idx"), F.col("n_users")
    mins = [F.min(F.pmod(F.lit(a) * idx + F.lit(b), n)).alias(f"h{k}") for k, (a, b) in enumerate(coefficients)]
    return joined.groupBy("business_id").agg(*mins).select(
        "business_id", F.array(*[F.col(f"h{k}") for k in range(len(coefficients))]).alias("signature")
    )


def seeded_minhash_signatures(pairs: DataFrame, seed: int, num_hashes: int = NUM_HASHES) -> DataFrame:
    """Signatures under a seeded family over hashed user ids modulo a prime.

    Needs no global user index: each user id is hashed to [0, p) and mapped by
    (a*x + b) mod p with a, b drawn from the whole range, so every hash is a
    near-uniform permutation of the users.
    """
    x = F.pmod(F.xxhash64("user_id"), F.lit(PRIME_MODULUS))
    mins = [
        F.min(F.pmod(F.lit(a) * x + F.lit(b), F.lit(PRIME_MODULUS))).alias(f"h{k}")
        for k, (a, b) in enumerate(seeded_coefficients(seed, num_hashes))
    ]
    return pairs.groupBy("business_id").agg(*mins).select(
        "business_id", F.array(*[F.col(f"h{k}") for k in range(num_hashes)]).alias("signature")
    )


def lsh_band_buckets(signatures: DataFrame, rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per (business, band): the band's ``rows`` signature values as the key.

    There are as many bands as the signature fills; left-over values are not used.
    """
    n_bands = F.floor(F.size("signature") / rows).cast("int")
    bands = F.transform(F.sequence(F.lit(0), n_bands - 1), lambda band: F.slice("signature", band * rows + 1, rows))
    return signatures.where(n_bands > 0).select("business_id", F.posexplode(bands).alias("band", "band_key")).select(
        "business_id", F.col("band").cast("int"), "band_key"
    )


def lsh_candidate_pairs(bands: DataFrame) -> DataFrame:
    """Pairs sharing a bucket in the same band, with the number of agreeing bands."""
    a = bands.select(F.col("business_id").alias("business_id_1"), "band", "band_key")
    b = bands.select(F.col("business_id").alias("business_id_2"), "band", "band_key")
    return (
        a.join(b, ["band", "band_key"])
        .where(F.col("business_id_1") < F.col("business_id_2"))
        .groupBy("business_id_1", "business_id_2")
        .agg(F.count(F.lit(1)).cast("int").alias("n_bands"))
    )


def lsh_candidate_pairs_unscoped(bands: DataFrame) -> DataFrame:
    """Pairs sharing a band key in any bands (keys of different bands collide)."""
    keys = bands.select("business_id", "band_key").distinct()
    a = keys.select(F.col("business_id").alias("business_id_1"), "band_key")
    b = keys.select(F.col("business_id").alias("business_id_2"), "band_key")
    return (
        a.join(b, "band_key")
        .where(F.col("business_id_1") < F.col("business_id_2"))
        .select("business_id_1", "business_id_2")
        .distinct()
    )


def pair_overlap(pair_df: DataFrame, pairs: DataFrame, left: str = "business_id_1", right: str = "business_id_2") -> DataFrame:
    """Rater-set sizes and overlap of each (left, right) business pair.

    Adds ``n_1``, ``n_2``, ``n_common`` and ``similarity`` (Jaccard).  Each pair is
    expanded by the raters of its smaller business only.
    """
    sizes = business_sizes(pairs)
    p = (
        pair_df.select(left, right)
        .join(sizes.select(F.col("business_id").alias(left), F.col("n_raters").alias("n_1")), left)
        .join(sizes.select(F.col("business_id").alias(right), F.col("n_raters").alias("n_2")), right)
    )
    left_pivot = (F.col("n_1") < F.col("n_2")) | ((F.col("n_1") == F.col("n_2")) & (F.col(left) <= F.col(right)))
    p = p.withColumn("_pivot", F.when(left_pivot, F.col(left)).otherwise(F.col(right))).withColumn(
        "_other", F.when(left_pivot, F.col(right)).otherwise(F.col(left))
    )
    expanded = p.select(left, right, "_pivot", "_other").join(
        pairs.select(F.col("business_id").alias("_pivot"), "user_id"), "_pivot"
    )
    common = (
        expanded.join(pairs.select(F.col("business_id").alias("_other"), "user_id"), ["_other", "user_id"], "left_semi")
        .groupBy(left, right)
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    k = F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint")
    return p.join(common, [left, right], "left").select(
        left,
        right,
        F.col("n_1").cast("bigint").alias("n_1"),
        F.col("n_2").cast("bigint").alias("n_2"),
        k.alias("n_common"),
        (k / (F.col("n_1") + F.col("n_2") - k)).alias("similarity"),
    )


def verified_similar_pairs(candidates: DataFrame, pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Candidates whose exact Jaccard is at least ``threshold``."""
    return pair_overlap(candidates, pairs).where(F.col("similarity") >= F.lit(threshold))


def prefix_filter_candidates(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Candidate pairs of the exact similarity join (a superset of the true pairs).

    Raters are ordered globally by (number of businesses rated, user_id); each business
    keeps the first ``n - ceil(t*n) + 1`` raters of its set as its prefix.  Pairs are
    formed only between businesses sharing a prefix rater and with sizes within a
    factor ``t``.
    """
    freq = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_f"))
    order_key = F.concat(F.lpad(F.col("_f").cast("string"), 12, "0"), F.lit("|"), F.col("user_id"))
    keyed = pairs.join(freq, "user_id").withColumn("_key", order_key)
    sizes = business_sizes(pairs)
    ranked = dense_rank_within(keyed.select("business_id", "user_id", "_key"), ["business_id"], "_key")
    prefix_len = F.col("n_raters") - F.ceil(F.lit(threshold) * F.col("n_raters") - F.lit(1e-9)) + 1
    prefix = ranked.join(sizes, "business_id").where(F.col("pos") < prefix_len).select("business_id", "user_id", "n_raters", "pos")
    a = prefix.select(F.col("business_id").alias("business_id_1"), "user_id", F.col("n_raters").alias("n_1"), F.col("pos").alias("p_1"))
    b = prefix.select(F.col("business_id").alias("business_id_2"), "user_id", F.col("n_raters").alias("n_2"), F.col("pos").alias("p_2"))
    t = F.lit(threshold)
    # Positional filter: counting from this shared rater, the overlap is at most 1 plus
    # the shorter remaining suffix, and Jaccard >= t needs an overlap of at least
    # t / (1 + t) * (n_1 + n_2).  The first rater a true pair shares always passes.
    needed = F.ceil(t / (F.lit(1.0) + t) * (F.col("n_1") + F.col("n_2")) - F.lit(1e-9))
    reachable = F.lit(1) + F.least(F.col("n_1") - F.col("p_1") - 1, F.col("n_2") - F.col("p_2") - 1)
    return (
        a.join(b, "user_id")
        .where(
            (F.col("business_id_1") < F.col("business_id_2"))
            & (F.col("n_2") >= t * F.col("n_1") - F.lit(1e-9))
            & (F.col("n_1") >= t * F.col("n_2") - F.lit(1e-9))
            & (reachable >= needed)
        )
        .select("business_id_1", "business_id_2")
        .distinct()
    )


def exact_similar_pairs(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every business pair with Jaccard >= ``threshold``, found without hashing."""
    return verified_similar_pairs(prefix_filter_candidates(pairs, threshold), pairs, threshold).select(
        "business_id_1", "business_id_2", "n_common", "similarity"
    )


def minhash_similar_pairs(pairs: DataFrame, signatures: DataFrame, threshold: float = THRESHOLD, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Banded-LSH search: candidates sharing a band, verified by exact Jaccard, sorted.

    The bands hold ``rows`` hashes each and cover the whole signature, whatever its length.
    """
    cands = lsh_candidate_pairs(lsh_band_buckets(signatures, rows))
    return (
        verified_similar_pairs(cands, pairs, threshold)
        .select("business_id_1", "business_id_2", "similarity")
        .orderBy("business_id_1", "business_id_2")
    )


def lsh_setting_recall(pairs: DataFrame, num_hashes: tuple[int, ...] = (30, 60), band_rows: tuple[int, ...] = (2, 3, 5), threshold: float = THRESHOLD) -> DataFrame:
    """Candidates to verify and similar pairs found for every setting of the banded search.

    One signature, as long as the longest setting needs, serves all: a shorter one is its
    beginning, so a pair is a candidate of every setting that has its first common band.
    Pairs are verified once, whichever settings propose them.
    """
    spark = pairs.sparkSession
    signatures = materialize(minhash_signatures(pairs, user_index(pairs), linear_coefficients(max(num_hashes))), "signatures")
    bands = [lsh_band_buckets(signatures, rows).withColumn("rows", F.lit(rows)) for rows in band_rows]
    keyed = reduce(DataFrame.unionByName, bands)
    a, b = (keyed.select(F.col("business_id").alias(f"business_id_{i}"), "rows", "band", "band_key") for i in (1, 2))
    first = [F.min(F.when(F.col("rows") == rows, F.col("band"))).alias(f"first_{rows}") for rows in band_rows]
    met = a.join(b, ["rows", "band", "band_key"]).where("business_id_1 < business_id_2").groupBy("business_id_1", "business_id_2").agg(*first)
    met = materialize(met, "candidates")
    similar = verified_similar_pairs(met, pairs, threshold).select("business_id_1", "business_id_2", F.lit(True).alias("similar"))
    checked = met.join(similar, ["business_id_1", "business_id_2"], "left")

    def counts(n: int, rows: int) -> Column:
        proposed = F.col(f"first_{rows}") < n // rows
        return F.struct(
            F.lit(n).alias("n_hashes"), F.lit(rows).alias("band_rows"), F.lit(n // rows).alias("n_bands"),
            F.count_if(proposed).alias("n_candidates"), F.count_if(proposed & F.col("similar")).alias("n_found"),
        )

    settings = checked.agg(F.array(*[counts(n, rows) for n in num_hashes for rows in band_rows]).alias("settings"))
    all_similar = exact_similar_pairs(pairs, threshold).agg(F.count(F.lit(1)).alias("n_similar"))
    return settings.select(F.inline("settings")).withColumn("n_similar", all_similar.scalar()).withColumn(
        "recall", F.try_divide("n_found", "n_similar")
    )


def business_clusters(pairs: DataFrame) -> DataFrame:
    """Cluster of every business that occurs in the pairs: the smallest business id it is
    linked to, directly or through others, and the cluster's size."""
    labels = connected_components(pairs, "business_id_1", "business_id_2")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("business_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

INTERACTIONS_SQL = """
SELECT DISTINCT user_id, business_id FROM ratings
WHERE user_id IS NOT NULL AND length(user_id) > 0 AND business_id IS NOT NULL AND length(business_id) > 0
"""

USER_INDEX_SQL = f"""
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx, count(*) OVER () AS n_users
FROM (SELECT DISTINCT user_id FROM ({INTERACTIONS_SQL}) i) u
"""

BUSINESS_RATER_SETS_SQL = f"""
SELECT business_id, list(user_id ORDER BY user_id) AS raters, count(*) AS n_raters
FROM ({INTERACTIONS_SQL}) i GROUP BY business_id
"""

MINHASH_SIGNATURES_SQL = (
    f"SELECT i.business_id, [{', '.join(f'min(({a} * x.idx + {b}) % x.n_users)' for a, b in linear_coefficients())}] AS signature\n"
    f"FROM ({INTERACTIONS_SQL}) i JOIN ({USER_INDEX_SQL}) x USING (user_id) GROUP BY i.business_id"
)

LSH_BAND_BUCKETS_SQL = f"""
SELECT s.business_id, CAST(t.band AS INTEGER) AS band,
       [s.signature[2 * t.band + 1], s.signature[2 * t.band + 2]] AS band_key
FROM ({MINHASH_SIGNATURES_SQL}) s, range(15) t(band)
"""

LSH_CANDIDATE_PAIRS_SQL = f"""
WITH b AS ({LSH_BAND_BUCKETS_SQL})
SELECT x.business_id AS business_id_1, y.business_id AS business_id_2, CAST(count(*) AS INTEGER) AS n_bands
FROM b x JOIN b y ON x.band = y.band AND x.band_key = y.band_key AND x.business_id < y.business_id
GROUP BY x.business_id, y.business_id
"""

LSH_CANDIDATE_PAIRS_UNSCOPED_SQL = f"""
WITH b AS ({LSH_BAND_BUCKETS_SQL})
SELECT DISTINCT x.business_id AS business_id_1, y.business_id AS business_id_2
FROM b x JOIN b y ON x.band_key = y.band_key AND x.business_id < y.business_id
"""

CANDIDATE_JACCARD_SQL = f"""
WITH i AS ({INTERACTIONS_SQL}),
n AS (SELECT business_id, count(*) AS n FROM i GROUP BY business_id),
c AS ({LSH_CANDIDATE_PAIRS_SQL}),
k AS (SELECT c.business_id_1, c.business_id_2, count(y.user_id) AS n_common
      FROM c JOIN i x ON x.business_id = c.business_id_1
      LEFT JOIN i y ON y.business_id = c.business_id_2 AND y.user_id = x.user_id
      GROUP BY c.business_id_1, c.business_id_2)
SELECT k.business_id_1, k.business_id_2, n1.n AS n_1, n2.n AS n_2, k.n_common,
       k.n_common / (n1.n + n2.n - k.n_common) AS similarity
FROM k JOIN n n1 ON n1.business_id = k.business_id_1 JOIN n n2 ON n2.business_id = k.business_id_2
"""

EXACT_SIMILAR_BUSINESSES_SQL = f"""
WITH i AS ({INTERACTIONS_SQL}),
n AS (SELECT business_id, count(*) AS n FROM i GROUP BY business_id),
k AS (SELECT x.business_id AS business_id_1, y.business_id AS business_id_2, count(*) AS n_common
      FROM i x JOIN i y ON x.user_id = y.user_id AND x.business_id < y.business_id
      GROUP BY x.business_id, y.business_id)
SELECT k.business_id_1, k.business_id_2, k.n_common, k.n_common / (n1.n + n2.n - k.n_common) AS similarity
FROM k JOIN n n1 ON n1.business_id = k.business_id_1 JOIN n n2 ON n2.business_id = k.business_id_2
WHERE k.n_common / (n1.n + n2.n - k.n_common) >= 0.5
"""

MINHASH_SIMILAR_BUSINESSES_SQL = f"""
SELECT business_id_1, business_id_2, similarity FROM ({CANDIDATE_JACCARD_SQL}) j
WHERE similarity >= 0.5 ORDER BY business_id_1, business_id_2
"""

LSH_MISSED_PAIRS_SQL = f"""
SELECT e.* FROM ({EXACT_SIMILAR_BUSINESSES_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM ({MINHASH_SIMILAR_BUSINESSES_SQL}) m
                  WHERE m.business_id_1 = e.business_id_1 AND m.business_id_2 = e.business_id_2)
"""

SIMILAR_BUSINESS_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS ({EXACT_SIMILAR_BUSINESSES_SQL}),
e AS (SELECT business_id_1 AS a, business_id_2 AS b FROM p UNION SELECT business_id_2, business_id_1 FROM p),
reach(node, other) AS (SELECT a, a FROM e UNION SELECT reach.node, e.b FROM reach JOIN e ON reach.other = e.a)
SELECT node AS business_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reach GROUP BY node
"""


def similar_business_report(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per business with at least one similar business: its matches and its cluster.

    ``matches`` lists (business_id, similarity) by similarity descending, then id;
    ``best_match`` is the first.  Each business's list is built from its own pair rows
    (both directions of each exact pair), so it is bounded by its number of matches.
    """
    exact = exact_similar_pairs(pairs, threshold)
    both = exact.select(
        F.col("business_id_1").alias("business_id"), F.col("business_id_2").alias("match_id"), "similarity"
    ).unionByName(
        exact.select(F.col("business_id_2").alias("business_id"), F.col("business_id_1").alias("match_id"), "similarity")
    )
    entry = F.struct((-F.col("similarity")).alias("neg"), F.col("match_id").alias("business_id"), F.col("similarity"))
    lists = both.groupBy("business_id").agg(F.sort_array(F.collect_list(entry)).alias("_m"))
    matches = F.transform("_m", lambda e: F.struct(e["business_id"].alias("business_id"), e["similarity"].alias("similarity")))
    clusters = business_clusters(exact)
    return lists.join(clusters, "business_id").select(
        "business_id",
        matches.alias("matches"),
        F.col("_m")[0]["business_id"].alias("best_match"),
        F.col("_m")[0]["similarity"].alias("best_similarity"),
        "cluster_id",
        "cluster_size",
    )
