"""Similar-business jobs: rater sets, MinHash/LSH search, exact ground truth, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import rated_alike
from sparkrec.operators import similarity as ops
from sparkrec.plans.common import training_ratings
from sparkrec.sources.csv_io import write_similar_pairs
from sparkrec.sources.tables import read_ratings


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.interactions(read_ratings(spark, data_dir))


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of every interacting user in id order."""
    return ops.user_index(_pairs(spark, data_dir))


def business_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters of every business, sorted, with their count."""
    return ops.business_rater_sets(_pairs(spark, data_dir))


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-value MinHash signature of each business's rater set."""
    pairs = _pairs(spark, data_dir)
    return ops.minhash_signatures(pairs, ops.user_index(pairs))


def lsh_band_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures cut into 15 bands of 2 values."""
    return ops.lsh_band_buckets(minhash_signatures(spark, data_dir))


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs sharing a bucket in the same band, with the number of such bands."""
    return ops.lsh_candidate_pairs(lsh_band_buckets(spark, data_dir))


def lsh_candidate_pairs_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs sharing a band key in any bands."""
    return ops.lsh_candidate_pairs_unscoped(lsh_band_buckets(spark, data_dir))


def candidate_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Jaccard similarity of every candidate pair."""
    pairs = _pairs(spark, data_dir)
    bands = ops.lsh_band_buckets(ops.minhash_signatures(pairs, ops.user_index(pairs)))
    return ops.pair_overlap(ops.lsh_candidate_pairs(bands), pairs)


def minhash_similar_businesses(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Pairs with Jaccard >= 0.5 found by banded MinHash; optionally written as CSV."""
    pairs = _pairs(spark, data_dir)
    out = ops.minhash_similar_pairs(pairs, ops.minhash_signatures(pairs, ops.user_index(pairs)))
    if output_path:
        write_similar_pairs(out, output_path)
    return out


def approx_similar_businesses(spark: SparkSession, data_dir: str, seed: int = 20240601) -> DataFrame:
    """The same search with a seeded hash family over hashed ids (no global index)."""
    pairs = _pairs(spark, data_dir)
    return ops.minhash_similar_pairs(pairs, ops.seeded_minhash_signatures(pairs, seed))


def exact_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business pair with Jaccard >= 0.5, found without hashing."""
    return ops.exact_similar_pairs(_pairs(spark, data_dir))


def lsh_missed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar pairs the banded search missed."""
    pairs = _pairs(spark, data_dir)
    found = ops.minhash_similar_pairs(pairs, ops.minhash_signatures(pairs, ops.user_index(pairs)))
    return ops.exact_similar_pairs(pairs).join(found, ["business_id_1", "business_id_2"], "left_anti")


def lsh_setting_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work and recall of six hash and band settings, to choose one for a catalogue."""
    return ops.lsh_setting_recall(_pairs(spark, data_dir))


def similar_business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of businesses linked by similar pairs."""
    return ops.business_clusters(ops.exact_similar_pairs(_pairs(spark, data_dir)))


def similar_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup table for listing de-duplication: each business's matches and cluster."""
    return ops.similar_business_report(_pairs(spark, data_dir))


def similar_businesses_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs that the same users rated alike, with their exact similarity."""
    return rated_alike.similar_businesses_by_rating(training_ratings(spark, data_dir, shared=True))
