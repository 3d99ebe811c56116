"""Jobs over the rating table: ingest, current ratings and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import dense_core
from sparkrec.operators import ratings as ops
from sparkrec.plans.common import training_ratings
from sparkrec.sources import ratings_ingest
from sparkrec.sources.tables import read_ratings


def ingest_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean ratings.  With ``output_dir``, also writes ``clean_ratings`` and
    ``quarantined_ratings`` tables there, replacing earlier runs."""
    raw = read_ratings(spark, data_dir)
    if output_dir:
        clean_path = f"{output_dir.rstrip('/')}/clean_ratings"
        ratings_ingest.write_ingest(raw, clean_path, f"{output_dir.rstrip('/')}/quarantined_ratings")
        return ratings_ingest.read_clean_ratings(spark, clean_path)
    return ratings_ingest.ingest_ratings(raw)


def quarantined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw rating rows, one per review_id, with the first failing test as the reason."""
    return ratings_ingest.quarantined_ratings(read_ratings(spark, data_dir))


def rating_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and distinct reviews per validation outcome (all five outcomes, zeros included)."""
    return ratings_ingest.rating_validation_report(read_ratings(spark, data_dir))


def effective_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: one current rating per (user, business), with the kept review and the review count."""
    return training_ratings(spark, data_dir)


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean stars of every user in R."""
    return ops.user_means(training_ratings(spark, data_dir))


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean stars of every business in R."""
    return ops.business_means(training_ratings(spark, data_dir))


def supported_businesses(spark: SparkSession, data_dir: str, min_raters: int = 23) -> DataFrame:
    """Businesses with at least ``min_raters`` raters in R, the neighbours of the residual method."""
    return ops.supported_businesses(training_ratings(spark, data_dir), min_raters)


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's map from business to current stars."""
    return ops.user_rating_vectors(training_ratings(spark, data_dir))


def business_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's map from rater to current stars."""
    return ops.business_rating_vectors(training_ratings(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """R split into train and validation by holding out each active user's latest rating."""
    return ops.holdout_split(training_ratings(spark, data_dir))


def dense_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings among users and businesses that all keep at least 10 of them."""
    return dense_core.dense_core_ratings(training_ratings(spark, data_dir))
