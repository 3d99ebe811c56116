"""Profile feature jobs and profile table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import features as ops
from sparkrec.operators import history
from sparkrec.operators import profiles as prof
from sparkrec.plans.common import clean_ratings, training_ratings
from sparkrec.sources.tables import read_businesses, read_requests, read_reviewers


def profile_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and value count of each of the 11 model features."""
    return ops.profile_feature_means(read_reviewers(spark, data_dir), read_businesses(spark, data_dir))


def reviewer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready reviewer features, nulls filled by the feature means."""
    return ops.reviewer_features(read_reviewers(spark, data_dir))


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready business features: flattened, flags encoded, nulls filled by means."""
    return ops.business_features(read_businesses(spark, data_dir))


def business_features_legacy_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business features with stars filled by its mean and other nulls by 0."""
    return ops.business_features_legacy_fill(read_businesses(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with both profiles' features; the label is the rating."""
    return ops.training_set(
        clean_ratings(spark, data_dir), read_reviewers(spark, data_dir), read_businesses(spark, data_dir)
    )


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, what was known about its user and business when it was written."""
    return history.rating_history_features(clean_ratings(spark, data_dir))


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features for every scorable request; unknown ids take the feature means."""
    return ops.scoring_set(
        read_requests(spark, data_dir), read_reviewers(spark, data_dir), read_businesses(spark, data_dir)
    )


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ids occurring more than once, and whether their copies agree."""
    return prof.duplicate_profiles(read_reviewers(spark, data_dir), read_businesses(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rated users and businesses have profiles, and vice versa."""
    return prof.profile_coverage(
        training_ratings(spark, data_dir), read_reviewers(spark, data_dir), read_businesses(spark, data_dir)
    )
