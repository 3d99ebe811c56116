"""Jobs over the request table: classification, coverage, baselines, cold start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import requests as ops
from sparkrec.plans.common import requests, training_tables


def scorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with both ids, classified by which side R knows."""
    return ops.scorable_requests(requests(spark, data_dir), training_tables(spark, data_dir))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, labelled requests and distinct pairs per cold-start case, plus the dropped count."""
    return ops.request_coverage(requests(spark, data_dir), training_tables(spark, data_dir))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global-mean and business-mean scores per scorable request."""
    return ops.baseline_predictions(requests(spark, data_dir), training_tables(spark, data_dir))


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback scores for requests whose user or business has no rating in R."""
    return ops.cold_start_predictions(requests(spark, data_dir), training_tables(spark, data_dir))
