"""Inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators.ratings import RatingTables, effective_ratings, rating_tables
from sparkrec.sources.ratings_ingest import ingest_ratings, valid_rating_rows
from sparkrec.session import materialize
from sparkrec.sources.tables import read_ratings, read_requests


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, one row per review_id."""
    return ingest_ratings(read_ratings(spark, data_dir))


def training_ratings(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    """R: one current rating per (user, business).

    Built straight from the valid raw rows: the pair aggregate collapses re-delivered
    copies itself, which saves the separate shuffle on review_id.  Jobs that read R in
    several branches pass ``shared=True``: R is then computed once and written as a
    table below the shared folder, and every branch scans that table.
    """
    r = effective_ratings(valid_rating_rows(read_ratings(spark, data_dir)))
    return materialize(r, "current-ratings") if shared else r


def training_tables(spark: SparkSession, data_dir: str, neighbours: bool = False, ordered: bool = False) -> RatingTables:
    """R (written once and shared) and one plan for each of its means tables.  Jobs that
    look at neighbours also share R with the means on its rows, ``ordered`` if they take
    neighbours in the order of the ratings.

    Every branch uses the same means plans, so AQE reuses their shuffles; writing the
    small means tables out as well measured slower than reusing them.
    """
    return rating_tables(training_ratings(spark, data_dir, shared=True), shared=neighbours, ordered=ordered)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating requests, read with their declared schema."""
    return read_requests(spark, data_dir)
