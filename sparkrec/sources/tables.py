"""Readers for the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema.

    Only the columns a job selects are read (column pruning reaches the scan), and
    filters on them are pushed into the Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_requests")


def read_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviewers")


def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def read_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_feed")
