"""Rating ingest: validate raw rows, quarantine bad ones, collapse re-deliveries.

A raw row is valid when both ids are present (non-null, non-empty) and ``stars``,
trimmed of white space, is an unsigned decimal literal whose value lies in [1, 5].
Invalid rows are not dropped silently: each gets the first failing test as a reason and
goes to the quarantine table beside the clean table.

Re-delivered copies share a ``review_id`` and are identical, so one row per
``review_id`` is kept.  The collapse is a hash aggregate with map-side combine, so a
heavily re-delivered id never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.sources.schemas import CLEAN_RATINGS
from sparkrec.functions.expressions import (
    STARS_MAX,
    STARS_MIN,
    is_present_id,
    parse_stars,
    stars_literal_ok,
)

# Validation outcomes, in the order the tests are applied.
OUTCOMES = ["valid", "missing_user", "missing_business", "bad_stars", "out_of_range"]

CLEAN_COLUMNS = ["review_id", "user_id", "business_id", "stars", "review_ts", "loaded_at"]


def classify_ratings(raw: DataFrame) -> DataFrame:
    """Add ``outcome`` (one of OUTCOMES) and the parsed ``stars_value`` to raw rows."""
    value = parse_stars("stars")
    outcome = (
        F.when(~is_present_id("user_id"), F.lit("missing_user"))
        .when(~is_present_id("business_id"), F.lit("missing_business"))
        .when(~stars_literal_ok("stars") | value.isNull(), F.lit("bad_stars"))
        .when((value < F.lit(STARS_MIN)) | (value > F.lit(STARS_MAX)), F.lit("out_of_range"))
        .otherwise(F.lit("valid"))
    )
    return raw.withColumn("stars_value", value).withColumn("outcome", outcome)


def valid_rating_rows(raw: DataFrame) -> DataFrame:
    """Valid raw rows with ``stars`` as a double; re-delivered copies are still present.

    The test is written as a plain filter so the id checks reach the Parquet scan.
    """
    value = parse_stars("stars")
    return (
        raw.where(is_present_id("user_id") & is_present_id("business_id"))
        .withColumn("stars", value)
        .where(F.col("stars").between(STARS_MIN, STARS_MAX))
        .select(*CLEAN_COLUMNS)
    )


def ingest_ratings(raw: DataFrame) -> DataFrame:
    """Clean ratings: one row per ``review_id`` among valid rows."""
    return valid_rating_rows(raw).dropDuplicates(["review_id"])


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Invalid rows, one per ``review_id``, with the raw ``stars`` text and the reason."""
    return (
        classify_ratings(raw)
        .where(F.col("outcome") != F.lit("valid"))
        .select("review_id", "user_id", "business_id", "stars", F.col("outcome").alias("reason"))
        .dropDuplicates(["review_id"])
    )


def rating_validation_report(raw: DataFrame) -> DataFrame:
    """Rows and distinct reviews per outcome; every outcome is reported, zeros included."""
    spark = raw.sparkSession
    per_review = (
        classify_ratings(raw)
        .groupBy("outcome", "review_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    counts = per_review.groupBy("outcome").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_reviews")
    )
    labels = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, ord int")
    return (
        labels.join(counts, "outcome", "left")
        .orderBy("ord")
        .select(
            "outcome",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        )
    )


def write_ingest(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table and the quarantine table; a rerun replaces both."""
    ingest_ratings(raw).write.mode("overwrite").parquet(clean_path)
    quarantined_ratings(raw).write.mode("overwrite").parquet(quarantine_path)


def read_clean_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean ratings table written by ``write_ingest``."""
    return spark.read.schema(CLEAN_RATINGS).parquet(path)


# Reference SQL (DuckDB dialect, over the raw tables as views) for the results above.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

INGEST_RATINGS_SQL = f"""
SELECT DISTINCT review_id, user_id, business_id,
       CAST(trim(stars, {_WS}) AS DOUBLE) AS stars, review_ts, loaded_at
FROM ratings
WHERE user_id IS NOT NULL AND length(user_id) > 0
  AND business_id IS NOT NULL AND length(business_id) > 0
  AND regexp_full_match(trim(stars, {_WS}), '[0-9]+(\\.[0-9]+)?')
  AND CAST(trim(stars, {_WS}) AS DOUBLE) BETWEEN 1 AND 5
"""

CLASSIFIED_RATINGS_SQL = f"""
SELECT *,
  CASE WHEN user_id IS NULL OR length(user_id) = 0 THEN 'missing_user'
       WHEN business_id IS NULL OR length(business_id) = 0 THEN 'missing_business'
       WHEN stars IS NULL OR NOT regexp_full_match(trim(stars, {_WS}), '[0-9]+(\\.[0-9]+)?') THEN 'bad_stars'
       WHEN CAST(trim(stars, {_WS}) AS DOUBLE) NOT BETWEEN 1 AND 5 THEN 'out_of_range'
       ELSE 'valid' END AS outcome
FROM ratings
"""

QUARANTINED_RATINGS_SQL = f"""
SELECT DISTINCT review_id, user_id, business_id, stars, outcome AS reason
FROM ({CLASSIFIED_RATINGS_SQL}) c WHERE outcome <> 'valid'
"""

RATING_VALIDATION_REPORT_SQL = f"""
WITH c AS ({CLASSIFIED_RATINGS_SQL}),
o(outcome) AS (VALUES ('valid'), ('missing_user'), ('missing_business'), ('bad_stars'), ('out_of_range'))
SELECT o.outcome,
       (SELECT count(*) FROM c WHERE c.outcome = o.outcome) AS n_rows,
       (SELECT count(DISTINCT review_id) FROM c WHERE c.outcome = o.outcome) AS n_reviews
FROM o
"""
