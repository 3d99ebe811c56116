"""Effective ratings and the per-user / per-business statistics built on them.

``effective_ratings`` keeps one current rating per (user, business): the review with
the latest ``review_ts`` (null counting as earliest), then the later ``loaded_at``, then
the greater ``review_id``.  It is a single hash aggregate keyed by the pair: a
``max_by`` over an ordering struct, so it needs no window, no sort and no second pass,
and the map-side partial aggregate collapses re-deliveries before the shuffle.  Every
neighbourhood method and most reports start from it (called R in the docstrings).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.session import materialize
from sparkrec.sources.ratings_ingest import INGEST_RATINGS_SQL


def kept_review_order() -> F.Column:
    """Ordering struct of a review within its (user, business) pair; larger wins."""
    return F.struct(
        F.col("review_ts").isNotNull().alias("has_ts"),
        F.col("review_ts").alias("ts"),
        F.col("loaded_at").alias("loaded"),
        F.col("review_id").alias("rid"),
    )


def effective_ratings(clean: DataFrame) -> DataFrame:
    """One row per (user_id, business_id) from clean (or valid, not yet collapsed) rows.

    ``n_reviews`` counts distinct review ids; copies of a review are identical, so the
    distinct count is taken on the id alone.
    """
    kept = F.max_by(F.struct("stars", "review_id", "review_ts"), kept_review_order())
    return (
        clean.groupBy("user_id", "business_id")
        .agg(kept.alias("k"), F.size(F.collect_set("review_id")).cast("bigint").alias("n_reviews"))
        .select(
            "user_id",
            "business_id",
            F.col("k.stars").alias("stars"),
            F.col("k.review_id").alias("review_id"),
            F.col("k.review_ts").alias("review_ts"),
            "n_reviews",
        )
    )


def entity_means(r: DataFrame, entity: str) -> DataFrame:
    """``(id, n, m)``: rows and mean stars per user or business of R."""
    return r.groupBy(F.col(entity).alias("id")).agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("m"))


@dataclass(frozen=True)
class RatingTables:
    """R, its per-user and per-business ``(id, n, m)`` tables, and ``rated``: R with the
    number and mean of its user's and of its business's ratings on every row.

    The neighbourhood operators need these values at several steps (centring, pair
    degrees, neighbour means); carried along, they cost no further joins.  Shared tables
    also number the businesses in the order of their ids (``number``, on ``rated``
    ``number_business_id``), as pairs of numbers take far less room than pairs of ids.
    """

    r: DataFrame
    users: DataFrame
    businesses: DataFrame
    rated: DataFrame

    def means(self, entity: str) -> DataFrame:
        return self.businesses if entity == "business_id" else self.users


def rating_tables(r: DataFrame, shared: bool = False, ordered: bool = False) -> RatingTables:
    """Bundle R with its means; ``shared`` writes ``rated`` and the businesses once below the shared
    folder, and ``ordered`` gives the rows of ``rated`` ``written``: their order by time (missing first) and review."""
    written = [F.struct(F.coalesce(F.unix_micros("review_ts"), F.lit(-(1 << 63))).alias("ts"), "review_id").alias("written")] if ordered else []
    users, businesses = entity_means(r, "user_id"), entity_means(r, "business_id")
    if shared:
        # Written once, so that every reader sees the same numbers.
        businesses = materialize(businesses.orderBy("id").withColumn("number", F.monotonically_increasing_id()), "businesses")
    number = [F.col("number").alias("number_business_id")] if shared else []
    rated = (
        r.select("user_id", "business_id", "stars", *written)
        .join(users.select(F.col("id").alias("user_id"), F.col("n").alias("n_user"), F.col("m").alias("m_user")), "user_id")
        .join(businesses.select(F.col("id").alias("business_id"), F.col("n").alias("n_business"), F.col("m").alias("m_business"), *number), "business_id")
    )
    return RatingTables(r, users, businesses, materialize(rated, "rated") if shared else rated)


def as_tables(r: DataFrame | RatingTables) -> RatingTables:
    return r if isinstance(r, RatingTables) else rating_tables(r)


def user_means(r: DataFrame) -> DataFrame:
    """Mean stars and rating count per user over R."""
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("mean_stars")
    )


def business_means(r: DataFrame) -> DataFrame:
    """Mean stars and rater count per business over R (one row per rater in R)."""
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("mean_stars")
    )


def supported_businesses(r: DataFrame, min_raters: int = 23) -> DataFrame:
    """Businesses with at least ``min_raters`` distinct raters in R."""
    return (
        r.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_raters"))
        .where(F.col("n_raters") >= F.lit(min_raters))
    )


def rating_vectors(r: DataFrame, by: str, key: str) -> DataFrame:
    """Sparse rating vector per ``by`` id: a map from ``key`` id to stars.

    The map of one id is built in one task by nature; ``collect_list`` is partially
    aggregated on the map side, so only the merge of partial lists meets in that task.
    """
    return r.groupBy(by).agg(
        F.map_from_entries(F.collect_list(F.struct(key, "stars"))).alias("ratings"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def user_rating_vectors(r: DataFrame) -> DataFrame:
    return rating_vectors(r, "user_id", "business_id")


def business_rating_vectors(r: DataFrame) -> DataFrame:
    return rating_vectors(r, "business_id", "user_id")


def holdout_split(r: DataFrame) -> DataFrame:
    """Hold out each user's latest rating (users with two or more rows) as validation.

    The latest row per user is found with an aggregate (``max_by``) rather than a ranked
    window, then joined back on (user_id, business_id): no user's history has to be
    sorted in one task.
    """
    latest = (
        r.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max_by(
                "business_id",
                F.struct(F.col("review_ts").isNotNull(), F.col("review_ts"), F.col("business_id")),
            ).alias("held_business"),
        )
        .where(F.col("n") >= 2)
        .select("user_id", F.col("held_business").alias("business_id"), F.lit(True).alias("held"))
    )
    return (
        r.join(latest, ["user_id", "business_id"], "left")
        .select(
            "user_id",
            "business_id",
            "stars",
            "review_ts",
            F.when(F.col("held"), F.lit("validation")).otherwise(F.lit("train")).alias("split"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables as views.
EFFECTIVE_RATINGS_SQL = f"""
SELECT user_id, business_id,
       arg_max(stars, (review_ts IS NOT NULL, review_ts, loaded_at, review_id)) AS stars,
       arg_max(review_id, (review_ts IS NOT NULL, review_ts, loaded_at, review_id)) AS review_id,
       arg_max(review_ts, (review_ts IS NOT NULL, review_ts, loaded_at, review_id)) AS review_ts,
       count(DISTINCT review_id) AS n_reviews
FROM ({INGEST_RATINGS_SQL}) clean
GROUP BY user_id, business_id
"""

USER_MEANS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM ({EFFECTIVE_RATINGS_SQL}) r GROUP BY user_id
"""

BUSINESS_MEANS_SQL = f"""
SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM ({EFFECTIVE_RATINGS_SQL}) r GROUP BY business_id
"""

SUPPORTED_BUSINESSES_SQL = f"""
SELECT business_id, count(*) AS n_raters
FROM ({EFFECTIVE_RATINGS_SQL}) r GROUP BY business_id HAVING count(*) >= 23
"""

USER_RATING_VECTORS_SQL = f"""
SELECT user_id, map_from_entries(list(struct_pack(k := business_id, v := stars))) AS ratings,
       count(*) AS n_ratings
FROM ({EFFECTIVE_RATINGS_SQL}) r GROUP BY user_id
"""

BUSINESS_RATING_VECTORS_SQL = f"""
SELECT business_id, map_from_entries(list(struct_pack(k := user_id, v := stars))) AS ratings,
       count(*) AS n_ratings
FROM ({EFFECTIVE_RATINGS_SQL}) r GROUP BY business_id
"""

HOLDOUT_SPLIT_SQL = f"""
WITH r AS ({EFFECTIVE_RATINGS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
              ORDER BY review_ts IS NOT NULL DESC, review_ts DESC, business_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM r)
SELECT user_id, business_id, stars, review_ts,
       CASE WHEN n >= 2 AND rn = 1 THEN 'validation' ELSE 'train' END AS split
FROM ranked
"""
