"""Businesses by category: a summary per city, and how far the audiences of categories overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.expressions import trim_space
from sparkrec.operators.profiles import UPSERT_BUSINESS_PROFILES_SQL
from sparkrec.operators.ratings import EFFECTIVE_RATINGS_SQL
from sparkrec.session import materialize

# log2 of the number of hashes a sketch keeps.  The standard error of a size is 0.8 percent.
SKETCH_SIZE = 14
# Categories are compared in this many groups, one pair of groups a task.
PAIR_GROUPS = 16


def category_list(text: Column | str) -> Column:
    """The parts between commas without outer white space; empty and repeated ones dropped."""
    parts = F.transform(F.split(text, ","), trim_space)
    return F.array_distinct(F.filter(parts, lambda part: part != ""))


def category_city_summary(profiles: DataFrame, r: DataFrame) -> DataFrame:
    """Businesses, open businesses, ratings and mean stars per state, city and category.

    ``profiles`` has one row per business, which counts in full in each of its categories.
    Ratings are summed per business first, so they are not repeated for each category.
    """
    rated = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    placed = profiles.select("business_id", "state", "city", "is_open", F.explode(category_list("categories")).alias("category"))
    n = F.sum("n")
    return placed.join(rated, "business_id", "left").groupBy("state", "city", "category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.count_if(F.col("is_open") == 1).alias("n_open"),
        F.coalesce(n, F.lit(0)).alias("n_ratings"),
        (F.sum("total") / n).alias("mean_stars"),
    )


def category_audience_overlap(businesses: DataFrame, r: DataFrame) -> DataFrame:
    """Estimated raters of each two categories, and of both.

    Every category has one theta sketch of its raters, a bounded sample of their hashes, and two
    sketches give the size of the intersection.  Ratings are read once and raters are never
    joined.  There is one row for each pair of categories that anyone rated.
    """
    profiles = businesses.dropDuplicates(["business_id"]).select("business_id", F.explode(category_list("categories")).alias("category"))
    sketches = r.join(profiles, "business_id").groupBy("category").agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("sketch"))
    sized = sketches.withColumn("n_users", F.theta_sketch_estimate("sketch"))
    # Each category meets all others in the cells of its group.
    mine = F.pmod(F.xxhash64("category"), F.lit(PAIR_GROUPS))
    groups = F.explode(F.sequence(F.lit(0), F.lit(PAIR_GROUPS - 1))).alias("other")
    dealt = materialize(sized, "category-sketches").select("category", "sketch", "n_users", mine.alias("mine"), groups)
    cells = ["mine", "other"], ["other", "mine"]
    a, b = (
        dealt.select(F.col(row).alias("row"), F.col(column).alias("column"), *[F.col(c).alias(f"{c}_{i}") for c in ("category", "sketch", "n_users")])
        for i, (row, column) in enumerate(cells, 1)
    )
    met = a.join(b, ["row", "column"]).where("category_1 < category_2")
    common = F.theta_sketch_estimate(F.theta_intersection("sketch_1", "sketch_2"))
    return met.select("category_1", "category_2", "n_users_1", "n_users_2", common.alias("n_common"))


_CATEGORIES_SQL = r"list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))), lambda x: x <> ''))"

CATEGORY_CITY_SUMMARY_SQL = f"""
WITH p AS (SELECT business_id, state, city, is_open, unnest({_CATEGORIES_SQL}) AS category FROM ({UPSERT_BUSINESS_PROFILES_SQL}) u),
r AS (SELECT business_id, count(*) AS n, sum(stars) AS total FROM ({EFFECTIVE_RATINGS_SQL}) e GROUP BY business_id)
SELECT state, city, category, count(*) AS n_businesses, count(*) FILTER (is_open = 1) AS n_open,
       coalesce(sum(n), 0) AS n_ratings, sum(total) / sum(n) AS mean_stars
FROM p LEFT JOIN r USING (business_id) GROUP BY state, city, category
"""
