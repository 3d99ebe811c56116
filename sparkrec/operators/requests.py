"""Rating requests: which are scorable, what the training ratings know about them,
and the baseline and cold-start scores.

A request is scorable when both ids are present.  Its ``case`` says which side has
rows in R: 'both_known', 'new_user' (only the business is known), 'new_business'
(only the user is known) or 'both_new'.  The lookups are left joins to the per-user
and per-business means (one row per id), so no request is ever lost; Spark broadcasts
a means table only when AQE measures it below the broadcast threshold and otherwise
shuffles both sides on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.expressions import is_present_id
from sparkrec.operators.ratings import EFFECTIVE_RATINGS_SQL, RatingTables, as_tables

CASES = ["both_known", "new_user", "new_business", "both_new"]

# Score given when neither the user nor the business has a training rating.
UNKNOWN_SCORE = 2.5


def scorable(requests: DataFrame) -> DataFrame:
    """Requests with both ids present; only the two ids and the label are used."""
    return requests.where(is_present_id("user_id") & is_present_id("business_id")).select(
        "request_seq", "user_id", "business_id", "stars"
    )


def requests_with_means(requests: DataFrame, r: DataFrame | RatingTables) -> DataFrame:
    """Scorable requests with the user's and business's mean and count in R, the case,
    and the business's number if R's tables have it."""
    t = as_tables(r)
    um = t.users.select(F.col("id").alias("user_id"), F.col("m").alias("m_user"), F.col("n").alias("n_user"))
    number = ["number_business_id"] if "number" in t.businesses.columns else []
    bm = t.businesses.select(
        F.col("id").alias("business_id"), F.col("m").alias("m_business"), F.col("n").alias("n_business"), *[F.col("number").alias(c) for c in number]
    )
    q = scorable(requests).join(um, "user_id", "left").join(bm, "business_id", "left")
    user_known = F.col("m_user").isNotNull()
    business_known = F.col("m_business").isNotNull()
    case = (
        F.when(user_known & business_known, F.lit("both_known"))
        .when(business_known, F.lit("new_user"))
        .when(user_known, F.lit("new_business"))
        .otherwise(F.lit("both_new"))
    )
    return q.withColumn("case", case).select(
        "request_seq", "user_id", "business_id", "stars", "case", "m_user", "n_user", "m_business", "n_business", *number
    )


def scorable_requests(requests: DataFrame, r: DataFrame | RatingTables) -> DataFrame:
    return requests_with_means(requests, r).select("request_seq", "user_id", "business_id", "stars", "case")


def cold_start_score(case: F.Column | None = None) -> F.Column:
    """Fallback score by case: 2.5, the user's mean or the business's mean."""
    case = F.col("case") if case is None else case
    return (
        F.when(case == F.lit("both_new"), F.lit(UNKNOWN_SCORE))
        .when(case == F.lit("new_business"), F.col("m_user"))
        .when(case == F.lit("new_user"), F.col("m_business"))
    )


def cold_start_predictions(requests: DataFrame, r: DataFrame | RatingTables) -> DataFrame:
    q = requests_with_means(requests, r)
    return q.where(F.col("case") != F.lit("both_known")).select(
        "request_seq", "user_id", "business_id", "case", cold_start_score().alias("prediction")
    )


def baseline_predictions(requests: DataFrame, r: DataFrame | RatingTables) -> DataFrame:
    """Global mean and business mean (global mean for unknown businesses) per request.

    The global mean is a scalar subquery: computed once by a partial + final aggregate
    and inlined, with no join against the requests.
    """
    t = as_tables(r)
    g = t.r.select(F.avg("stars")).scalar()
    q = requests_with_means(requests, t)
    return q.select(
        "request_seq",
        "user_id",
        "business_id",
        g.alias("global_mean"),
        F.coalesce(F.col("m_business"), g).alias("item_mean"),
    )


def request_coverage(requests: DataFrame, r: DataFrame | RatingTables) -> DataFrame:
    """Requests, labelled requests and distinct pairs per case, plus the dropped count."""
    spark = requests.sparkSession
    q = requests_with_means(requests, r)
    per_case = q.groupBy("case").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("stars").alias("n_labeled"),
        F.count_distinct("user_id", "business_id").alias("n_distinct_pairs"),
    )
    dropped = requests.where(~(is_present_id("user_id") & is_present_id("business_id"))).select(
        F.count(F.lit(1))
    ).scalar()
    labels = spark.createDataFrame([(c, i) for i, c in enumerate(CASES)], "case string, ord int")
    return (
        labels.join(per_case, "case", "left")
        .orderBy("ord")
        .select(
            "case",
            F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
            F.coalesce("n_labeled", F.lit(0)).cast("bigint").alias("n_labeled"),
            F.coalesce("n_distinct_pairs", F.lit(0)).cast("bigint").alias("n_distinct_pairs"),
            dropped.cast("bigint").alias("dropped_requests"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables as views.
REQUESTS_WITH_MEANS_SQL = f"""
SELECT q.request_seq, q.user_id, q.business_id, q.stars,
       CASE WHEN um.m IS NOT NULL AND bm.m IS NOT NULL THEN 'both_known'
            WHEN bm.m IS NOT NULL THEN 'new_user'
            WHEN um.m IS NOT NULL THEN 'new_business' ELSE 'both_new' END AS "case",
       um.m AS m_user, bm.m AS m_business
FROM rating_requests q
LEFT JOIN (SELECT user_id, avg(stars) AS m FROM ({EFFECTIVE_RATINGS_SQL}) r GROUP BY user_id) um
       ON q.user_id = um.user_id
LEFT JOIN (SELECT business_id, avg(stars) AS m FROM ({EFFECTIVE_RATINGS_SQL}) r GROUP BY business_id) bm
       ON q.business_id = bm.business_id
WHERE q.user_id IS NOT NULL AND length(q.user_id) > 0
  AND q.business_id IS NOT NULL AND length(q.business_id) > 0
"""

SCORABLE_REQUESTS_SQL = f"""
SELECT request_seq, user_id, business_id, stars, "case" FROM ({REQUESTS_WITH_MEANS_SQL}) q
"""

COLD_START_PREDICTIONS_SQL = f"""
SELECT request_seq, user_id, business_id, "case",
       CASE "case" WHEN 'both_new' THEN 2.5 WHEN 'new_business' THEN m_user ELSE m_business END AS prediction
FROM ({REQUESTS_WITH_MEANS_SQL}) q WHERE "case" <> 'both_known'
"""

BASELINE_PREDICTIONS_SQL = f"""
SELECT request_seq, user_id, business_id,
       (SELECT avg(stars) FROM ({EFFECTIVE_RATINGS_SQL}) r) AS global_mean,
       coalesce(m_business, (SELECT avg(stars) FROM ({EFFECTIVE_RATINGS_SQL}) r)) AS item_mean
FROM ({REQUESTS_WITH_MEANS_SQL}) q
"""

REQUEST_COVERAGE_SQL = f"""
WITH q AS ({REQUESTS_WITH_MEANS_SQL}),
c("case") AS (VALUES ('both_known'), ('new_user'), ('new_business'), ('both_new'))
SELECT c."case",
       (SELECT count(*) FROM q WHERE q."case" = c."case") AS n_requests,
       (SELECT count(stars) FROM q WHERE q."case" = c."case") AS n_labeled,
       (SELECT count(DISTINCT (user_id, business_id)) FROM q WHERE q."case" = c."case") AS n_distinct_pairs,
       (SELECT count(*) FROM rating_requests) - (SELECT count(*) FROM q) AS dropped_requests
FROM c
"""
