"""What was known about a user and a business when a rating was written.

A review is known from ``loaded_at`` on; the question is asked at ``review_ts``.  Both are events
on one time line per user and per business, and the answer is a running total over it.  The
time lines are cut into Spark's range partitions: totals run inside each, and each begins with
the sum of those before it, so a business with a third of all ratings is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.session import materialize
from sparkrec.sources.ratings_ingest import INGEST_RATINGS_SQL

SIDES = ["user", "business"]


def _events(clean: DataFrame) -> DataFrame:
    """Each review's arrival (``arrives`` 1) and question (0) on its user's and its business's time
    line.  At equal times the question comes first: it knows only what arrived before."""
    review = F.struct("user_id", "business_id", "review_ts", "stars", (F.col("loaded_at") < F.col("review_ts")).alias("knows_itself"))

    def event(side: str, arrives: int) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_id").alias("id"),
            F.col("loaded_at" if arrives else "review_ts").alias("at"),
            F.lit(arrives).alias("arrives"),
            (F.col("stars") if arrives else F.lit(0.0)).alias("sum"),
            F.when(F.lit(not arrives), F.col("review_id")).alias("review_id"),
            F.when(F.lit(not arrives), review).alias("review"),
        )

    events = F.array(*[event(side, arrives) for side in SIDES for arrives in (0, 1)])
    return clean.select(F.inline(events)).where(F.col("at").isNotNull())


def rating_history_features(clean: DataFrame) -> DataFrame:
    """Training features without leakage: for each clean rating with a time, the number and mean
    of its user's and its business's other reviews that had arrived before it was written.

    Counts are 0 and means null when nothing was known.  A review that arrived before its own
    date doesn't count for itself.
    """
    line = ["side", "id", "part"]
    ranged = _events(clean).repartitionByRange("side", "id", "at", "arrives").withColumn("part", F.spark_partition_id())
    # Written once, so that running and whole totals see the same ranges.
    events = materialize(ranged, "rating-events")
    totals = events.groupBy(*line).agg(F.sum("arrives").alias("part_n"), F.sum("sum").alias("part_sum"))
    earlier = Window.partitionBy("side", "id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*line, *[F.coalesce(F.sum(f"part_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("n", "sum")])
    so_far = Window.partitionBy(*line).orderBy("at", "arrives").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumns({"run_n": F.sum("arrives").over(so_far), "run_sum": F.sum("sum").over(so_far)}).where("arrives = 0")
    own = F.coalesce(F.col("review.knows_itself"), F.lit(False)).cast("int")
    known = running.join(before, line).select(
        "review_id", "review", "side",
        (F.col("run_n") + F.col("before_n") - own).alias("n"),
        (F.col("run_sum") + F.col("before_sum") - own * F.col("review.stars")).alias("sum"),
    )

    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    found = known.groupBy("review_id").agg(F.any_value("review").alias("review"), *[of(s, c).alias(f"{s}_{c}") for s in SIDES for c in ("n", "sum")])
    features = [
        c for s in SIDES for c in (
            F.col(f"{s}_n").cast("bigint").alias(f"{s}_prior_count"),
            F.when(F.col(f"{s}_n") > 0, F.col(f"{s}_sum") / F.col(f"{s}_n")).alias(f"{s}_prior_mean"),
        )
    ]
    return found.select("review_id", "review.user_id", "review.business_id", "review.review_ts", F.col("review.stars").alias("label"), *features)


RATING_HISTORY_FEATURES_SQL = f"""
WITH c AS ({INGEST_RATINGS_SQL}),
u AS (SELECT a.review_id, count(*) AS n, avg(b.stars) AS m FROM c a JOIN c b
      ON a.user_id = b.user_id AND b.loaded_at < a.review_ts AND a.review_id <> b.review_id GROUP BY a.review_id),
i AS (SELECT a.review_id, count(*) AS n, avg(b.stars) AS m FROM c a JOIN c b
      ON a.business_id = b.business_id AND b.loaded_at < a.review_ts AND a.review_id <> b.review_id GROUP BY a.review_id)
SELECT c.review_id, user_id, business_id, review_ts, stars AS label, coalesce(u.n, 0) AS user_prior_count,
       u.m AS user_prior_mean, coalesce(i.n, 0) AS business_prior_count, i.m AS business_prior_mean
FROM c LEFT JOIN u USING (review_id) LEFT JOIN i USING (review_id)
WHERE review_ts IS NOT NULL
"""
