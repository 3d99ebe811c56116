"""The dense core of the ratings: the largest part in which every user and every business keeps
enough ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.session import materialize

MIN_RATINGS = 10


def dense_core_ratings(r: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Rows of R whose user and business both have at least ``min_ratings`` rows in the core, with
    these numbers as ``user_ratings`` and ``business_ratings``.

    Taking out sparse users can make a business sparse, and the other way round, so both are
    taken out in turn until nobody is sparse.  Each step only looks up who is sparse: one row
    per user or business, counted before the shuffle.
    """
    core = materialize(r.select("user_id", "business_id", "stars"), "core")
    settled, side, other = 0, "user_id", "business_id"
    while settled < 2:
        sparse = materialize(core.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < min_ratings), "sparse")
        if sparse.isEmpty():
            settled += 1
        else:
            core, settled = materialize(core.join(sparse, side, "left_anti"), "core"), 1
        side, other = other, side
    users, businesses = (
        core.groupBy(entity).agg(F.count(F.lit(1)).alias(name))
        for entity, name in (("user_id", "user_ratings"), ("business_id", "business_ratings"))
    )
    return core.join(users, "user_id").join(businesses, "business_id").select("user_id", "business_id", "stars", "user_ratings", "business_ratings")
