"""Businesses that the same users rated alike: similar-business search in which stars count.

The similarity is weighted Jaccard: the users' smaller ratings summed, over their larger ones.
Consistent weighted sampling hashes it as MinHash does sets: two businesses agree in a value
of their signatures with a probability equal to their similarity.  Bands of these values give
candidates, which are then verified exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.operators.ratings import EFFECTIVE_RATINGS_SQL
from sparkrec.operators.similarity import lsh_candidate_pairs
from sparkrec.session import materialize

SAMPLES = 40
# 20 bands of 2 values find a pair at the threshold of 0.5 with a probability of 0.997.
ROWS_PER_BAND = 2
THRESHOLD = 0.5


def _uniform(which: int) -> Column:
    """A number in (0, 1) that depends on the user, the sample and ``which``."""
    return (F.pmod(F.xxhash64("user_id", "sample", F.lit(which)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def weighted_samples(r: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """business_id, sample and value: the smallest of the users' values for each sample.

    A user's value depends on the stars only in steps whose places are random, so ratings of 4
    and 5 often give the same value, 1 and 5 seldom.
    """
    drawn = r.select("business_id", "user_id", "stars", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample")).select(
        "business_id", "sample", "stars",
        (-F.log(_uniform(0) * _uniform(1))).alias("step"), (-F.log(_uniform(2) * _uniform(3))).alias("scale"), _uniform(4).alias("shift"),
    )
    level = F.floor(F.log("stars") / F.col("step") + F.col("shift")) - F.col("shift")
    value = F.log("scale") - F.col("step") * (level + 1)
    return drawn.groupBy("business_id", "sample").agg(F.min(value).alias("value"))


def weighted_overlap(pairs: DataFrame, r: DataFrame) -> DataFrame:
    """Exact weighted Jaccard ``similarity`` of the given (business_id_1, business_id_2) pairs.

    A pair is expanded by the raters of the business that has fewer, and looked up in the other.
    """
    sizes = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    sized = pairs.select("business_id_1", "business_id_2")
    for i in (1, 2):
        sized = sized.join(sizes.select(*[F.col(c).alias(f"{c}_{i}") for c in sizes.columns]), f"business_id_{i}")
    fewer = F.col("n_1") <= F.col("n_2")
    ids = [F.col("business_id_1"), F.col("business_id_2")]
    sided = sized.withColumns({"near": F.when(fewer, ids[0]).otherwise(ids[1]), "far": F.when(fewer, ids[1]).otherwise(ids[0])})
    near = r.select(F.col("business_id").alias("near"), "user_id", F.col("stars").alias("near_stars"))
    far = r.select(F.col("business_id").alias("far"), "user_id", F.col("stars").alias("far_stars"))
    both = sided.join(near, "near").join(far, ["far", "user_id"]).groupBy("business_id_1", "business_id_2", "total_1", "total_2")
    smaller = F.sum(F.least("near_stars", "far_stars"))
    found = both.agg(smaller.alias("smaller"))
    return found.select("business_id_1", "business_id_2", (F.col("smaller") / (F.col("total_1") + F.col("total_2") - F.col("smaller"))).alias("similarity"))


def similar_businesses_by_rating(r: DataFrame, threshold: float = THRESHOLD, samples: int = SAMPLES, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs with a weighted Jaccard similarity of at least ``threshold``.  Every pair returned is
    exact; a few in a thousand of those at the threshold can be missing."""
    band = F.floor(F.col("sample") / rows).alias("band")
    ordered = F.array_sort(F.collect_list(F.struct("sample", "value")))
    bands = weighted_samples(r, samples).groupBy("business_id", band).agg(F.xxhash64(ordered).alias("band_key"))
    candidates = materialize(lsh_candidate_pairs(bands), "rated-alike")
    return weighted_overlap(candidates, r).where(F.col("similarity") >= threshold)


SIMILAR_BUSINESSES_BY_RATING_SQL = f"""
WITH totals AS (SELECT *, sum(stars) OVER (PARTITION BY business_id) AS total FROM ({EFFECTIVE_RATINGS_SQL}) r)
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2,
       sum(least(a.stars, b.stars)) / (any_value(a.total) + any_value(b.total) - sum(least(a.stars, b.stars))) AS similarity
FROM totals a
JOIN totals b
  ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id HAVING similarity >= 0.5
"""
