"""Approximate aggregates for the largest groups: HyperLogLog, quantile sketches, top-k.

Per-group state is bounded (a sketch), so the hottest business costs no more memory
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A sketch has 2^14 registers: a standard error of 0.8% for large counts, less for small ones.
SKETCH_BITS = 14
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_raters(pairs: DataFrame) -> DataFrame:
    """Distinct raters per business from one HyperLogLog sketch each, merged map-side."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    return pairs.groupBy("business_id").agg(estimate.cast("bigint").alias("n_raters_estimate"))


def approx_rating_quantiles(r: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("stars", [0.5, 0.9], accuracy)
    return r.groupBy("business_id").agg(q.alias("q")).select(
        "business_id", F.col("q")[0].alias("median_stars"), F.col("q")[1].alias("p90_stars")
    )


def approx_top_businesses(ratings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` businesses with the most reviews; ``ratings`` has one row per review.

    The final top ``n`` is a take-ordered (per-partition top ``n``, then a merge).
    """
    counts = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("count_estimate"))
    top = counts.orderBy(F.col("count_estimate").desc(), F.col("business_id")).limit(n)
    w = Window.orderBy(F.col("count_estimate").desc(), F.col("business_id"))
    return top.select("business_id", "count_estimate", F.row_number().over(w).cast("int").alias("rank"))
