import pytest
from pyspark.sql import types as T

from sparkrec.functions.expressions import clamp, reset_outside


def test_range_guards(spark):
    df = spark.createDataFrame([(0.99,), (1.0,), (5.0,), (5.01,), (None,)], "x double")
    got = [(r.r, r.c) for r in df.select(reset_outside("x").alias("r"), clamp("x").alias("c")).collect()]
    assert got == [(2.5, 1.0), (1.0, 1.0), (5.0, 5.0), (2.5, 5.0), (None, None)]


def test_exclude_self_option(spark):
    from sparkrec.operators.neighborhood import weighted_average_cf
    from sparkrec.operators.ratings import effective_ratings
    from sparkrec.sources.ratings_ingest import valid_rating_rows
    from tests import helpers

    r = effective_ratings(valid_rating_rows(helpers.ratings(spark, helpers.SMALL_MATRIX)))
    q = helpers.requests(spark, [("u2", "A")])  # u2 already rated A with 3
    with_self = weighted_average_cf(q, r).first().prediction
    without = weighted_average_cf(q, r, exclude_self=True).first().prediction
    assert with_self == pytest.approx((3 + 2 * 0.948683) / 1.948683, abs=1e-6)
    assert without == pytest.approx(2.0)
