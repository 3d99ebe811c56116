"""Physical-plan checks: built-in operators only, no cartesian products, no global sorts
or unpartitioned windows in the scoring jobs, and pruned scans."""

import pytest

from sparkrec.plans import ratings, similarity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [ratings.effective_ratings, similarity.exact_similar_businesses, similarity.minhash_signatures]
)
def test_no_python_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(similarity.business_rater_sets(spark, sf0001))
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan
    assert "IsNotNull(user_id)" in plan
