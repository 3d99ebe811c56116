import pytest
from pyspark.sql import functions as F

from sparkrec.operators.ratings import effective_ratings
from sparkrec.sources import ratings_ingest as ri
from sparkrec.sources.tables import read_ratings
from tests import helpers
from tests.oracle import assert_matches


def test_stars_validation_and_reasons(spark):
    # Made-up raw rows covering every validation outcome.
    rows = [
        ("u", "b1", "4"), ("u", "b2", " 4.0"), ("u", "b3", "4.0\r"), ("u", "b4", "\t5.0\n"),
        ("u", "b5", "NaN"), ("u", "b6", "4,0"), ("u", "b7", "-1.0"), ("u", "b8", "0.0"),
        ("u", "b9", "6.0"), ("u", "b10", ""), ("u", "b11", None), ("u", "b12", "45"),
        (None, "b13", "3"), ("", "b14", "3"), ("u", None, "3"), ("u", "", "3"), ("u", "b17", "stars"),
        ("u", "b18", "1"), ("u", "b19", "5.00"), ("u", "b20", ".5"), ("u", "b21", "3."),
    ]
    raw = helpers.ratings(spark, rows)
    clean = {r.business_id: r.stars for r in ri.ingest_ratings(raw).collect()}
    assert clean == {"b1": 4.0, "b2": 4.0, "b3": 4.0, "b4": 5.0, "b18": 1.0, "b19": 5.0}
    reasons = {r.business_id: r.reason for r in ri.quarantined_ratings(raw).collect()}
    assert reasons["b5"] == reasons["b6"] == reasons["b7"] == reasons["b10"] == reasons["b11"] == "bad_stars"
    assert reasons["b8"] == reasons["b9"] == reasons["b12"] == "out_of_range"
    assert reasons["b13"] == reasons["b14"] == "missing_user"
    assert reasons[None] == reasons[""] == "missing_business"
    assert reasons["b17"] == reasons["b20"] == reasons["b21"] == "bad_stars"
    report = {r.outcome: (r.n_rows, r.n_reviews) for r in ri.rating_validation_report(raw).collect()}
    assert sum(v[0] for v in report.values()) == len(rows)
    assert set(report) == set(ri.OUTCOMES)


def test_redelivered_copies_collapse_and_ids_are_exact(spark):
    t = helpers.ts(1)
    rows = [
        ("u1", "b", "4", t, t, "same"), ("u1", "b", "4", t, t, "same"), ("u1", "b", "4", t, t, "same"),
        ("U1", "b", "2", t, t, "other"), (" u1", "b", "3", t, t, "third"),
    ]
    clean = ri.ingest_ratings(helpers.ratings(spark, rows))
    assert clean.count() == 3
    assert {r.user_id for r in clean.collect()} == {"u1", "U1", " u1"}


def test_kept_review_ordering(spark):
    t = helpers.ts
    rows = [
        ("u", "a", "1", None, t(9), "r1"),       # null review_ts counts as earliest
        ("u", "a", "2", t(1), t(2), "r2"),
        ("u", "b", "3", t(5), t(6), "r3"),       # same review_ts: later loaded_at wins
        ("u", "b", "4", t(5), t(7), "r4"),
        ("u", "c", "5", t(5), t(7), "r5"),       # full tie: greater review_id wins
        ("u", "c", "1", t(5), t(7), "r6"),
        ("u", "d", "2", None, t(1), "r7"),
        ("u", "d", "3", None, t(2), "r8"),       # both null: later loaded_at wins
    ]
    r = {(x.business_id): (x.review_id, x.n_reviews) for x in effective_ratings(ri.valid_rating_rows(helpers.ratings(spark, rows))).collect()}
    assert r == {"a": ("r2", 2), "b": ("r4", 2), "c": ("r6", 2), "d": ("r8", 2)}


@pytest.mark.parametrize("name", ["ingest", "quarantine", "report", "effective"])
def test_matches_reference_sql(spark, sf001, name):
    from sparkrec.operators import ratings as ro

    raw = read_ratings(spark, sf001)
    cases = {
        "ingest": (ri.ingest_ratings(raw), ri.INGEST_RATINGS_SQL, ["review_id"]),
        "quarantine": (ri.quarantined_ratings(raw), ri.QUARANTINED_RATINGS_SQL, ["review_id"]),
        "report": (ri.rating_validation_report(raw), ri.RATING_VALIDATION_REPORT_SQL, ["outcome"]),
        "effective": (ro.effective_ratings(ri.valid_rating_rows(raw)), ro.EFFECTIVE_RATINGS_SQL, ["user_id", "business_id"]),
    }
    df, sql, key = cases[name]
    assert assert_matches(df, sql, sf001, key) > 0


def test_ingest_write_replaces_output(spark, sf0001, tmp_path):
    from sparkrec.plans.ratings import ingest_ratings

    out = str(tmp_path / "ingest")
    first = ingest_ratings(spark, sf0001, out).count()
    second = ingest_ratings(spark, sf0001, out).count()
    assert first == second > 0
    quarantine = spark.read.parquet(out + "/quarantined_ratings")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
