import json

import pytest
from sparkrec.operators import profiles as prof
from sparkrec.sources import feed
from tests import helpers


def _line(**kw):
    return json.dumps(kw)


def test_feed_parsing_types_and_reasons(spark):
    t = helpers.ts
    # Made-up feed lines, including malformed ones.
    lines = [
        (1, t(1), _line(business_id="A", stars="4.5", name="Café", review_count=3, is_open=1.0, latitude=1, attributes={"HasTV": "True", "WiFi": 3})),
        (2, t(2), '{"business_id": "B", "name": null, "hours": {"Mon": "9-5"}}'),
        (3, t(3), ""),
        (4, t(4), "null"),
        (5, t(5), "[]"),
        (6, t(6), '{"business_id": "C", "name": "trunc'),
        (7, t(7), "{}"),
        (8, t(8), '{"business_id": ""}'),
        (9, t(9), '{"business_id": 12}'),
        (9, t(9), '{"business_id": 12}'),
        (10, t(10), '{"business_id": "D", "name": "D\\u00fcsseldorf", "stars": 3e0}'),
    ]
    f = helpers.feed(spark, lines)
    parsed = {r.feed_id: r for r in feed.parse_business_feed(f).collect()}
    assert set(parsed) == {1, 2, 10}
    a = parsed[1]
    assert a.stars is None and a.name == "Café" and a.review_count == 3 and a.is_open is None and a.latitude == 1.0
    assert a.attributes.HasTV == "True" and a.attributes.WiFi is None
    assert a.keys_present == ["attributes", "latitude", "name", "review_count"]
    assert parsed[2].keys_present == ["name"] and parsed[2].name is None
    assert parsed[10].name == "Düsseldorf" and parsed[10].stars == 3.0
    reasons = {r.feed_id: r.reason for r in feed.quarantined_business_feed(f).collect()}
    assert reasons == {3: "not_json", 4: "not_object", 5: "not_object", 6: "not_json", 7: "missing_business_id", 8: "missing_business_id", 9: "missing_business_id"}


def test_upsert_laws(spark):
    t = helpers.ts
    snap = helpers.businesses(spark, [
        {"business_id": "A", "name": "old", "stars": 3.0, "updated_at": t(5)},
        {"business_id": "B", "name": "keep", "stars": 2.0, "updated_at": t(0)},
    ])
    lines = [
        (1, t(4), _line(business_id="A", name="too old")),          # skipped: snapshot is newer
        (2, t(7), _line(business_id="A", stars=4.5)),
        (3, t(6), _line(business_id="A", name="mid", stars=1.0)),   # arrives later but is older
        (4, t(8), _line(business_id="N", name="new")),
        (5, t(9), _line(business_id="A", name=None)),               # a named null is a value
    ]
    f = helpers.feed(spark, lines)
    cur = {r.business_id: r for r in prof.upsert_business_profiles(snap, feed.parse_business_feed(f)).collect()}
    assert cur["A"].name is None and cur["A"].stars == 4.5 and cur["A"].updated_at == t(9)
    assert cur["B"].name == "keep" and cur["B"].updated_at == t(0)
    assert cur["N"].name == "new" and cur["N"].stars is None
    twice = prof.upsert_business_profiles(snap, feed.parse_business_feed(f.unionByName(f)))
    reordered = prof.upsert_business_profiles(snap, feed.parse_business_feed(helpers.feed(spark, list(reversed(lines)))))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, cur.values())) == sorted(map(tuple, reordered.collect()))
    versions = prof.business_profile_versions(snap, feed.parse_business_feed(f)).orderBy("business_id", "version").collect()
    a = [v for v in versions if v.business_id == "A"]
    assert [v.name for v in a] == ["old", "mid", "mid", None]
    assert [v.stars for v in a] == [3.0, 1.0, 4.5, 4.5]
    assert a[0].valid_to == a[1].valid_from and a[-1].valid_to is None and a[0].feed_id is None


def test_a_line_is_exactly_one_object(spark):
    # Malformed lines made up for the test.
    lines = ['{"business_id":"A"} trailing', '{"business_id":"A"}{"business_id":"B"}', '{"business_id":"A"},{"business_id":"B"}', "null", "", '{"business_id":"A"}']
    lines += ['{"business_id":"A"}] x', '{"business_id":"A"}} x', '{"business_id":"A","hours":{"Mon":1,"Mon":2}}', '{"business_id":"","business_id":"B"}']
    from sparkrec.sources.feed import classify_feed

    table = spark.createDataFrame(list(enumerate(lines)), "feed_id long, line string")
    got = [r.reason for r in classify_feed(table).orderBy("feed_id").collect()]
    assert got == ["not_json", "not_json", "not_json", "not_object", "not_json", None, "not_json", "not_json", None, None]
