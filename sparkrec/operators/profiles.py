"""Profile tables: repeated ids, coverage of rated ids, and applying the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.operators.ratings import EFFECTIVE_RATINGS_SQL
from sparkrec.sources.feed import PARSE_BUSINESS_FEED_SQL
from sparkrec.sources.schemas import BUSINESS_PROFILE_COLUMNS


def duplicate_ids(df: DataFrame, key: str, source: str) -> DataFrame:
    """Ids occurring in more than one row, with the row count and whether all copies agree.

    Copies agree when the whole rows are equal, nulls counting as equal (grouping
    semantics).  Rows are first collapsed per (id, full row) on the map side, so a
    heavily repeated id never ships all its copies.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    per_version = df.groupBy(key, row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(key)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_versions"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(source).alias("source"),
            F.col(key).alias("id"),
            F.col("copies").cast("bigint"),
            (F.col("_versions") == 1).alias("identical"),
        )
    )


def duplicate_profiles(reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    return duplicate_ids(reviewers, "user_id", "reviewers").unionByName(
        duplicate_ids(businesses, "business_id", "businesses")
    )


def id_coverage(rated: DataFrame, profiled: DataFrame, side: str) -> DataFrame:
    """One row of coverage counts from two single-column id tables (one full outer join)."""
    r = rated.distinct().select(F.col(rated.columns[0]).alias("id"), F.lit(True).alias("in_r"))
    p = profiled.distinct().select(F.col(profiled.columns[0]).alias("id"), F.lit(True).alias("in_p"))
    j = r.join(p, "id", "full")
    return j.agg(
        F.lit(side).alias("side"),
        F.count("in_r").alias("n_rated"),
        F.count("in_p").alias("n_profiles"),
        F.count(F.when(F.col("in_r") & F.col("in_p").isNull(), F.lit(1))).alias("n_rated_without_profile"),
        F.count(F.when(F.col("in_p") & F.col("in_r").isNull(), F.lit(1))).alias("n_profiled_without_rating"),
    )


def profile_coverage(r: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    return id_coverage(r.select("user_id"), reviewers.select("user_id"), "user").unionByName(
        id_coverage(r.select("business_id"), businesses.select("business_id"), "business")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_PROFILES_SQL = """
SELECT 'reviewers' AS source, user_id AS id, count(*) AS copies, count(DISTINCT r) = 1 AS identical
FROM reviewers r GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'businesses', business_id, count(*), count(DISTINCT b) = 1
FROM businesses b GROUP BY business_id HAVING count(*) > 1
"""

PROFILE_COVERAGE_SQL = f"""
WITH r AS ({EFFECTIVE_RATINGS_SQL}),
ru AS (SELECT DISTINCT user_id AS id FROM r), pu AS (SELECT DISTINCT user_id AS id FROM reviewers),
rb AS (SELECT DISTINCT business_id AS id FROM r), pb AS (SELECT DISTINCT business_id AS id FROM businesses)
SELECT 'user' AS side, (SELECT count(*) FROM ru) AS n_rated, (SELECT count(*) FROM pu) AS n_profiles,
       (SELECT count(*) FROM ru WHERE id NOT IN (SELECT id FROM pu)) AS n_rated_without_profile,
       (SELECT count(*) FROM pu WHERE id NOT IN (SELECT id FROM ru)) AS n_profiled_without_rating
UNION ALL
SELECT 'business', (SELECT count(*) FROM rb), (SELECT count(*) FROM pb),
       (SELECT count(*) FROM rb WHERE id NOT IN (SELECT id FROM pb)),
       (SELECT count(*) FROM pb WHERE id NOT IN (SELECT id FROM rb))
"""


# ---------------------------------------------------------------- profile changes


def applied_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that apply: the business has no snapshot row, or the change is newer.

    ``snapshot`` must be one row per business_id.
    """
    times = snapshot.select("business_id", F.col("updated_at").alias("_snap_at"))
    return (
        changes.join(times, "business_id", "left")
        .where(F.col("_snap_at").isNull() | (F.col("received_at") > F.col("_snap_at")))
        .drop("_snap_at")
    )


def upsert_business_profiles(businesses: DataFrame, changes: DataFrame) -> DataFrame:
    """Current profile of every business after applying the parsed changes.

    Each column of a business ends with the value of the *last* applied change that
    names it (by received_at, then feed_id), else its snapshot value.  That is one
    grouped aggregate per business - a ``max`` of (order, value) per column - so the
    result does not depend on arrival order, a rerun with the same feed is a no-op,
    and no business's change list is ever sorted in one task.
    """
    snapshot = businesses.dropDuplicates(["business_id"])
    return merge_latest_changes(snapshot, latest_changes(applied_changes(snapshot, changes)))


def latest_changes(applied: DataFrame) -> DataFrame:
    """Per business and column, the (order, value) of the last change naming the column.

    A plain grouped ``max`` per column: commutative and idempotent, so it also runs as
    a streaming aggregation whose state is one row per business.
    """
    order = F.struct(F.col("received_at"), F.col("feed_id"))
    aggs = [F.max("received_at").alias("_updated_at")]
    for c in BUSINESS_PROFILE_COLUMNS:
        named = F.array_contains("keys_present", c)
        aggs.append(F.max(F.when(named, F.struct(order.alias("o"), F.struct(F.col(c).alias("v")).alias("w")))).alias(f"_{c}"))
    return applied.groupBy("business_id").agg(*aggs)


def merge_latest_changes(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Overlay the per-column latest changes on the snapshot (new businesses inserted)."""
    merged = snapshot.join(latest, "business_id", "full")
    cols = [
        F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.w.v")).otherwise(snapshot[c]).alias(c)
        for c in BUSINESS_PROFILE_COLUMNS
    ]
    return merged.select(
        "business_id", *cols, F.coalesce(F.col("_updated_at"), snapshot["updated_at"]).alias("updated_at")
    )


VERSION_COLUMNS = ["name", "stars", "review_count", "is_open", "categories"]


def business_profile_versions(businesses: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated versions: the snapshot row, then one per applied change.

    A version's column value is the last value named up to and including it, found by
    a running ``last(..., ignorenulls)`` over values wrapped in a struct (so a named
    null is still a value).  The window is per business: its history is one ordered
    sequence by nature.
    """
    snapshot = businesses.dropDuplicates(["business_id"])
    applied = applied_changes(snapshot, changes)
    snap_rows = snapshot.select(
        "business_id",
        F.lit(0).alias("_kind"),
        F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("bigint").alias("feed_id"),
        *[F.struct(F.col(c).alias("v")).alias(f"_{c}") for c in VERSION_COLUMNS],
    )
    change_rows = applied.select(
        "business_id",
        F.lit(1).alias("_kind"),
        F.col("received_at").alias("valid_from"),
        "feed_id",
        *[F.when(F.array_contains("keys_present", c), F.struct(F.col(c).alias("v"))).alias(f"_{c}") for c in VERSION_COLUMNS],
    )
    rows = snap_rows.unionByName(change_rows)
    w = Window.partitionBy("business_id").orderBy("_kind", "valid_from", "feed_id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "business_id",
        F.row_number().over(w).cast("int").alias("version"),
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        "feed_id",
        *[F.last(f"_{c}", ignorenulls=True).over(running)["v"].alias(c) for c in VERSION_COLUMNS],
    )


_APPLIED_SQL = f"""
s AS (SELECT DISTINCT ON (business_id) * FROM businesses),
c AS ({PARSE_BUSINESS_FEED_SQL}),
a AS (SELECT c.* FROM c LEFT JOIN s USING (business_id) WHERE s.updated_at IS NULL OR c.received_at > s.updated_at)
"""

UPSERT_BUSINESS_PROFILES_SQL = (
    f"WITH {_APPLIED_SQL}, g AS (SELECT business_id, max(received_at) AS upd, "
    + ", ".join(
        f"max((received_at, feed_id)) FILTER (WHERE list_contains(keys_present, '{c}')) AS o_{c}, "
        f"arg_max_null({c}, (received_at, feed_id)) FILTER (WHERE list_contains(keys_present, '{c}')) AS v_{c}"
        for c in BUSINESS_PROFILE_COLUMNS
    )
    + " FROM a GROUP BY business_id)\nSELECT coalesce(s.business_id, g.business_id) AS business_id, "
    + ", ".join(f"CASE WHEN g.o_{c} IS NOT NULL THEN g.v_{c} ELSE s.{c} END AS {c}" for c in BUSINESS_PROFILE_COLUMNS)
    + ", coalesce(g.upd, s.updated_at) AS updated_at\nFROM s FULL OUTER JOIN g ON s.business_id = g.business_id"
)

BUSINESS_PROFILE_VERSIONS_SQL = (
    f"WITH {_APPLIED_SQL}, v AS (SELECT business_id, 0 AS kind, updated_at AS valid_from, CAST(NULL AS BIGINT) AS feed_id, "
    + ", ".join(f"{{'v': {c}}} AS w_{c}" for c in VERSION_COLUMNS)
    + " FROM s UNION ALL SELECT business_id, 1, received_at, feed_id, "
    + ", ".join(f"CASE WHEN list_contains(keys_present, '{c}') THEN {{'v': {c}}} END" for c in VERSION_COLUMNS)
    + " FROM a)\nSELECT business_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, "
    + "lead(valid_from) OVER w AS valid_to, feed_id, "
    + ", ".join(
        f"(last_value(w_{c} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).v AS {c}"
        for c in VERSION_COLUMNS
    )
    + "\nFROM v WINDOW w AS (PARTITION BY business_id ORDER BY kind, valid_from, feed_id)"
)
