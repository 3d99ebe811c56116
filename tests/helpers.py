"""Builders for small input tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkrec.sources.schemas import BUSINESS_FEED, BUSINESSES, RATING_REQUESTS, RATINGS, REVIEWERS

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def ts(days: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def ratings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows (user, business, stars[, review_ts, loaded_at, review_id]); stars as text."""
    out = []
    for i, row in enumerate(rows):
        user, business, stars = row[:3]
        review_ts = row[3] if len(row) > 3 else ts(i)
        loaded_at = row[4] if len(row) > 4 else (review_ts or ts(i)) + dt.timedelta(hours=1)
        review_id = row[5] if len(row) > 5 else f"r{i:04d}"
        out.append((review_id, user, business, None if stars is None else str(stars), review_ts, loaded_at))
    return spark.createDataFrame(out, RATINGS)


def requests(spark: SparkSession, pairs: list[tuple]) -> DataFrame:
    rows = [(i, p[0], p[1], p[2] if len(p) > 2 else None) for i, p in enumerate(pairs)]
    return spark.createDataFrame(rows, RATING_REQUESTS)


def reviewers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows (user_id, review_count, average_stars)."""
    full = [(u, "name", rc, avg, 0, 0, T0, []) for u, rc, avg in rows]
    return spark.createDataFrame(full, REVIEWERS)


def businesses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = BUSINESSES.fieldNames()
    defaults = {"name": "n", "city": "c", "state": "s", "updated_at": T0}
    return spark.createDataFrame([tuple({**defaults, **r}.get(c) for c in cols) for r in rows], BUSINESSES)


def feed(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    """Rows (feed_id, received_at, line)."""
    return spark.createDataFrame(lines, BUSINESS_FEED)


# The small rating matrix of the worked examples: users u1..u6, businesses A..E.
SMALL_MATRIX = [
    ("u1", "A", 5), ("u1", "B", 5), ("u1", "C", 1),
    ("u2", "A", 3), ("u2", "B", 2), ("u2", "C", 5),
    ("u3", "A", 4), ("u3", "D", 3),
    ("u4", "B", 2), ("u4", "C", 3), ("u4", "D", 5), ("u4", "E", 1),
    ("u5", "C", 3),
    ("u6", "E", 3),
]
