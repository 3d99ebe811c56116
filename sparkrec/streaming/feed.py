"""Streaming application of the business profile feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrec.operators.profiles import applied_changes, latest_changes, merge_latest_changes
from sparkrec.sources.feed import parse_business_feed, quarantined_business_feed
from sparkrec.streaming.tables import read_batches, read_latest, write_batch

FEED_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def start_feed_upsert(feed_stream: DataFrame, snapshot: DataFrame, out: str, quarantine_out: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Merge the feed into the profile table by business_id as lines arrive.

    Changes are filtered against the (static) snapshot with a stream-static join,
    then folded by a streaming aggregation that keeps, per business and column, the
    latest (received_at, feed_id) change naming it.  Out-of-order and repeated lines
    need no special handling: the fold is a max.  Each batch upserts the businesses it
    touched; bad lines go to the quarantine side sink.
    """
    snap = snapshot.dropDuplicates(["business_id"])
    latest = latest_changes(applied_changes(snap, parse_business_feed(feed_stream, dedupe=False)))
    bad = quarantined_business_feed(feed_stream, dedupe=False)

    def start(df, mode, path, name, ck):
        w = df.writeStream.outputMode(mode).option("checkpointLocation", ck).queryName(name)
        w = w.foreachBatch(lambda b, bid: write_batch(b, path, bid))
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")).start()

    return [
        start(latest, "update", out, "feed_upsert", checkpoint + "/upsert"),
        start(bad, "append", quarantine_out, "feed_quarantine", checkpoint + "/quarantine"),
    ]


def read_profiles(spark: SparkSession, snapshot: DataFrame, out: str, latest_schema: T.StructType) -> DataFrame:
    """The profile table: the snapshot overlaid with the latest folded changes."""
    latest = read_latest(spark, out, latest_schema, ["business_id"])
    return merge_latest_changes(snapshot.dropDuplicates(["business_id"]), latest)


def read_feed_quarantine(spark: SparkSession, quarantine_out: str) -> DataFrame:
    return read_batches(spark, quarantine_out, FEED_QUARANTINE_SCHEMA).drop("batch_id").dropDuplicates(["feed_id"])


def latest_changes_schema(snapshot: DataFrame, feed_batch: DataFrame) -> T.StructType:
    """Schema of the folded-change rows (derived from the batch plan, no data read)."""
    snap = snapshot.dropDuplicates(["business_id"])
    return latest_changes(applied_changes(snap, parse_business_feed(feed_batch, dedupe=False))).schema


def profile_columns(df: DataFrame) -> DataFrame:
    """The columns the streaming profile table publishes."""
    return df.select("business_id", "name", "stars", "review_count", "is_open", "categories", "updated_at").where(
        F.col("business_id").isNotNull()
    )
