"""Declared schemas of the input tables.  Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("review_ts", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Ratings after ingest: the same columns with ``stars`` parsed to a double.
CLEAN_RATINGS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_ts", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RATING_REQUESTS = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

REVIEWERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("member_since", T.TimestampType()),
    T.StructField("elite_years", T.ArrayType(T.IntegerType())),
])

# The six attribute keys a business profile may carry, in their published order.
ATTRIBUTE_KEYS = ["BusinessAcceptsCreditCards", "GoodForKids", "HasTV", "OutdoorSeating", "WiFi", "RestaurantsPriceRange2"]
ATTRIBUTES = T.StructType([T.StructField(k, T.StringType()) for k in ATTRIBUTE_KEYS])

# Profile columns of a business, without the id and the snapshot time.
BUSINESS_PROFILE_FIELDS = [
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("categories", T.StringType()),
]
BUSINESS_PROFILE_COLUMNS = [f.name for f in BUSINESS_PROFILE_FIELDS]

BUSINESSES = T.StructType(
    [T.StructField("business_id", T.StringType())]
    + BUSINESS_PROFILE_FIELDS
    + [T.StructField("updated_at", T.TimestampType())]
)

BUSINESS_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "ratings": RATINGS,
    "rating_requests": RATING_REQUESTS,
    "reviewers": REVIEWERS,
    "businesses": BUSINESSES,
    "business_feed": BUSINESS_FEED,
}
