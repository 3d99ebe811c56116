"""Business profile feed jobs: parse, quarantine, upsert and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import categories
from sparkrec.operators import profiles as ops
from sparkrec.plans.common import training_ratings
from sparkrec.sources import feed
from sparkrec.sources.tables import read_business_feed, read_businesses


def parse_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows of the well-formed feed lines."""
    return feed.parse_business_feed(read_business_feed(spark, data_dir))


def quarantined_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not well-formed changes, with the reason."""
    return feed.quarantined_business_feed(read_business_feed(spark, data_dir))


def upsert_business_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current profiles.  With ``output_dir``: writes ``business_profiles`` (replacing the
    previous table) and the feed quarantine beside it."""
    raw_feed = read_business_feed(spark, data_dir)
    out = ops.upsert_business_profiles(read_businesses(spark, data_dir), feed.parse_business_feed(raw_feed))
    if output_dir:
        base = output_dir.rstrip("/")
        out.write.mode("overwrite").parquet(f"{base}/business_profiles")
        feed.quarantined_business_feed(raw_feed).write.mode("overwrite").parquet(f"{base}/quarantined_business_feed")
        return spark.read.parquet(f"{base}/business_profiles")
    return out


def business_profile_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Version history.  With ``output_dir``: writes ``business_profile_versions`` beside
    the current ``business_profiles`` table."""
    businesses = read_businesses(spark, data_dir)
    changes = feed.parse_business_feed(read_business_feed(spark, data_dir))
    out = ops.business_profile_versions(businesses, changes)
    if output_dir:
        base = output_dir.rstrip("/")
        ops.upsert_business_profiles(businesses, changes).write.mode("overwrite").parquet(f"{base}/business_profiles")
        out.write.mode("overwrite").parquet(f"{base}/business_profile_versions")
        return spark.read.parquet(f"{base}/business_profile_versions")
    return out


def category_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, ratings and mean stars of each category in each city, from current profiles."""
    return categories.category_city_summary(upsert_business_profiles(spark, data_dir), training_ratings(spark, data_dir))


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of raters that any two categories share."""
    return categories.category_audience_overlap(read_businesses(spark, data_dir), training_ratings(spark, data_dir))
