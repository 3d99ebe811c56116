"""Score rating requests as they arrive, against fixed training ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkrec.operators.neighborhood import ITEM, weighted_average_cf
from sparkrec.operators.ratings import RatingTables, rating_tables
from sparkrec.streaming.tables import read_batches, write_batch

PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])


def start_request_scoring(requests_stream: DataFrame, r: DataFrame | RatingTables, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each micro-batch of requests is scored by the weighted-average item CF.

    ``r`` (the current ratings) should be materialised once - a table or a reliable
    checkpoint - since every batch joins against it.  A batch's predictions are
    written to its own partition, so a replay after a failure overwrites rather than
    repeats, and the checkpoint makes a restart resume after the last committed batch.
    """

    rated = r if isinstance(r, RatingTables) else rating_tables(r, shared=True)

    def sink(batch: DataFrame, bid: int) -> None:
        write_batch(weighted_average_cf(batch, rated, ITEM), out, bid)

    w = requests_stream.writeStream.option("checkpointLocation", checkpoint).queryName("request_scoring").foreachBatch(sink)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")).start()


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, PREDICTION_SCHEMA).drop("batch_id").dropDuplicates(["request_seq"])
