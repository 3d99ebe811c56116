"""Hard negatives for contrastive training: for an anchor and each of its positives, the
best-scoring rows of other labels within a window below the positive's score.

An anchor's windows overlap.  Their upper limits cut the scores into slots that don't: a score
belongs to the lowest window it still fits under.  Every task keeps only the best few rows of
each slot, and so does the merge of the tasks.  The best rows under an upper limit are then the
best of its slot and all slots below.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.session import materialize, run_dir

POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of the positive.
LEAST_PERCENT = 30
MOST_PERCENT = 90
# Anchors that all rows are scored against at once, and rows scored at once.
ANCHOR_BLOCK = 2048
ROW_BLOCK = 512
# With components up to here, ninety times a score of 1,024 of them fits 64 bits.
LARGEST = 1 << 23
LOWEST = -(1 << 62)


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _first(key: np.ndarray, score: np.ndarray, id_: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores of each key, ties to the smaller id, in order."""
    order = np.lexsort((id_, -score, key))
    ranked = key[order]
    start = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
    place = np.arange(len(ranked)) - np.maximum.accumulate(np.where(start, np.arange(len(ranked)), 0))
    return order[place < k]


def _best(rows: DataFrame, anchors: Anchors, high: np.ndarray, low: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot: anchor_id, slot, vec_id, score.  Slot ``i`` of
    an anchor holds the scores from ``low[i]`` to ``high[i]``."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, high, low))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, high, low = shared.value
        low, n = low.copy(), len(anchors.ids)
        biggest = int(abs(anchors.vectors).max())
        kept = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                x = part.column("vector").flatten().to_numpy().reshape(len(ids), -1)
                # Whole numbers below 2^53 are exact in double precision, and much faster.
                exact = biggest * int(abs(x).max()) * x.shape[1] < 1 << 53
                scores = (x.astype(float) @ anchors.vectors.T.astype(float)).astype(np.int64) if exact else x @ anchors.vectors.T
                fits = (labels[:, None] == anchors.labels) == same_label
                fits &= ids[:, None] != anchors.ids
                new = [kept]
                for slot in range(len(high)):
                    row, anchor = np.nonzero(fits & (scores <= high[slot]) & (scores >= low[slot]))
                    new.append([slot * n + anchor, scores[row, anchor], ids[row]])
                key, score, id_ = (np.concatenate(c) for c in zip(*new))
                best = _first(key, score, id_, k)
                kept = [key[best], score[best], id_[best]]
                # Where a slot is full, only scores from its last one on matter.
                full = np.flatnonzero(kept[0][k - 1 :] == kept[0][: len(best) - k + 1]) + k - 1
                low.reshape(-1)[kept[0][full]] = kept[1][full]
        key, score, id_ = kept
        yield pa.record_batch({"anchor_id": anchors.ids[key % n], "slot": (key // n).astype(np.int32), "vec_id": id_, "score": score})

    found = rows.mapInArrow(run, "anchor_id long, slot int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def _mine(rows: DataFrame, anchors: Anchors, positives: int, negatives: int) -> DataFrame:
    spark, n = rows.sparkSession, len(anchors.ids)
    any_score = np.full((1, n), LOWEST)
    near = materialize(_best(rows, anchors, -any_score, any_score, True, positives), "positives")
    # At most ``positives`` rows per anchor of the block.
    known = near.toArrow()
    order = np.argsort(anchors.ids)
    anchor = order[np.searchsorted(anchors.ids[order], known["anchor_id"].to_numpy())]
    slot, score = known["place"].to_numpy() - 1, known["score"].to_numpy()
    high, least = np.full((positives, n), LOWEST), np.full((positives, n), -LOWEST)
    high[slot, anchor] = MOST_PERCENT * score // 100
    least[slot, anchor] = -(-LEAST_PERCENT * score // 100)
    # A slot ends above the next window's upper limit, the last one at the lowest lower limit.
    below = np.append(high[1:] + 1, np.full((1, n), LOWEST), axis=0)
    slots = _best(rows, anchors, high, np.maximum(below, least.min(axis=0)), False, negatives)

    windows = near.select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("place") - 1).alias("window")
    )
    fits = (F.col("slot") >= F.col("window")) & (F.col("score") * 100 >= F.col("positive_score") * LEAST_PERCENT)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    merged = slots.join(windows, "anchor_id").where(fits).withColumn("rank", rank).where(F.col("rank") <= negatives)
    return merged.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``rows`` has vec_id (long), label (whole number) and vector (array<long>); other columns are
    ignored.  The score is the inner product.  An anchor's positives are the ``positives`` best
    other rows of its label; a positive's negatives are the best ``negatives`` rows of other
    labels that score 30 to 90 percent of it.  Ties go to the smaller vec_id.

    Rows with a null, and with a component beyond 2^23, take no part.  Shorter vectors are filled
    with zeros.  Repeated rows count each time, but a repeated anchor is one anchor and never
    meets its own vec_id.  An empty table gives an empty one.
    """
    spark = rows.sparkSession
    usable = rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector").dropna()
    usable = usable.where("size(vector) > 0").where(F.forall("vector", lambda x: F.abs(x) <= LARGEST))
    size = usable.select(F.max(F.size("vector"))).scalar()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), (size - F.size("vector")).cast("int")))
    table = materialize(usable.select("vec_id", "label", filled.alias("vector")), "labelled-vectors")
    asked = table.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    blocks = -(-asked.count() // ANCHOR_BLOCK)
    path = run_dir(spark, "hard-negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(path)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(part):
            vectors = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
            anchors = Anchors(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors)
            _mine(table, anchors, positives, negatives).write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)
