"""Exact top-k inner-product search by distributed histogram selection.

All candidates are scored against a block of queries, and each query's scores are counted
in a histogram over all tasks.  The bin that holds the k-th highest score becomes the range
of the next, finer histogram, until a bin is one score wide.  A last pass returns what
reaches that score.  Scores are never stored, sorted or gathered as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.text import read_table
from sparkrec.session import materialize, run_dir

BINS = 1024
# Queries that are scored at once, and candidates that a task scores at once.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 1024
TOP = 5
# Whole numbers up to here are exact in double precision.
EXACT = float(1 << 53)


class Queries(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    exact_doubles: bool


def whole_numbers(embedding: Column) -> Column:
    """floor(256 * x) of every component; null if the vector or a component is null or not
    finite."""
    x = embedding.cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    return F.when(finite, F.transform(x, lambda c: F.floor(c * 256).cast("long")))


def _scored(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of candidates: their ids in ascending order, scores (candidates, queries), and
    which scores count (not a query's own row)."""
    for batch in batches:
        for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
            part = batch.slice(at, CANDIDATE_BLOCK)
            ids = part.column("vec_id").to_numpy()
            vectors = part.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], vectors[order]
            if queries.exact_doubles:
                scores = (vectors.astype(float) @ queries.vectors.T.astype(float)).astype(np.int64)
            else:
                scores = vectors @ queries.vectors.T
            yield ids, scores, ids[:, None] != queries.ids[None, :]


def _kth_scores(candidates: DataFrame, queries: Queries, bound: int, k: int) -> np.ndarray:
    """The k-th highest score of each query; ``-bound`` if it has fewer candidates."""
    spark, n = candidates.sparkSession, len(queries.ids)
    low, above = np.full(n, -bound, object), np.zeros(n, np.int64)
    width = 2 * bound + 1
    while width > 1:
        span, width = width, -(-width // BINS)
        shared = spark.sparkContext.broadcast((queries, low.astype(np.int64), above, span, width))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, low, above, span, width = shared.value
            counts = np.zeros((len(queries.ids), BINS), np.int64)
            for _, scores, other in _scored(batches, queries):
                inside = other & (scores >= low) & (scores - low < span)
                at = ((scores - low) // width + np.arange(len(queries.ids)) * BINS)[inside]
                counts += np.bincount(at, minlength=counts.size).reshape(counts.shape)
            # The k-th score overall is no lower than that of this task: lower bins don't matter.
            higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts + above[:, None]
            query, bin_ = np.nonzero((counts > 0) & (higher < k))
            yield pa.record_batch({"query": query, "bin": bin_, "n": counts[query, bin_]})

        bins = candidates.mapInArrow(run, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        before = spark.createDataFrame(list(enumerate(above.tolist())), "query long, above long")
        reached = bins.withColumn("upto", upto).join(before, "query").where(F.col("upto") + F.col("above") >= k)
        for row in reached.groupBy("query").agg(F.max_by(F.struct("bin", (F.col("upto") - F.col("n")).alias("more")), "bin").alias("b")).collect():
            low[row.query] += row.b.bin * width
            above[row.query] += row.b.more
    return low.astype(np.int64)


def _top(candidates: DataFrame, queries: Queries, bound: int, k: int) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast((queries, _kth_scores(candidates, queries, bound, k)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value
        for ids, scores, other in _scored(batches, queries):
            level = other & (scores == least)
            # Of equal scores, the smallest ids of each block suffice.
            found = (other & (scores > least)) | (level & (np.cumsum(level, axis=0) <= k))
            candidate, query = np.nonzero(found)
            yield pa.record_batch({"query_id": queries.ids[query], "vec_id": ids[candidate], "score": scores[candidate, query]})

    found = candidates.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """For every row that ``is_query`` selects, the ``k`` other rows with the highest inner
    product: query_id, rank from 1, vec_id and score, ties to the smaller vec_id.

    Needs vec_id (long) and vector (array<long>).  Rows where either is null take no part;
    shorter vectors are filled with zeros; a row never matches its own vec_id; repeated
    query rows are one query.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "vector").dropna()
    size = usable.select(F.max(F.size("vector"))).scalar()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), (size - F.size("vector")).cast("int")))
    candidates = materialize(usable.select("vec_id", filled.alias("vector")), "vectors")
    asked = candidates.where(is_query).dropDuplicates(["vec_id"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest, number = candidates.select(F.max(norm)).first()[0] or 0.0, asked.count()
    blocks = -(-number // QUERY_BLOCK)
    found = run_dir(spark, "top-matches")
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    none.write.parquet(found)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        # No score is larger than the product of the two lengths.
        bound = min(int(np.sqrt((matrix.astype(float) ** 2).sum(axis=1)).max() * longest * (1 + 1e-9)) + 1, 1 << 62)
        queries = Queries(rows["vec_id"].to_numpy(), matrix, bound < EXACT)
        _top(candidates, queries, bound, k).write.mode("append").parquet(found)
    return spark.read.schema(none.schema).parquet(found)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    vectors = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
