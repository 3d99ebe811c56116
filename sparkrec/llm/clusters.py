"""K-means on whole-number vectors with a VA-file: exact clusters, few full vectors.

Beside every vector stands an approximation, the number of its cell in each dimension.  For a
set of centroids, lookup tables turn cells into an interval around each distance.  Where one
interval lies below all others, the cells decide; the full vector is taken only where intervals
overlap, and where a vector changes its cluster and thereby two of the sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.text import read_table
from sparkrec.llm.vectors import whole_numbers
from sparkrec.session import materialize

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
# Cells a dimension is cut into (6 bits), with about as many vectors in each.
CELLS = 64
# The cells' borders come from about this many vectors; other borders give the same clusters.
SAMPLE = 4096
# Squared distances of vectors with components up to here fit 64 bits.
LARGEST = 1 << 26
ROWS_AT_ONCE = 8192


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors stored as bytes, as rows of 64-bit numbers."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int32).reshape(len(vectors), -1).astype(np.int64)


def _borders(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Ascending borders of the cells of each dimension (dimensions, CELLS + 1); all components
    lie between the first and the last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(dimensions, LARGEST), np.full(dimensions, -LARGEST)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
                low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
        yield pa.record_batch({"at": np.arange(dimensions), "low": low, "high": high})

    ends = vectors.select("vector").mapInArrow(run, "at long, low long, high long").groupBy("at").agg(F.min("low"), F.max("high")).toArrow()
    low, high = (c.to_numpy()[np.argsort(ends["at"].to_numpy())][:, None] for c in ends.columns[1:])
    share = vectors.count() // SAMPLE + 1
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).select("vector").limit(2 * SAMPLE).toArrow()
    inner = np.empty((dimensions, 0), np.int64)
    if len(sample):
        x = sample["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        inner = np.quantile(x, np.arange(1, CELLS) / CELLS, axis=0).astype(np.int64).T
    return np.concatenate([low, np.clip(inner, low, high), high], axis=1)


def _with_cells(vectors: DataFrame, borders: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            cells = np.stack([np.searchsorted(b[1:-1], x[:, i], side="right") for i, b in enumerate(borders)], axis=1)
            packed = [pa.array([row.tobytes() for row in m], pa.binary()) for m in (x.astype(np.int32), cells.astype(np.uint8))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *packed], ["vec_id", "vector", "cells"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector binary, cells binary")


def _intervals(centroids: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Least and greatest squared distance to each centroid that a component can add, by
    dimension and cell: (dimensions, cells, 2 * centroids)."""
    low, high = borders[:, :-1, None], borders[:, 1:, None]
    c = centroids.T[:, None, :]
    near = np.maximum(np.maximum(low - c, c - high), 0)
    return np.concatenate([near**2, np.maximum(abs(low - c), abs(high - c)) ** 2], axis=2)


def _nearest(cells: np.ndarray, vectors: pa.Array, centroids: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest centroid of each vector (of equals the first), and how many full vectors that
    took."""
    bounds = np.zeros((len(cells), tables.shape[2]), np.int64)
    for i, table in enumerate(tables):
        bounds += table[cells[:, i]]
    k = len(centroids)
    possible = bounds[:, :k] <= bounds[:, k:].min(axis=1, keepdims=True)
    nearest = possible.argmax(axis=1)
    open_ = np.flatnonzero(possible.sum(axis=1) > 1)
    if len(open_):
        x = _matrix(vectors.take(pa.array(open_)))
        nearest[open_] = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1).argmin(axis=1)
    return nearest, len(open_)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part, np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(part.num_rows, -1)


def _changes(table: DataFrame, borders: np.ndarray, centroids: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """How each cluster's vectors and the sum of each component (``at``; -1: the number of
    vectors) change as ``centroids`` take the place of ``before``; without it, the whole sums."""
    shared = table.sparkSession.sparkContext.broadcast([(c, _intervals(c, borders)) for c in (centroids, before) if c is not None])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, *old = shared.value
        # The first column counts.
        sums = np.zeros((len(new[0]), new[0].shape[1] + 1), object)
        for batch, cells in _blocks(batches):
            vectors = batch.column("vector")
            now = _nearest(cells, vectors, *new)[0]
            was = _nearest(cells, vectors, *old[0])[0] if old else np.full(len(now), -1)
            moved = np.flatnonzero(now != was)
            if len(moved):
                x = _matrix(vectors.take(pa.array(moved)))
                x = np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1)
                for c in range(len(sums)):
                    sums[c] += x[now[moved] == c].sum(axis=0) - x[was[moved] == c].sum(axis=0)
        cluster, at = np.nonzero(sums)
        yield pa.record_batch({"cluster": cluster, "at": at - 1, "change": pa.array([str(s) for s in sums[cluster, at]], pa.string())})

    changes = table.mapInArrow(run, "cluster long, at long, change string")
    return changes.groupBy("cluster", "at").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change"))


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """vec_id, cluster (int), distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all), and centroid (array<long>) of every vector.

    Needs vec_id (long) and vector (array<long>), all of one length; other columns are ignored.
    Clusters start at the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``; ``rounds``
    times every vector joins the nearest centroid (of equals the first), and centroids become
    the floor of their vectors' mean.  Centroids without vectors stay.

    Null vectors and those with a component beyond 2^26 take no part.  Repeated rows count each
    time.  Vectors without an id start no cluster unless there are too few others.  Fewer than
    ``k`` vectors give fewer clusters; an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "vector").where(F.size("vector") > 0).where(F.forall("vector", lambda x: F.abs(x) <= LARGEST))
    usable = materialize(usable, "whole-vectors")
    first = usable.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(k).toArrow()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(first):
        return spark.createDataFrame([], result)
    centroids = np.array(first["vector"].to_pylist(), np.int64)
    borders = _borders(usable, centroids.shape[1])
    table = materialize(_with_cells(usable, borders), "vector-cells")

    before, sums = None, np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for _ in range(rounds):
        if before is not None and (before == centroids).all():
            break
        for row in _changes(table, borders, centroids, before).collect():
            sums[row.cluster, row.at + 1] += int(row.change)
        before = centroids
        centroids = np.array([s[1:] // s[0] if s[0] else c for s, c in zip(sums, before)], np.int64)

    shared = spark.sparkContext.broadcast((centroids, _intervals(centroids, borders)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cells in _blocks(batches):
            cluster = _nearest(cells, batch.column("vector"), *shared.value)[0]
            distance = ((_matrix(batch.column("vector")) - shared.value[0][cluster]) ** 2).sum(axis=1)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": cluster.astype(np.int32), "distance": distance})

    assigned = materialize(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    # One row per cluster.
    known = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distances and the SHA-256 of the centroid of every embedding of 64 components,
    in steps of 1/1024."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).where(F.size("embedding") == DIMENSIONS)
    fine = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * 4)
    found = cluster_vectors(table.select("vec_id", whole_numbers(fine).alias("vector")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
