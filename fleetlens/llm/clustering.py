"""Clusters of vectors around centroids, with exact integer distances kept up to date."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.workers import send_package
from fleetlens.session import ensure_checkpoint_dir

STATE = "id {}, vector array<int>, square long, products array<long>, cluster int, distance long"


class Clusters(NamedTuple):
    """``assigned`` (id, ``cluster``, ``distance``) and the final centroids, one row each."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    components: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clusters:
    """Assign every vector to the nearest of ``clusters`` centroids, moved ``rounds`` times.

    Components become integers, ``floor(scale * x)``, so that every distance and mean is
    exact and reruns agree. The first centroids are the vectors with the smallest hash of
    ``<seed>:<id>``. Each round assigns every vector to its nearest centroid (squared
    Euclidean distance, the smaller number on ties) and moves each non-empty centroid to the
    floor of its vectors' mean; then all are assigned once more.

    Each vector keeps its dot product with every centroid. A round adds only what the
    changed components of the centroids contribute, and the distances follow from the
    products. The products persist in memory and on disk from one round to the next. Rounds
    only map rows, so those of a lost executor are worked out again from the input. The
    driver sees the centroids and their sums, whose size does not depend on the vectors. When
    no centroid moves, later rounds cannot change anything and are left out.

    Vectors that are null, have another length, or hold null or non-finite components are
    left out; so are those with a component so large that distances would exceed 64 bits.
    Repeated ids or rows are vectors of their own. With fewer vectors than clusters, each is a
    first centroid. An empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    send_package(spark)
    largest = int((2**62 / components) ** 0.5) // 2
    value = F.col(vector_column).cast("array<double>")
    fits = F.forall(value, lambda x: F.coalesce(F.abs(x * scale) < largest, F.lit(False)))
    rows = (
        vectors.where((F.size(value) == components) & fits)
        .select(
            F.col(id_column).alias("id"),
            F.transform(value, lambda x: F.floor(x * scale).cast("int")).alias("vector"),
        )
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    target = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, components)
    centroids = np.zeros_like(target)
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    schema = STATE.format(rows.schema["id"].dataType.simpleString())
    state = rows.select(
        "*",
        square.alias("square"),
        F.array_repeat(F.lit(0).cast("long"), len(target)).alias("products"),
        F.lit(None).cast("int").alias("cluster"),
        F.lit(None).cast("long").alias("distance"),
    )
    if not len(target):
        return Clusters(state.select(F.col("id").alias(id_column), "cluster", "distance"), target)
    for _ in range(rounds):
        before = state
        state = state.mapInArrow(_follow(centroids, target), schema).persist(StorageLevel.MEMORY_AND_DISK)
        centroids, target = target, _means(state, target)
        before.unpersist()  # only now are the new products all there
        if (target == centroids).all():
            break
    last = state.mapInArrow(_follow(centroids, target), schema)
    assigned = last.select(F.col("id").alias(id_column), "cluster", "distance").checkpoint()
    state.unpersist()
    return Clusters(assigned, target)


def _follow(old: np.ndarray, new: np.ndarray):
    """Bring the products of each vector from the ``old`` to the ``new`` centroids and assign it."""
    changes = [(np.flatnonzero(change), change[np.flatnonzero(change)]) for change in new - old]
    sizes = np.square(new).sum(axis=1)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vector, square, products = (batch.column(i) for i in range(4))
            values = vector.flatten().to_numpy().reshape(len(ids), -1)
            totals = products.flatten().to_numpy().reshape(len(ids), -1).copy()
            for centroid, (place, change) in enumerate(changes):
                if len(place):
                    totals[:, centroid] += values[:, place].astype(np.int64) @ change
            distances = square.to_numpy()[:, None] + sizes - 2 * totals
            nearest = distances.argmin(axis=1)
            ends = np.arange(0, totals.size + 1, len(changes), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    vector,
                    square,
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(totals.ravel())),
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distances[np.arange(len(ids)), nearest]),
                ],
                ["id", "vector", "square", "products", "cluster", "distance"],
            )

    return follow


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster's centroid stays."""
    clusters, components = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((clusters, components + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy().reshape(-1, components)
                cluster = batch.column(0).to_numpy()
                for one in np.unique(cluster):
                    members = values[cluster == one]
                    sums[one, :-1] += members.sum(axis=0, dtype=np.int64)
                    sums[one, -1] += len(members)
        place = np.arange(sums.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], ["place", "part"])

    parts = state.select("cluster", "vector").mapInArrow(add, "place int, part long")
    sums = np.zeros((clusters, components + 1), dtype=np.int64)
    for place, total in parts.groupBy("place").agg(F.sum("part")).collect():
        sums.flat[place] = total
    filled = sums[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = sums[filled, :-1] // sums[filled, -1:]
    return moved
