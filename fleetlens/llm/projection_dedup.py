"""Near-duplicate embeddings by counting collisions of one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components, spanning_links
from fleetlens.llm.workers import send_package
from fleetlens.operators.distributed import broadcast_if_small
from fleetlens.session import ensure_checkpoint_dir

PROJECTIONS = 24
# Half-width of a collision window, in standard deviations of a linked pair's
# distance on one projection.
WINDOW = 2.0
# The chance that a pair exactly at the threshold never meets, and that its count misses it.
MISS = 1e-6
BLOCK_ROWS = 1024
QUERIES = 256


@cache
def directions(size: int, count: int, seed: int) -> np.ndarray:
    """Random unit directions, one per column."""
    drawn = np.random.default_rng(seed).standard_normal((size, count))
    return drawn / np.linalg.norm(drawn, axis=0)


def turns_needed(bits: int, cosine: float, miss: float = MISS) -> int:
    """How many groupings by ``bits`` signs bring all linked pairs together, but for a share ``miss``."""
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if together == 1 else math.ceil(math.log(miss) / math.log1p(-together))


def sign_codes(vectors: np.ndarray, bits: int, cosine: float) -> np.ndarray:
    """Each vector's signs on ``bits`` random projections as a number, one column per turn."""
    turns = turns_needed(bits, cosine)
    positive = vectors @ directions(vectors.shape[1], turns * bits, seed=11) > 0
    return positive.reshape(len(vectors), turns, bits) @ (1 << np.arange(bits))


def collisions_needed(count: int = PROJECTIONS, window: float = WINDOW, miss: float = MISS) -> int:
    """The largest count that linked pairs reach, but for a share ``miss`` of them."""
    hit = 2 * NormalDist().cdf(window) - 1
    below = 0.0
    for needed in range(count + 1):
        below += math.comb(count, needed) * hit**needed * (1 - hit) ** (count - needed)
        if below > miss:
            return needed
    return count


def similar_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine similarity is at least ``cosine``.

    Equal vectors are first taken together. A label with more than ``block_rows`` others
    is grouped by the signs of random projections, in several turns with new projections,
    so that every linked pair meets in some turn whatever the data look like. In a group
    the vectors are sorted on each of 24 further projections; every vector is a query with
    a window around it, and the vectors inside are counted. A pair whose count reaches a
    bound calibrated for recall is verified in double precision, so that no pair below
    ``cosine`` is ever linked. Work grows with the rows and, slowly, with the number of
    turns; only where most vectors of a label point the same way do groups stay large, and
    these are compared part by part.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (the id is the component's). Vectors that are null, empty, zero or hold
    null or non-finite numbers, and vectors without a label, have no links; nor do
    vectors of different lengths. Repeated rows are linked like other equal vectors.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    send_package(spark)
    # Single-precision vectors travel as they are; all arithmetic is in double precision.
    held = vectors.schema[vector_column].dataType.simpleString()
    kind = held if held == "array<float>" else "array<double>"
    vector = F.col(vector_column).cast(kind)
    squares = F.aggregate(vector.cast("array<double>"), F.lit(0.0), lambda total, v: total + v * v)
    usable = (
        F.col(label_column).isNotNull()
        & (squares > 0)
        & ~F.isnan(squares)
        & (squares < float("inf"))
    )
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.when(F.coalesce(usable, F.lit(False)), F.xxhash64(label_column, vector)).alias("node"),
        F.xxhash64(F.col(label_column), F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    nodes = (
        rows.where("node is not null")
        .groupBy("node", "space", "vector")
        .agg(F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    large = nodes.groupBy("space").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > block_rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("vector").flatten().to_numpy().astype(np.float64)
            sizes = batch.column("vector").value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            bits = np.ceil(np.log2(np.maximum(batch.column("rows").to_numpy() / block_rows, 1))).astype(int)
            codes: list = [None] * len(sizes)
            for size, count in set(zip(sizes.tolist(), bits.tolist(), strict=True)):
                chosen = np.flatnonzero((sizes == size) & (bits == count))
                found = sign_codes(numbers[starts[chosen][:, None] + np.arange(size)], count, cosine)
                for i, code in zip(chosen.tolist(), found.tolist(), strict=True):
                    codes[i] = code
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(codes, pa.list_(pa.int64()))], [*batch.schema.names[:-1], "codes"]
            )

    signed = (
        nodes.join(broadcast_if_small(large), "space", "left")
        .select("node", "space", "copies", "vector", F.coalesce("rows", F.lit(0)).alias("rows"))
        .mapInArrow(sign, f"node long, space long, copies long, vector {kind}, codes array<long>")
    )
    bucket = ["space", "turn", "code"]
    bucketed = signed.select("*", F.posexplode("codes").alias("turn", "code"))
    # Buckets that are still too large for a task meet in parts, every part with every other.
    crowded = (
        bucketed.groupBy(*bucket)
        .agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
        .where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = (
        bucketed.join(broadcast_if_small(crowded), bucket, "left")
        .withColumn("part", F.pmod("node", parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")})
    )

    def meet(group: pa.Table) -> pa.Table:
        ids, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        second = group.column("part").to_numpy() != group.column("p")[0].as_py()
        unit = _matrix(group.column("vector")).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        alone = group.column("p")[0] == group.column("q")[0]
        linked = _links(unit, np.flatnonzero(~second), None if alone else np.flatnonzero(second), cosine)
        if linked.any():  # a pair counts in the first turn that brings it together
            codes = _matrix(group.column("codes"))
            for code in codes.T[: group.column("turn")[0].as_py()]:
                linked &= code[:, None] != code
        degree = linked @ copies
        links = spanning_links(linked)
        some = np.flatnonzero(degree)
        a = np.concatenate([ids[some], ids[[i for i, _ in links]]]) if links else ids[some]
        b = np.concatenate([ids[some], ids[[j for _, j in links]]]) if links else ids[some]
        found = np.concatenate([degree[some], np.zeros(len(links), dtype=np.int64)])
        return pa.table({"a": a, "b": b, "found": found.astype(np.int64)})

    found = (
        dealt.select(*bucket, "p", "q", "part", "node", "copies", "vector", "codes")
        .groupBy(*bucket, "p", "q")
        .applyInArrow(meet, "a long, b long, found long")
        .checkpoint()
    )
    degrees = found.groupBy(F.col("a").alias("node")).agg(F.sum("found").alias("others"))
    components = connected_components(found.select("a", "b"))
    facts = (
        nodes.select("node", "copies")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    joined = rows.select("id", "node").join(facts, "node", "left").checkpoint()
    names = (
        joined.where("node is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    )
    component_id = F.coalesce("component_id", "id")
    return joined.join(names, "component", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("node").isNull(), F.lit(0))
        .otherwise(F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
        .cast("long")
        .alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"),
    )


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _links(unit: np.ndarray, first: np.ndarray, second: np.ndarray | None, cosine: float) -> np.ndarray:
    """Matrix of verified links within ``first``, or between ``first`` and ``second``."""
    against = first if second is None else second
    linked = np.zeros((len(unit), len(unit)), dtype=bool)
    if not len(first) or not len(against):
        return linked
    along = unit @ directions(unit.shape[1], PROJECTIONS, seed=7)
    width = WINDOW * math.sqrt(2 - 2 * cosine) / math.sqrt(unit.shape[1])
    # On each projection the vectors are sorted, and a query's window is a run of ranks.
    kind = np.min_scalar_type(len(against))
    order = np.argsort(along[against], axis=0)
    ranks = np.argsort(order, axis=0).astype(kind)
    windows = []
    for k in range(PROJECTIONS):
        line = along[against[order[:, k]], k]
        begin = np.searchsorted(line, along[first, k] - width, "left")
        end = np.searchsorted(line, along[first, k] + width, "right")
        windows.append((ranks[:, k].copy(), begin.astype(kind)[:, None], (end - begin).astype(kind)[:, None]))
    needed = collisions_needed()
    for at in range(0, len(first), QUERIES):
        queries = first[at : at + QUERIES]
        counts = np.zeros((len(queries), len(against)), dtype=np.uint8)
        for rank, begin, length in windows:
            # Ranks before the window wrap around to large numbers.
            counts += rank - begin[at : at + QUERIES] < length[at : at + QUERIES]
        passed = counts >= needed
        hit = np.flatnonzero(passed.any(axis=1))
        sure = (unit[queries[hit]] @ unit[against].T >= cosine) & passed[hit]
        linked[np.ix_(queries[hit], against)] = sure
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked
