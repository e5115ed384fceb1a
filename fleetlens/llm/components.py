"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir


# Edges that one task handles; smaller graphs take fewer tasks than the session's shuffles have.
EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node of ``edges`` (``a``, ``b``) by its smallest reachable node.

    Returns ``node`` and ``component`` for nodes with an edge. In turns, every node
    hangs its larger and then its smaller neighbours on the smallest of them, which
    keeps the number of edges and about halves distances each time. It ends when a
    round changes nothing. A node of very many edges costs one aggregated row per
    task and a join that Spark can split. Every task leaves files for each shuffle, so
    the number of tasks follows the number of edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = links.distinct().checkpoint()
    tasks = max(1, -(-links.count() // EDGES_PER_TASK))
    links = links.coalesce(tasks)
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of a node move to the smallest node around it.
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.where("b > a")
            .join(least, "a")
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
        )
        # So do its smaller neighbours, and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").coalesce(tasks)
        links = (
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct().coalesce(tasks)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep connected what a symmetric boolean matrix connects."""
    links, waiting = [], np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        if waiting[start]:
            waiting[start] = False
            reached = [start]
            while reached:
                one = reached.pop()
                for other in np.flatnonzero(linked[one] & waiting).tolist():
                    waiting[other] = False
                    links.append((one, other))
                    reached.append(other)
    return links


def star_edges(keyed: DataFrame) -> DataFrame:
    """Edges that connect the nodes of each key: all to the first one.

    The rows are sorted by key and node in ranges, so that the nodes of a frequent
    key spread over many tasks. Each task ties a key's nodes to the first that it
    sees; keys at a range's border are tied together by one row per border.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = head = None
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            begins = np.concatenate([[True], keys[1:] != keys[:-1]])
            heads = nodes[np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0))]
            if key == keys[0]:
                heads[keys == key] = head
            border = [] if key is not None else [(int(keys[0]), int(heads[0]))]
            key, head = int(keys[-1]), int(heads[-1])
            pairs = np.unique(np.stack([nodes, heads])[:, nodes != heads], axis=1)
            yield edges(pairs[0], pairs[1], border)
        if key is not None:
            none = np.empty(0, dtype=np.int64)
            yield edges(none, none, [(key, head)])

    def edges(a: np.ndarray, b: np.ndarray, border: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array([node for _, node in border], dtype=np.int64)
        columns = [pa.array(np.concatenate([side, ends])) for side in (a, b)]
        keys = pa.array([None] * len(a) + [key for key, _ in border], pa.int64())
        return pa.RecordBatch.from_arrays([*columns, keys], ["a", "b", "key"])

    ranges = keyed.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    tied = ranges.mapInArrow(tie, "a long, b long, key long").checkpoint()
    borders = tied.where("key is not null")  # two rows per range
    heads = borders.groupBy("key").agg(F.min("a").alias("b"))
    return (
        tied.where("key is null")
        .select("a", "b")
        .unionByName(borders.select("a", "key").join(F.broadcast(heads), "key").select("a", "b"))
    )
