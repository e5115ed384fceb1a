"""Links between documents whose word n-gram sets are similar."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components, spanning_links, star_edges
from fleetlens.llm.shingles import mixed, ngram_hashes, ngram_sets
from fleetlens.llm.tables import whole_row
from fleetlens.llm.workers import return_memory, send_package, small_batches
from fleetlens.operators.distributed import broadcast_if_small
from fleetlens.session import ensure_checkpoint_dir

# Counters that find the n-grams which very many documents share.
COUNTERS = 1 << 18
COUNTERS_PER_ROW = 1 << 12
# A block key stands for this many minima of a document's n-grams.
MINIMA = 6
# The chance that a pair exactly at the threshold shares no block key.
MISS = 1e-6
# Documents that one task multiplies with each other, and columns at a time.
BLOCK_ROWS = 2048
BLOCK_COLUMNS = 4096


def _count_grams(documents: DataFrame, text: str, n: int) -> np.ndarray:
    """Count all n-grams of all documents in a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in small_batches(batches):
            for _, _, grams, _ in ngram_hashes(batch.column(0).to_pylist(), n):
                counts += np.bincount(
                    (grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS
                )
        rows = counts.astype("<u4").reshape(-1, COUNTERS_PER_ROW)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])],
            ["part", "counts"],
        )

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS_PER_ROW, dtype="<i8")
        for counts in rows.column("counts"):
            total += np.frombuffer(counts.as_py(), dtype="<u4")
        return pa.table({"part": rows.column("part")[:1], "counts": [total.tobytes()]})

    parts = documents.select(text).mapInArrow(count, "part int, counts binary")
    total = parts.groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    found = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), dtype=np.int64)
    for row in total:
        found[row["part"]] = np.frombuffer(row["counts"], dtype="<i8")
    return found.reshape(-1)


def _common(counts: np.ndarray) -> np.ndarray:
    """Counters that stand out of the noise: some n-gram there is in very many documents."""
    usual = float(np.median(counts))
    return counts > usual + 8 * math.sqrt(usual) + 64


def _keys_needed(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log1p(-(similarity**MINIMA)))


def _block_keys(grams: np.ndarray, keys: int, salt: int) -> np.ndarray:
    """Hashes of ``keys`` groups of minima, each under its own order of the n-grams."""
    orders = np.arange(1, keys * MINIMA + 1, dtype=np.uint64)
    factors = (mixed(orders) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (mixed(orders + np.uint64(1 << 20)) >> np.uint64(32)).astype(np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(orders), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 1024):
        orderings = (short[at : at + 1024, None] ^ shifts) * factors
        np.minimum(minima, orderings.min(axis=0), out=minima)
    groups = minima.reshape(keys, MINIMA).astype(np.uint64)
    key = np.full(keys, salt, dtype=np.uint64) + np.arange(keys, dtype=np.uint64)
    for column in groups.T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _keys_of(grams: np.ndarray, common: np.ndarray, similarity: float) -> np.ndarray:
    """Block keys of one document.

    N-grams that very many documents share would draw strangers into one block, so
    they are left out where they make up less than half of a document. What remains
    of a linked pair may be less similar than the whole, and gets more keys for it.
    Near the half, both kinds of keys are made, as a partner may lie beyond it.
    """
    rare = grams[~common[(grams % np.uint64(len(common))).astype(np.int64)]]
    share = len(rare) / len(grams)
    margin = 1 - similarity
    keys = []
    if share >= 0.5 - margin:
        left = 1 - margin / max(share, 0.5)
        keys.append(_block_keys(rare, _keys_needed(left), 0))
    if share < 0.5 + margin:
        keys.append(_block_keys(grams, _keys_needed(similarity), 1 << 32))
    return np.concatenate(keys)


def _overlap_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links of documents by the sparse product of their incidence matrix.

    Columns are n-grams; the product with its own transpose counts what each pair
    shares. It is summed over blocks of columns. A pair stays if its count reaches
    the bound that its two sizes give.
    """
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[columns] > 1  # other columns add nothing to any pair
    rows, columns = rows[shared], columns[shared]
    _, columns = np.unique(columns, return_inverse=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = int(columns[-1]) + 1 if len(columns) else 0
    for at in range(0, width, BLOCK_COLUMNS):
        here = slice(*np.searchsorted(columns, [at, at + BLOCK_COLUMNS]))
        block = np.zeros((len(sets), min(BLOCK_COLUMNS, width - at)), dtype=np.float32)
        block[rows[here], columns[here] - at] = 1
        overlap += block @ block.T
    linked = np.zeros(overlap.shape, dtype=bool)
    for at in range(0, len(sets), 256):
        shared_count = overlap[at : at + 256].astype(np.int64)
        union = sizes[at : at + 256, None] + sizes - shared_count
        linked[at : at + 256] = 100 * shared_count >= percent * union
    np.fill_diagonal(linked, False)
    return spanning_links(linked)


def _link_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Links between the documents of each ``block`` (``bin`` holds whole blocks)."""

    def link(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        blocks = group.column("block").to_numpy()
        grams = group.column("grams")
        order = np.lexsort((nodes, blocks))
        a, b = [], []
        for block in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            sets = [np.frombuffer(grams[i].as_py(), dtype="<u8") for i in block.tolist()]
            found = _overlap_links(sets, percent)
            a.extend(nodes[block[i]] for i, _ in found)
            b.extend(nodes[block[j]] for _, j in found)
        return_memory()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.groupBy("bin").applyInArrow(link, "a long, b long")


def similar_documents(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent.

    A document's set holds its distinct n-grams of ``words`` words (see
    ``shingles``). Documents of equal sets are one node. Nodes that could be linked
    are brought into common blocks by keys over minima of their n-grams; a pair at
    the threshold is missed with a chance of about one in a million. Inside a block,
    the product of the document by n-gram incidence matrix gives exact overlaps, and
    a pair is discarded when its overlap is below the bound that its sizes give.

    Blocks of over ``block_rows`` nodes are split at random a few times, which joins
    most of them, and then whatever is still apart is compared with all the rest.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links, itself included. Null and empty texts and texts
    of white space have no n-grams and no links. Rows with a null id count in a
    group but never name it, unless they are alone.
    """
    groups = _groups(documents, words, percent, block_rows, id_column, text_column)
    names = (
        groups.where("node is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return groups.join(names, "component", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_similar(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents with one left of each group of ``similar_documents``: the smallest id.

    All columns stay as they are. Documents without n-grams all stay. Rows that
    repeat both id and text count as one and stay together.
    """
    groups = _groups(documents, words, percent, block_rows, id_column, text_column)
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    kept = (
        groups.where("node is not null")
        .groupBy("component")
        .agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    dropped = (
        groups.join(kept, "component")
        .where(~place.eqNullSafe(F.col("kept")))
        .select(F.col("id").alias("_id"), F.col("row").alias("_row"))
        .distinct()
        .checkpoint()
    )
    text = F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text")
    rows = documents.select(whole_row(documents), F.col(id_column).alias("id"), text)
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text") == F.col("_row"))
    return rows.join(broadcast_if_small(dropped), same, "left_anti").select("row.*")


def _groups(
    documents: DataFrame, words: int, percent: int, block_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """``id``, ``row`` (hash of the text), ``node``, ``n_shingles`` and ``component``."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    send_package(spark)
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("row"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    common = _common(_count_grams(rows, "text", words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task need their keys once
        for batch in small_batches(batches):
            nodes, sizes, keys = [], [], []
            for grams in ngram_sets(batch.column(2).to_pylist(), words):
                node = _node(grams)
                new = node is not None and node not in seen
                keys.append(_keys_of(grams, common, percent / 100) if new else None)
                seen.add(node)
                nodes.append(node)
                sizes.append(len(grams))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "row", "node", "n_shingles", "keys"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    described = rows.mapInArrow(
        describe, f"id {id_type}, row long, node long, n_shingles long, keys array<long>"
    ).checkpoint()
    nodes = described.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    candidates = connected_components(
        star_edges(described.select("node", F.explode("keys").alias("key")))
    ).withColumnRenamed("component", "block")
    links = _candidate_links(rows, nodes, candidates, words, percent, block_rows)
    components = connected_components(links)

    return (
        described.drop("keys")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )


def _node(grams: np.ndarray) -> int | None:
    """A hash of the whole set; None for a document without n-grams."""
    if not len(grams):
        return None
    total = mixed(grams * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)
    return int(mixed(np.array([total + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def _candidate_links(
    rows: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    words: int,
    percent: int,
    block_rows: int,
) -> DataFrame:
    """Compute the n-gram sets of candidate nodes once more and link them in blocks."""
    sizes = candidates.groupBy("block").agg(F.count(F.lit(1)).alias("rows"))
    wanted = (
        candidates.join(nodes, "node").join(sizes, "block").withColumnRenamed("id", "_id").checkpoint()
    )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            expected = batch.column("node").to_pylist()
            sets = ngram_sets(batch.column("text").to_pylist(), words)
            # A repeated id may come with another text; that one is not the node.
            grams = [s.tobytes() if _node(s) == e else None for s, e in zip(sets, expected, strict=True)]
            columns = [batch.column(c) for c in ("node", "block", "rows")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(grams, pa.binary())], ["node", "block", "rows", "grams"]
            )

    sets = (
        rows.join(broadcast_if_small(wanted), F.col("id").eqNullSafe(F.col("_id")))
        .select("text", "node", "block", "rows")
        .mapInArrow(collect, "node long, block long, rows long, grams binary")
        .where("grams is not null")
    )
    counts = wanted.agg(F.count(F.lit(1)).alias("n"), F.max("rows").alias("most")).first()
    bins = max(64, counts["n"] // 512)
    small = sets.where(F.col("rows") <= block_rows).withColumn(
        "bin", F.pmod(F.xxhash64("block"), F.lit(bins))
    )
    links = _link_blocks(small, percent)
    if (counts["most"] or 0) <= block_rows:
        return links.checkpoint()
    return links.unionByName(
        _large_block_links(sets.where(F.col("rows") > block_rows).checkpoint(), percent, block_rows)
    ).checkpoint()


def _large_block_links(sets: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """All links that matter inside blocks of more than ``block_rows`` documents."""
    half = block_rows // 2
    parts = F.ceil(F.col("rows") / half)

    def split(seed: int) -> DataFrame:
        part = F.pmod(F.xxhash64("node", F.lit(seed)), parts)
        mixed_block = F.xxhash64("block", part)
        return sets.select("node", "grams", mixed_block.alias("block"), mixed_block.alias("bin"))

    links = _link_blocks(split(0), percent)
    for seed in (1, 2):
        links = links.unionByName(_link_blocks(split(seed), percent))
    links = links.checkpoint()
    groups = sets.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    # Of each block, the largest group found so far needs no comparison within itself.
    largest = (
        groups.groupBy("block", "component")
        .count()
        .groupBy("block")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    )
    marked = groups.join(largest, "block").withColumn("apart", F.col("component") != F.col("largest"))
    home = F.pmod(F.xxhash64("node", F.lit(3)), parts)
    marked = marked.withColumn("part", home).drop("component", "largest").checkpoint()
    apart = marked.where("apart")
    outer = apart.select("block", F.col("part").alias("other")).distinct()
    # Each part of a block meets each part's documents that are still apart.
    inside = marked.join(outer, "block").select("node", "grams", "block", "part", "other")
    places = marked.select("block", "part").distinct()
    visiting = apart.withColumnRenamed("part", "other").join(places, "block").where("part <> other")
    pairs = inside.unionByName(visiting.select("node", "grams", "block", "part", "other"))
    key = F.xxhash64("block", "part", "other")
    return links.unionByName(
        _link_blocks(pairs.select("node", "grams", key.alias("block"), key.alias("bin")), percent)
    )
