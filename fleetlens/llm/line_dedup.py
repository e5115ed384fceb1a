"""Removal of lines that repeat earlier lines, exactly or but for one word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import star_edges
from fleetlens.llm.shingles import BATCH_BYTES, mixed, power_arrays, word_hashes
from fleetlens.llm.workers import send_package, small_batches
from fleetlens.operators.distributed import broadcast_if_small
from fleetlens.session import ensure_checkpoint_dir

SALT = np.uint64(0xD6E8FEB86659FD93)

# Memberships of near lines that one task settles in order; more are settled in rounds.
LAST_ROWS = 100_000


class _Sums:
    """Hashes of any run of words, from running sums over all of them."""

    def __init__(self, words: np.ndarray) -> None:
        self.up, self.down = power_arrays(len(words) + 2)
        self.total = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.up[: len(words)], out=self.total[1:])

    def run(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.total[last] - self.total[first]) * self.down[first]


def _name(run: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A line's hash, from the hash of its words and their number."""
    return mixed(run + length.astype(np.uint64) * SALT)


def _lines(texts: list[str], min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, line number, first word, last word, words) of lines with enough words."""
    first = 0
    while first < len(texts):
        last, size, parts = first, 0, []
        while last < len(texts) and (size < BATCH_BYTES or last == first):
            parts.append(texts[last].encode("utf-8"))
            size += len(parts[-1]) + 1
            last += 1
        data = b"\n".join(parts)
        starts, words = word_hashes(data)
        breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
        edges = np.concatenate([[0], np.searchsorted(starts, breaks), [len(starts)]])
        long = np.flatnonzero(np.diff(edges) >= min_words)
        begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        first_line = np.searchsorted(breaks, begins)
        owner = np.searchsorted(first_line, long, side="right") - 1
        yield owner + first, long - first_line[owner], edges[long], edges[long + 1], words
        first = last


def _half_keys(sums: _Sums, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of which lines one word apart share at least one.

    A changed, added or missing word leaves the first or the second half of the
    shorter line as it is.
    """
    keys = []
    for less in (0, 1):
        shorter = last - first - less
        half = shorter // 2
        salt = shorter.astype(np.uint64) * np.uint64(2)
        keys.append(mixed(sums.run(first, first + half) ^ mixed(salt)))
        keys.append(mixed(sums.run(last - (shorter - half), last) ^ mixed(salt + np.uint64(1))))
    return np.stack(keys, axis=1).view(np.int64)


def within_one_word(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one insertion, deletion or replacement at most turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    if not len(differ):
        return True
    at = int(differ[0])
    skip_a, skip_b = len(a) >= len(b), len(b) >= len(a)
    return bool(np.array_equal(a[at + skip_a :], b[at + skip_b :]))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The line without each of its words; with the word's place, and as a shorter line."""
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        parts = [np.frombuffer(w, dtype="<u8") for w in batch.column(1).to_pylist()]
        if not parts:
            continue
        sums = _Sums(np.concatenate(parts))
        length = np.array([len(p) for p in parts])
        last = np.repeat(np.cumsum(length), length)
        first = last - np.repeat(length, length)
        at = np.arange(len(last))
        left = sums.run(first, at)
        rest = sums.run(at + 1, last) * sums.up[at - first]
        shorter = _name(left + rest, last - first - 1)
        place = mixed(shorter ^ mixed((at - first + 1).astype(np.uint64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(nodes, length)), *(pa.array(k.view(np.int64)) for k in (place, shorter))],
            ["node", "key", "shorter"],
        )


def drop_repeated_lines(
    documents: DataFrame,
    min_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that equal an earlier line, or one that stays but for one word.

    Words are compared without regard to case (A-Z) and white space. A line's
    deletion neighbourhood, the line without each of its words, is hashed; lines
    that share a variant are joined and their edit distance is verified word by word.
    In the order of id, then line number, a line goes only if a line that stays is at
    most one word away, so no chain of small changes takes a line that differs by more.
    Lines that share no half with another line can have no neighbour and make no
    variants.

    Lines of fewer than ``min_words`` words are removed only if they equal an earlier
    line; lines without words stay. Returns one row per input row: the id,
    ``n_lines``, ``n_dropped`` and the remaining ``text``. A null text stays null and
    has no lines. Rows that repeat both id and text count as one and keep the same lines.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    send_package(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("row"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for owner, number, first, last, words in _lines(batch.column(2).to_pylist(), 1):
                sums = _Sums(words)
                long = last - first >= min_words
                keys = _half_keys(sums, first[long], last[long])
                ends = np.concatenate([[0], np.cumsum(long * keys.shape[1])]).astype(np.int32)
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(owner),
                        batch.column(1).take(owner),
                        pa.array(number.astype(np.int32)),
                        pa.array(_name(sums.run(first, last), last - first).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    ],
                    ["id", "row", "line", "node", "keys"],
                )

    lines = rows.mapInArrow(
        describe, f"id {id_type}, row long, line int, node long, keys array<long>"
    ).checkpoint()
    halves = star_edges(lines.select("node", F.explode("keys").alias("key")))
    near = halves.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    gone = _near_earlier(_near_groups(rows, lines, near, min_words))

    place = F.struct("id", "row", "line")
    repeated = (
        lines.groupBy("node")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .join(gone.withColumn("gone", F.lit(True)), "node", "left")
        .where("n > 1 or gone")
        .select("node", "first", "gone")
        .checkpoint()
    )
    dropped = (
        lines.select("id", "row", "line", "node")
        .join(repeated, "node")
        .where(F.col("gone").isNotNull() | ~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias("_id"), F.col("row").alias("_row"))
        .agg(F.collect_set("line").alias("_lines"))
        .checkpoint()
    )
    parts = F.split(F.col(text_column), "\n", -1)
    rest = F.filter(parts, lambda _, i: ~F.array_contains(F.col("_lines"), i))
    return documents.join(
        broadcast_if_small(dropped),
        F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_row")),
        "left",
    ).select(
        F.col(id_column),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_dropped"),
        F.when(F.col("_lines").isNull(), F.col(text_column))
        .otherwise(F.array_join(rest, "\n"))
        .alias("text"),
    )


def _near_groups(rows: DataFrame, lines: DataFrame, near: DataFrame, min_words: int) -> DataFrame:
    """Groups of different lines that are all one word apart from each other.

    Lines that differ in the word at one place form one group, however many they are;
    a line and the same line without one of its words form a group of two. Returns a
    row per group (``key``, ``head``) and member: its ``node`` and ``first`` place.
    """
    firsts = (
        lines.join(broadcast_if_small(near), "node", "left_semi")
        .groupBy("node")
        .agg(F.min(F.struct("id", "row", "line")).alias("first"))
        .checkpoint()
    )
    chosen = (
        firsts.groupBy(F.col("first.id").alias("_id"), F.col("first.row").alias("_row"))
        .agg(F.collect_set("first.line").alias("lines"))
        .checkpoint()
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            wanted = [set(w) for w in batch.column(1).to_pylist()]
            for owner, number, first, last, words in _lines(batch.column(0).to_pylist(), min_words):
                names = _name(_Sums(words).run(first, last), last - first).view(np.int64)
                picked = [
                    i for i, (o, n) in enumerate(zip(owner.tolist(), number.tolist(), strict=True)) if n in wanted[o]
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names[picked]),
                        pa.array([words[first[i] : last[i]].tobytes() for i in picked], pa.binary()),
                    ],
                    ["node", "words"],
                )

    texts = (
        rows.join(
            broadcast_if_small(chosen),
            F.col("id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")),
        )
        .select("text", "lines")
        .mapInArrow(read, "node long, words binary")
        .dropDuplicates(["node"])
        .checkpoint()
    )
    variants = texts.mapInArrow(_variants, "node long, key long, shorter long")
    heads = variants.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last"))
    replaced = (
        variants.select("node", "key")
        .join(heads.where("head <> last").select("key", "head"), "key")
        .where("node <> head")
        .select("key", "head", "node")
    )
    known = texts.select(F.col("node").alias("head"))
    removed = (
        variants.select("node", F.col("shorter").alias("head"))
        .join(known, "head")
        .distinct()
        .select(F.col("node").alias("key"), "head", "node")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            near = [within_one_word(*(np.frombuffer(w, dtype="<u8") for w in pair)) for pair in both]
            yield batch.select([0, 1, 2]).filter(pa.array(near, pa.bool_()))

    named = [texts.select(F.col("node").alias(n), F.col("words").alias(f"{n}_words")) for n in ("head", "node")]
    verified = (
        replaced.unionByName(removed)
        .join(named[0], "head")
        .join(named[1], "node")
        .select("key", "head", "node", "head_words", "node_words")
        .mapInArrow(verify, "key long, head long, node long")
        .checkpoint()
    )
    members = verified.unionByName(
        verified.select("key", "head").distinct().withColumn("node", F.col("head"))
    )
    return members.join(firsts, "node").select("key", "head", "node", "first")


def _near_earlier(members: DataFrame) -> DataFrame:
    """The nodes that share a group with an earlier node that itself stays.

    In each round the nodes that come first in all their groups stay, and the other
    members of these groups go. Both leave the table, which frees later nodes for the
    next round. Once at most ``LAST_ROWS`` memberships are left, one task settles them
    in order, so that a long chain of lines does not take a round for each link.
    """
    open_rows = members.checkpoint()
    gone = open_rows.select("node").limit(0)
    while open_rows.limit(LAST_ROWS + 1).count() > LAST_ROWS:
        lowest = open_rows.groupBy("key", "head").agg(F.min(F.struct("first", "node")).alias("low"))
        judged = open_rows.join(
            lowest.select("key", "head", F.col("low.node").alias("low")), ["key", "head"]
        ).select("node", "low")
        stays = judged.groupBy("node").agg(F.min(F.col("node") == F.col("low")).alias("stays"))
        stays = stays.where("stays").select(F.col("node").alias("low"))
        settled = (
            judged.join(stays, "low")
            .groupBy("node")
            .agg(F.max(F.col("node") != F.col("low")).alias("goes"))
            .checkpoint()
        )
        gone = gone.unionByName(settled.where("goes").select("node"))
        open_rows = open_rows.join(settled, "node", "left_anti").checkpoint()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: set[tuple[int, int]] = set()
        node, groups = None, []
        for batch in batches:
            goes = []
            for one, *group in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if one != node:
                    goes += _settled(node, groups, taken)
                    node, groups = one, []
                groups.append(tuple(group))
            yield pa.RecordBatch.from_arrays([pa.array(goes, pa.int64())], ["node"])
        yield pa.RecordBatch.from_arrays([pa.array(_settled(node, groups, taken), pa.int64())], ["node"])

    in_order = open_rows.repartition(1).sortWithinPartitions("first", "node").select("node", "key", "head")
    return gone.unionByName(in_order.mapInArrow(settle, "node long"))


def _settled(node: int | None, groups: list[tuple[int, int]], taken: set[tuple[int, int]]) -> list[int]:
    """The node if one of its groups is taken; otherwise it stays and takes them all."""
    if any(group in taken for group in groups):
        return [node]
    taken.update(groups)
    return []
