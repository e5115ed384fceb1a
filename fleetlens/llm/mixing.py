"""A mixture of sources at target weights, in a low-discrepancy order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.ordering import running_totals
from fleetlens.llm.tables import whole_row
from fleetlens.llm.workers import send_package
from fleetlens.operators.distributed import broadcast_if_small
from fleetlens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# The golden ratio's fraction as a 64-bit fixed-point number: multiples of it
# spread evenly over the unit interval, however many are taken.
GOLDEN = 0x9E3779B97F4A7C15
SLOTS_PER_CHUNK = 1 << 16


def target_words(
    sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, most: float = 2.0
) -> np.ndarray:
    """Divide ``share`` times all words among the sources in proportion to their weights.

    No source gets more than ``most`` times its size; what is above is shared out
    among the others by weight until none is above.
    """
    size = np.asarray(sizes, dtype=np.float64)
    weight = np.asarray(weights, dtype=np.float64)
    limit = most * size
    target = np.zeros_like(size)
    free = limit > 0
    budget = min(share * size.sum(), limit.sum())
    while free.any():
        target[free] = (budget - limit[~free].sum()) * weight[free] / weight[free].sum()
        above = free & (target >= limit)
        if not above.any():
            break
        target[above] = limit[above]
        free &= ~above
    return target


def slot_schedule(spark: SparkSession, needed: Sequence[int]) -> DataFrame:
    """Deal the mixture's slots to the sources: ``slot``, ``source_no`` and ``turn``.

    ``needed`` is the number of slots of each source. Slot i stands at the fraction
    i * golden ratio of the unit interval, which is divided among the sources by
    their needs; so every stretch of the mixture holds the sources in proportion.
    ``turn`` numbers a source's slots from 0. The few turns that a source lacks at
    the end, by rounding, follow after the last slot.
    """
    need = np.asarray(needed, dtype=np.int64)
    slots = int(need.sum())
    upto = np.cumsum(need) / max(slots, 1)
    chunks = -(-slots // SLOTS_PER_CHUNK)

    def sources_of(chunk: int) -> tuple[np.ndarray, np.ndarray]:
        slot = np.arange(chunk * SLOTS_PER_CHUNK, min(slots, (chunk + 1) * SLOTS_PER_CHUNK))
        point = ((slot + 1).astype(np.uint64) * np.uint64(GOLDEN)).astype(np.float64) / 2.0**64
        return slot, np.minimum(np.searchsorted(upto, point, side="right"), len(upto) - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                counts = np.bincount(sources_of(chunk)[1], minlength=len(need))
                columns = [np.full(len(need), chunk), np.arange(len(need)), counts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(np.int64)) for c in columns], ["chunk", "source_no", "n"]
                )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slot, source = sources_of(chunk)
                order = np.argsort(source, kind="stable")
                first = np.searchsorted(source[order], np.arange(len(need)))
                turn = np.empty(len(slot), dtype=np.int64)
                turn[order] = np.arange(len(slot)) - first[source[order]]
                turn += np.array([s["before"] for s in starts], dtype=np.int64)[source]
                used = turn < need[source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[used]) for x in (slot, source, turn)], ["slot", "source_no", "turn"]
                )

    # Of each chunk of slots, a number per source says where its turns begin.
    counts = spark.range(0, chunks, 1, max(1, min(chunks, 1000))).mapInArrow(
        count, "chunk long, source_no long, n long"
    )
    earlier = Window.partitionBy("source_no").orderBy("chunk")
    begun = counts.withColumn("before", F.sum("n").over(earlier) - F.col("n"))
    starts = begun.groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("source_no", "before"))).alias("starts")
    )
    dealt = starts.mapInArrow(deal, "slot long, source_no long, turn long")
    totals = {r["source_no"]: r["n"] for r in counts.groupBy("source_no").agg(F.sum("n").alias("n")).collect()}
    late = [
        (slots + turn, source, turn)
        for source, wanted in enumerate(need.tolist())
        for turn in range(totals.get(source, 0), wanted)
    ]
    if not late:
        return dealt
    return dealt.unionByName(spark.createDataFrame(late, "slot long, source_no long, turn long"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 512,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Mix the sources to target weights and say how much of each document is taken.

    The sources, ordered by code point with null last, take the ``weights`` in turn
    and share ``share`` times all words (see ``target_words``). Within a source the
    documents are shuffled by hash and their words cut into blocks of
    ``block_words``; the slots of ``slot_schedule`` draw block after block, and
    begin again when a source is used up. The last slot of a source is cut at its
    target, so targets are met to the word.

    Returns, per input row: the id, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words drawn, repeats counted), and ``first_slot`` and ``last_slot``, the
    places in the schedule that draw the first and the last of them. In the order of the
    slots every stretch of the mixture holds the sources in proportion. Null texts and texts of white
    space have no words, and nothing is taken of them. Repeated rows are drawn each
    for itself. Only one row per source reaches the driver. Reruns agree.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    send_package(spark)
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("_source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("_shuffle"),
    ).checkpoint()
    found = (
        rows.groupBy("_source")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.asc_nulls_last("_source"))
        .collect()
    )
    sizes = np.array([row["size"] for row in found], dtype=np.int64)
    target = target_words(sizes, [weights[i % len(weights)] for i in range(len(found))], share, most)
    words = np.minimum(np.round(target), np.floor(most * sizes)).astype(np.int64)
    blocks = -(-sizes // block_words)
    rounds, rest = np.divmod(words, np.maximum(sizes, 1))
    needed = rounds * blocks - (-rest // block_words)
    schema = (
        "_name {}, source_no long, source_size long, target double, _words long, _blocks long, "
        "_start long"
    ).format(rows.schema["_source"].dataType.simpleString())
    start = np.cumsum(sizes) - sizes
    numbers = [sizes.tolist(), target.tolist(), words.tolist(), blocks.tolist(), start.tolist()]
    sources = spark.createDataFrame(
        [(row["_source"], i, *values) for i, (row, *values) in enumerate(zip(found, *numbers, strict=True))],
        schema,
    )
    numbered = rows.join(
        F.broadcast(sources), F.col("_source").eqNullSafe(F.col("_name"))
    ).drop("_source", "_name")
    placed = running_totals(
        numbered, [F.col("source_no"), F.col("_shuffle"), F.col("id")], "size"
    ).withColumn("_at", F.col("before") - F.col("_start"))

    # A document's share of each block that it reaches into.
    last = F.col("_at") + F.greatest(F.col("size") - 1, F.lit(0))
    width = F.lit(block_words)
    slices = placed.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("_at") / width), F.floor(last / width)))
    ).select(
        "*",
        F.greatest("_at", F.col("block") * width).alias("_from"),
        F.least(F.col("_at") + F.col("size"), (F.col("block") + 1) * width).alias("_to"),
    )
    slots = (
        slot_schedule(spark, needed.tolist())
        .join(F.broadcast(sources.drop("_name", "target", "_start")), "source_no")
        .select(
            "source_no",
            (F.col("turn") % F.col("_blocks")).alias("block"),
            (F.col("_words") - F.floor(F.col("turn") / F.col("_blocks")) * F.col("source_size")).alias(
                "_end"
            ),
            "slot",
        )
    )
    drawn = slices.join(slots, ["source_no", "block"], "left").withColumn(
        "_drawn",
        F.greatest(F.least(F.col("_to"), F.col("_end")) - F.col("_from"), F.lit(0)),
    )
    return (
        drawn.groupBy("position")
        .agg(
            *[F.first(c).alias(c) for c in ("id", "size", "source_size", "target")],
            F.coalesce(F.sum(F.when(F.col("_end").isNotNull(), F.col("_drawn"))), F.lit(0))
            .cast("long")
            .alias("taken"),
            *[
                end(F.when(F.col("_end").isNotNull() & (F.col("_drawn") > 0), F.col("slot"))).alias(name)
                for end, name in ((F.min, "first_slot"), (F.max, "last_slot"))
            ],
        )
        .drop("position")
        .withColumnRenamed("id", id_column)
    )


def draw_documents(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mixture as whole documents: each as often as its words are taken, rounded.

    Takes the options of ``mix_sources``. The rows come in the order of the schedule, so
    that every stretch of them holds the sources in proportion; copies of a document lie
    apart. All columns stay as they are. A document
    of which less than half is taken is left out, and so is one without words: null,
    empty or white space. Rows that repeat an id and its text are drawn equally often.
    """
    fates = (
        mix_sources(documents, id_column=id_column, **options)
        .where("taken > 0")
        .groupBy(F.col(id_column).alias("_id"), F.col("size").alias("_size"))
        .agg(
            F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("_times"),
            F.min("first_slot").alias("_first"),
            F.max("last_slot").alias("_last"),
        )
        .where("_times > 0")
        .checkpoint()
    )
    text = options.get("text_column", "text")
    size = F.regexp_count(F.col(text), F.lit(WORD)).cast("long")
    rows = documents.select(whole_row(documents), F.col(id_column).alias("id"), size.alias("words"))
    matched = rows.join(
        broadcast_if_small(fates),
        F.col("id").eqNullSafe(F.col("_id")) & (F.col("words") == F.col("_size")),
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("_times")))
    step = (F.col("_last") - F.col("_first")) / F.greatest(F.col("_times") - 1, F.lit(1))
    return (
        matched.withColumn("copy", copies)
        .select("row", (F.col("_first") + step * (F.col("copy") - 1)).alias("slot"), F.xxhash64("id").alias("tie"))
        .repartitionByRange("slot", "tie")
        .sortWithinPartitions("slot", "tie")
        .select("row.*")
    )
