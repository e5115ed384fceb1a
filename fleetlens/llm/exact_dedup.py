"""Exact de-duplication by sorting content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import whole_row
from fleetlens.llm.workers import send_package
from fleetlens.operators.distributed import broadcast_if_small
from fleetlens.session import ensure_checkpoint_dir

ORDER_BYTES = 24


def find_copies(
    documents: DataFrame,
    keep: str = "smallest",
    normalised: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose texts are equal, byte for byte.

    Sampled splitters deal the rows into ranges of their content, Spark's external
    sort puts equal texts side by side, and each text is compared in full with its
    neighbour. The id is part of the order, so a group of any size may span many
    ranges. Groups cut by a range border are put together from one summary row per
    border.

    ``normalised`` is compared in place of the text column; null counts as empty.
    Returns one row per input row: the id, ``keep_id`` (the ``smallest`` or
    ``largest`` id of the group), ``group_size``, ``kept`` and ``text_sha256``.
    Exactly one row of each group is kept, also when ids repeat. A null id is kept
    only if the whole group has none.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    ensure_checkpoint_dir(documents.sparkSession)
    send_package(documents.sparkSession)
    text = F.coalesce(F.col(text_column) if normalised is None else normalised, F.lit(""))
    best_first = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    # The splitters are samples of the key, so it holds a digest, not the whole text.
    content = ["_start", "text_sha256"]
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.substring(text.cast("binary"), 1, ORDER_BYTES).alias("_start"),
        text.alias("_text"),
    )
    ranges = rows.repartitionByRange(*content, best_first("id")).sortWithinPartitions(
        *content, "_text", best_first("id")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    runs = (
        ranges.select("id", "text_sha256", "_text")
        .mapInArrow(
            _runs,
            f"id {id_type}, text_sha256 string, keep_id {id_type}, group_size long, "
            "first boolean, at_border boolean",
        )
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    # At most two runs of each range touch a border.
    best = F.min if keep == "smallest" else F.max
    borders = (
        runs.where("first and at_border")
        .groupBy("text_sha256")
        .agg(
            F.sum("group_size").alias("_size"),
            best("keep_id").alias("_keep"),
            F.min("_range").alias("_first_range"),
        )
    )
    joined = runs.join(F.broadcast(borders), "text_sha256", "left")
    starts_group = F.coalesce(F.col("_range") == F.col("_first_range"), F.lit(True))
    return joined.select(
        F.col("id").alias(id_column),
        F.when(F.col("_size").isNull(), F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("first") & starts_group).alias("kept"),
        "text_sha256",
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal texts in sorted rows; only ids and digests are held back."""
    ids, digests, begins = [], [], []
    last = None
    for batch in batches:
        texts = batch.column(2)
        if not len(texts):
            continue
        begin = np.ones(len(texts), dtype=bool)
        begin[0] = last is None or last != texts[0].as_py()
        begin[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        last = texts[-1].as_py()
        ids.append(batch.column(0))
        digests.append(batch.column(1))
        begins.append(begin)
    if not ids:
        return
    first = np.concatenate(begins)
    starts = np.flatnonzero(first)
    run = np.cumsum(first) - 1
    sizes = np.diff(np.append(starts, len(first)))
    keepers = pa.chunked_array(ids).take(pa.array(starts)).combine_chunks()
    border = (run == 0) | (run == len(starts) - 1)
    at = 0
    for part, digest in zip(ids, digests, strict=True):
        here = slice(at, at + len(part))
        at += len(part)
        yield pa.RecordBatch.from_arrays(
            [
                part,
                digest,
                keepers.take(pa.array(run[here])),
                pa.array(sizes[run[here]]),
                pa.array(first[here]),
                pa.array(border[here]),
            ],
            ["id", "text_sha256", "keep_id", "group_size", "first", "at_border"],
        )


def drop_copies(
    documents: DataFrame,
    keep: str = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Documents with one row left of each group of equal texts, all columns unchanged.

    Null and empty texts are equal to each other, so one of them stays. Of rows that repeat
    an id and its text, one stays. An empty table gives an empty result.
    """
    copies = find_copies(documents, keep, None, id_column, text_column).select(
        F.col(id_column).alias("_id"), F.col("text_sha256").alias("_sha"), "kept"
    )
    # Rows that repeat an id together with its text can't be told apart by a join.
    fates = copies.groupBy("_id", "_sha").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("kept").alias("_kept")
    ).checkpoint()
    digest = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    rows = documents.select(whole_row(documents), F.col(id_column).alias("id"), digest.alias("sha"))
    matched = rows.join(
        broadcast_if_small(fates.where("_kept")),
        F.col("id").eqNullSafe(F.col("_id")) & (F.col("sha") == F.col("_sha")),
    )
    single = matched.where("_rows = 1").select("row.*")
    if fates.where("_kept and _rows > 1").isEmpty():
        return single
    repeated = matched.where("_rows > 1").dropDuplicates(["_id", "_sha"]).select("row.*")
    return single.unionByName(repeated)
