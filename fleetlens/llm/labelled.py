"""Labelled documents for fitting, and sums of small matrices over partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
SUM_PARTS = 32


def is_held_out(id_column: str) -> Column:
    """Whether a row is kept from fitting: a fifth of all ids, by checksum; null ids too."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_labelled: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``text`` and ``y`` (0 or 1) of labelled documents that are not held out.

    At most about ``max_labelled`` labels are used, drawn by hash, which is what
    makes them safe to broadcast. Null labels are left out; of several labels for
    one id the highest counts.
    """
    usable = (
        labels.where(F.col(label).isNotNull() & ~is_held_out(id_column))
        .groupBy(F.col(id_column).alias("_id"))
        .agg(F.max(label).cast("double").alias("y"))
    )
    share = min(1.0, max_labelled / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select(
        F.col(id_column).alias("_doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    return texts.join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("text", "y")


def partition_sums(
    rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum of ``measure`` over all batches; one total reaches the driver.

    Meant for the labelled rows, whose number is bounded: a few partitions each make a
    total, and one task adds these up in the order of the partitions, so that reruns agree.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.tobytes()])], ["part", "total"])

    def add_up(parts: pa.Table) -> pa.Table:
        total = np.zeros(size)
        for one in parts.sort_by("part")["total"]:
            total += np.frombuffer(one.as_buffer())
        return pa.table({"total": [total.tobytes()]})

    parts = rows.coalesce(SUM_PARTS).mapInArrow(add, "part long, total binary")
    found = parts.groupBy().applyInArrow(add_up, "total binary").collect()
    return np.frombuffer(found[0]["total"]).copy() if found else np.zeros(size)
