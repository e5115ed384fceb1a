"""Packing of documents along a space-filling curve, so that a sequence holds similar texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bpe_transducer import load_vocabulary, transducer
from fleetlens.llm.ordering import running_totals
from fleetlens.llm.sharding import hilbert_index
from fleetlens.llm.workers import send_package, small_batches
from fleetlens.session import work_dir

FEATURES = 1024  # length of the hashed document vectors
AXES = 3
BITS = 8


def pack_along_curve(
    documents: DataFrame,
    vocabulary_path: str,
    tokens: int = 4096,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Lay all documents end to end along a Hilbert curve and cut sequences of ``tokens``.

    A document's vector counts its hashed tokens; a random projection takes it to three
    dimensions. Cells of equal shares of the documents give its place on the curve, where
    neighbours use similar words. Every sequence is full but the last, so padding does not
    grow with the corpus; a document that reaches over an end goes on in the next sequence.

    One row per piece: the id, ``start`` (the document's tokens before it), ``ids`` (the
    tokens as little-endian unsigned 32-bit numbers), ``doc_tokens`` (``end_id`` included),
    ``sequence_id`` and ``offset`` in the sequence. Texts are tokenized once, to a table in
    the checkpoint folder; only their lengths and places are sorted.

    Null and empty texts are packed as their end id. Repeated ids or rows are packed each
    for itself, equal texts side by side. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    send_package(spark)
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    axes = [f"axis{i}" for i in range(AXES)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = transducer(vocabulary.value)
        directions = np.random.default_rng(11).standard_normal((FEATURES, AXES))
        for batch in small_batches(batches, keeps=vocabulary.value.name):
            texts, counts, places = [], [], []
            for ids in tokenizer.ids(batch.column(1).to_pylist()):
                hashed = np.bincount(ids.astype(np.int64) * 40503 % FEATURES, minlength=FEATURES)
                weights = np.log1p(hashed)
                places.append(weights @ directions / max(np.linalg.norm(weights), 1.0))
                texts.append(np.append(ids, end_id).astype("<u4").tobytes())
                counts.append(len(ids) + 1)
            where = np.array(places).reshape(-1, AXES)
            columns = [batch.column(0), pa.array(texts, pa.binary()), pa.array(counts, pa.int64())]
            columns += [pa.array(where[:, i]) for i in range(AXES)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "tokens", *axes])

    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, ids binary, tokens long, " + ", ".join(f"{axis} double" for axis in axes)
    folder = work_dir(spark, "curve_packing")
    encoded = rows.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id())
    encoded.write.parquet(folder)
    stored = spark.read.parquet(folder)

    narrow = stored.select("row", "tokens", *axes)
    narrow = narrow.select("row", "tokens", *axes, hilbert_index(_cells(narrow, axes), BITS).alias("curve"))
    order = [F.col("curve"), *[F.col(axis) for axis in axes], F.col("row")]
    placed = running_totals(narrow, order, "tokens").select("row", "before")
    return (
        stored.select("row", "id", "ids", "tokens")
        .join(placed, "row")
        .select(F.col("id").alias(id_column), F.col("tokens").alias("doc_tokens"), F.inline(_pieces(tokens)))
        .select(id_column, "start", "ids", "doc_tokens", "sequence_id", "offset")
    )


def _cells(rows: DataFrame, axes: list[str]) -> list[Column]:
    """Which of 2**BITS equal shares of the rows each axis falls in."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    borders = rows.agg(*[F.percentile_approx(axis, shares, 10_000) for axis in axes]).first()

    def cell(axis: str, ends: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col(axis)))

    return [cell(axis, sorted(set(ends or [0.0]))) for axis, ends in zip(axes, borders, strict=True)]


def _pieces(tokens: int) -> Column:
    """What each sequence takes of a document that has ``before`` tokens ahead of it."""
    end = F.col("before") + F.col("tokens")

    def piece(sequence: Column) -> Column:
        first = F.greatest(F.col("before"), sequence * tokens)
        length = F.least(end, (sequence + 1) * tokens) - first
        start = first - F.col("before")
        part = F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(
            start.alias("start"),
            part.alias("ids"),
            sequence.alias("sequence_id"),
            (first - sequence * tokens).alias("offset"),
        )

    first, last = (F.floor(place / tokens).cast("long") for place in (F.col("before"), end - 1))
    return F.transform(F.sequence(first, last), piece)
