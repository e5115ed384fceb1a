"""Packing of tokenized documents into training sequences of limited size."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bpe_transducer import load_vocabulary, transducer
from fleetlens.llm.ordering import running_totals
from fleetlens.llm.workers import send_package, small_batches
from fleetlens.session import ensure_checkpoint_dir

PIECES = "id {}, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold.

    ``attention`` bounds the sum of squared piece lengths, which is what attention
    within documents costs. Left at None, a limit follows from ``tokens`` and
    never binds.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        whole = (self.tokens, self.documents or self.tokens, self.attention or self.tokens**2)
        return np.array(whole, dtype=np.int64)


def cut_documents(
    documents: DataFrame,
    vocabulary_path: str,
    tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, cut what exceeds ``tokens``.

    One row per piece: id, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers). A null or
    empty text is one piece that holds the end id alone.
    """
    send_package(documents.sparkSession)
    vocabulary = documents.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = transducer(vocabulary.value)
        for batch in small_batches(batches, keeps=vocabulary.value.name):
            owner, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(tokenizer.ids(batch.column(1).to_pylist())):
                data = np.append(ids, end_id).astype("<u4").tobytes()
                for number, at in enumerate(range(0, len(data), 4 * tokens)):
                    part = data[at : at + 4 * tokens]
                    owner.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(values, pa.int64()) for values in (start, length, crc)),
                ],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), text)
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, PIECES.format(id_type)).withColumnRenamed("id", id_column)


def plan_bins(counts: dict[int, int], limits: Limits, rule: str = "norm") -> dict[str, np.ndarray]:
    """Vector best-fit over how many pieces there are of each length.

    Pieces of one length are alike, and so are bins that hold the same lengths.
    Longest first, each group of pieces goes to the group of open bins that has
    room under every limit and fits best: by ``norm``, the least room left over in
    the sense of the Euclidean norm; by ``dot``, the greatest product of demand
    and room. New bins open only when nothing fits. The work depends on the number
    of lengths, not of pieces.

    Returns runs over the pieces in order of falling length: the run's ``first``
    piece, its first ``bin``, the pieces ``per_bin`` and their ``offset``.
    """
    if rule not in ("norm", "dot"):
        raise ValueError("rule must be 'norm' or 'dot'")
    full = limits.vector()
    room = np.empty((0, 3), dtype=np.int64)  # of each group of bins that are alike
    first_bin = np.empty(0, dtype=np.int64)
    bins = np.empty(0, dtype=np.int64)
    runs: list[tuple[int, int, int, int]] = []
    placed = opened = 0
    for length in sorted(counts, reverse=True):
        demand = np.array([length, 1, length * length], dtype=np.int64)
        if (demand > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a limit of one sequence")
        left = counts[length]
        while left:
            fits = np.flatnonzero((room >= demand).all(axis=1))
            if len(fits):
                if rule == "norm":
                    score = np.square((room[fits] - demand) / full).sum(axis=1)
                else:
                    score = -(room[fits] / full) @ (demand / full)
                best = int(fits[np.argmin(score)])
            else:
                new = -(-left // int((full // demand).min()))
                room = np.vstack([room, full])
                first_bin, bins = np.append(first_bin, opened), np.append(bins, new)
                opened += new
                best = len(bins) - 1
            per_bin = int((room[best] // demand).min())
            runs.append((placed, int(first_bin[best]), per_bin, int(full[0] - room[best, 0])))
            filled, rest = divmod(min(left, per_bin * int(bins[best])), per_bin)
            # Bins that got fewer pieces, or none, form groups of their own.
            groups = [(filled, per_bin), (1 if rest else 0, rest)]
            groups.append((int(bins[best]) - filled - (1 if rest else 0), 0))
            at, space = int(first_bin[best]), room[best].copy()
            keep = np.arange(len(bins)) != best
            room, first_bin, bins = room[keep], first_bin[keep], bins[keep]
            for many, pieces in groups:
                if many:
                    room = np.vstack([room, space - pieces * demand])
                    first_bin, bins = np.append(first_bin, at), np.append(bins, many)
                    at += many
            placed += filled * per_bin + rest
            left -= filled * per_bin + rest
        usable = (room[:, 0] > 0) & (room[:, 1] > 0)
        room, first_bin, bins = room[usable], first_bin[usable], bins[usable]
    columns = np.array(runs, dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("first", "bin", "per_bin", "offset"), columns, strict=True))


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    limits: Limits | None = None,
    rule: str = "norm",
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents into few sequences by vector best-fit.

    Returns the pieces of ``cut_documents`` with ``sequence_id`` and ``offset``:
    the pieces of a sequence follow each other from 0 without gaps. Only the count
    of pieces per length reaches the driver (at most ``limits.tokens`` numbers);
    bins are chosen there for whole groups of pieces, and each piece finds its
    place from its rank in the order of lengths.

    Null and empty texts are packed as their end id. Repeated ids or rows are
    packed each for itself. An empty table gives an empty result.
    """
    limits = limits or Limits()
    ensure_checkpoint_dir(documents.sparkSession)
    # A piece that must fit alone cannot be longer than its attention cost allows.
    longest = min(limits.tokens, int(limits.vector()[2] ** 0.5))
    pieces = cut_documents(
        documents, vocabulary_path, longest, end_id, id_column, text_column
    ).checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = plan_bins(counts, limits, rule)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            length = batch.column("length").to_numpy()
            run = np.searchsorted(runs["first"], position, side="right") - 1
            nth, within = np.divmod(position - runs["first"][run], runs["per_bin"][run])
            columns = [batch.column(i) for i in range(batch.num_columns - 2)]
            columns.append(pa.array(runs["bin"][run] + nth))
            columns.append(pa.array(runs["offset"][run] + within * length))
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    names = pieces.columns
    order = [-F.col("length"), F.xxhash64(id_column, "piece", "ids_crc32"), F.col("start")]
    ranked = running_totals(pieces, order, "length").select(*names, "position", "before")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)
