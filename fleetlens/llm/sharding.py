"""Shards of near-equal size along a Hilbert curve through the documents' metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetlens.llm.ordering import running_totals
from fleetlens.session import ensure_checkpoint_dir


def hilbert_index(axes: Sequence[Column], bits: int) -> Column:
    """Place of a grid cell on the Hilbert curve; ``axes`` hold 0 to 2**bits - 1.

    Cells that follow each other on the curve are neighbours in the grid, so a run
    of the curve covers a compact box. From the highest bit down, each axis either
    mirrors the first axis or swaps its lower bits with it; then the axes are
    Gray-coded and their bits interleaved.
    """
    n = len(axes)
    zero = F.lit(0).cast("long")

    def places(lowest: int) -> Column:
        return F.array(
            *[
                F.struct(F.lit(bit).alias("bit"), F.lit(axis).alias("axis"))
                for bit in range(bits - 1, lowest - 1, -1)
                for axis in range(n)
            ]
        )

    def bit_at(value: Column, bit: Column) -> Column:
        return F.call_function("shiftright", value, bit).bitwiseAND(F.lit(1))

    def turn(cell: Column, place: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), place["bit"]) - 1
        own = F.get(cell, place["axis"])
        mirrored = bit_at(own, place["bit"]) == 1
        swap = F.get(cell, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            cell,
            lambda value, axis: F.when(
                axis == 0, value.bitwiseXOR(F.when(mirrored, low).otherwise(swap))
            )
            .when((axis == place["axis"]) & ~mirrored, value.bitwiseXOR(swap))
            .otherwise(value),
        )

    def all_xor(values: Column) -> Column:
        return F.aggregate(values, zero, lambda acc, value: acc.bitwiseXOR(value))

    def interleave(cell: Column) -> Column:
        last = F.get(cell, F.lit(n - 1))
        flip = all_xor(
            F.array(zero, *[F.call_function("shiftright", last, F.lit(k)) for k in range(1, bits)])
        )
        return F.aggregate(
            places(0),
            zero,
            lambda acc, place: acc * 2
            + bit_at(F.get(cell, place["axis"]).bitwiseXOR(flip), place["bit"]),
        )

    cell = F.array(*[axis.cast("long") for axis in axes])
    if bits > 1:
        cell = F.aggregate(places(1), cell, turn)
    # One-element arrays name a value, so that each step is worked out once.
    gray = F.transform(
        F.array(cell), lambda c: F.transform(c, lambda _, axis: all_xor(F.slice(c, 1, axis + 1)))
    )
    return F.get(F.transform(gray, interleave), F.lit(0))


def _borders(rows: DataFrame, name: str, bits: int) -> list:
    """The values at which the column's quantiles end; null does not count."""
    parts = 1 << bits
    if isinstance(rows.schema[name].dataType, NumericType):
        shares = [i / parts for i in range(1, parts)]
        return rows.agg(F.percentile_approx(_sortable(rows, name), shares, 10_000)).first()[0] or []
    counts = (
        rows.select(_sortable(rows, name).alias("value"))
        .where("value is not null")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    ranks = F.array(*[F.lit(-(-total * i // parts)).cast("long") for i in range(1, parts)])
    inside = F.exists(ranks, lambda rank: (F.col("before") < rank) & (rank <= F.col("before") + F.col("n")))
    placed = running_totals(counts, [F.col("value")], "n")
    return [row["value"] for row in placed.where(inside).select("value").collect()]  # one a quantile at most


def _sortable(rows: DataFrame, name: str) -> Column:
    """The column as a number or as a whole text."""
    return F.col(name).cast("double" if isinstance(rows.schema[name].dataType, NumericType) else "string")


def _grid_cell(rows: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Each dimension's quantile, 0 to 2**bits - 1; null counts as lowest."""
    return [_borders_below(_sortable(rows, name), _borders(rows, name, bits)) for name in dimensions]


def _borders_below(value: Column, borders: list) -> Column:
    """How many different borders are less than the value."""
    if not borders:
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, sorted(set(borders)))), lambda border: border < value)
    return F.size(below)


def shard_documents(
    documents: DataFrame,
    shards: int = 16,
    dimensions: Sequence[str] = ("source", "lang", "n_chars"),
    bits: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut the documents into ``shards`` runs of a Hilbert curve, near equal in bytes.

    The dimensions are quantised by their quantiles over all rows. Rows are ordered
    by their cell's place on the curve, so each shard spans a narrow range of every
    dimension and a reader can skip shards by file statistics. A document counts
    its UTF-8 bytes plus one. Equal texts stand together whatever their metadata, at
    the first of their places, and a cut that would part them moves to the nearer end
    of the group, unless the group exceeds a quarter of a shard.

    Returns the id, ``size``, ``text_crc32``, ``curve`` (its text's place on the curve),
    ``shard`` and ``slot`` (place in the shard, gapless from 0). Null metadata
    counts as lowest; a null text has size 1 and no checksum bytes; repeated rows
    get slots of their own; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    cell = _grid_cell(documents, dimensions, bits)
    rows = documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        hilbert_index(cell, bits).alias("curve"),
        F.xxhash64(text).alias("_text"),
    )
    rows = _at_first_place(rows.checkpoint())
    order = [F.col("curve"), F.col("_text"), F.col("text_crc32"), F.xxhash64("id"), F.col("id")]
    placed = running_totals(rows, order, "size").checkpoint()
    total = placed.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 0
    cuts = _cuts(placed, [total * i // shards for i in range(1, shards)], total // (4 * shards))
    middle = F.col("before") + F.col("size") / 2
    shard = sum((F.when(middle >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    sharded = placed.withColumn("shard", shard.cast("int"))
    starts = sharded.groupBy("shard").agg(F.min("position").alias("_start"))  # a row per shard
    return sharded.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        "curve",
        "shard",
        (F.col("position") - F.col("_start")).alias("slot"),
    )


def _at_first_place(rows: DataFrame) -> DataFrame:
    """Move equal texts that lie apart on the curve to the first of their places."""
    group = ["_text", "text_crc32"]
    apart = (
        rows.groupBy(*group)
        .agg(F.min("curve").alias("_first"), F.max("curve").alias("_last"))
        .where("_first < _last")
        .drop("_last")
        .checkpoint()
    )
    return rows.join(apart, group, "left").withColumn("curve", F.coalesce("_first", "curve")).drop("_first")


def _cuts(placed: DataFrame, cuts: list[int], largest: int) -> list[int]:
    """Move cuts out of groups of equal texts of up to ``largest`` bytes."""
    group = ["curve", "_text", "text_crc32"]
    end = F.col("before") + F.col("size")
    hit = F.exists(
        F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: (F.col("before") <= c) & (c < end)
    )
    parted = placed.where(hit).select(*group).distinct()  # at most a row per cut
    extents = (
        placed.join(F.broadcast(parted), group, "left_semi")
        .groupBy(*group)
        .agg(F.min("before").alias("first"), F.max(end).alias("last"))
        .collect()
    )
    for row in extents:
        if row["last"] - row["first"] <= largest:
            cuts = [
                cut
                if not row["first"] < cut < row["last"]
                else min(row["first"], row["last"], key=lambda edge, cut=cut: abs(edge - cut))
                for cut in cuts
            ]
    return cuts
