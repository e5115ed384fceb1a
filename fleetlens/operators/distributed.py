"""Distributed building blocks: size-checked broadcast and gap-free global numbering.

Both avoid the two classic single-task bottlenecks: broadcasting a side whose
size grows with the data, and a window with no partition key (which Spark runs
in one task).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
)

from fleetlens.session import ensure_checkpoint_dir

# A side is broadcast only when a count proves it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Rows each numbering range aims at at most; inputs up to SINGLE_WINDOW_ROWS
# are numbered by one ordered window; above that there are at least as many
# ranges as shuffle partitions (ranges of MIN_ROWS_PER_RANGE rows or more).
# A task sorts whole ranges, so their size bounds its memory.
DEFAULT_ROWS_PER_RANGE = 100_000
SINGLE_WINDOW_ROWS = 100_000
MIN_ROWS_PER_RANGE = 50_000
# Rows a single task expands for one run of identical copies.
COPY_CHUNK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; larger sides stay shuffle joins.

    The count is one small job over the candidate side (reference data such as
    the lifecycle table). Above the bound the hint is withheld, so Catalyst and
    AQE choose a shuffle join that scales with the data.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_splitting_hot_keys(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    hot_rows: int = 1_000_000,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join a large, skewed side with a side too big to broadcast whole.

    Keys holding more than ``hot_rows`` rows of ``big`` are found with one
    aggregation (combined map-side). Rows of those keys join a broadcast of
    the matching ``small`` rows, so no single task receives a hot key; all
    other rows take an ordinary shuffle join. There are at most
    ``rows(big) / hot_rows`` hot keys, and their ``small`` rows are counted
    before they are broadcast (too many: a plain shuffle join instead).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    counts = big.where(F.col(big_key).isNotNull()).groupBy(big_key).count()
    hot = counts.where(F.col("count") > hot_rows).select(F.col(big_key).alias("_hot"))
    hot_small = small.join(F.broadcast(hot), small[small_key] == hot["_hot"], "left_semi")
    if hot_small.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        # The hot keys match too many rows to broadcast: a plain shuffle join,
        # whose skewed partitions AQE's skew-join handling splits.
        return big.join(small, big[big_key] == small[small_key], how)
    is_hot = big.join(F.broadcast(hot), big[big_key] == hot["_hot"], "left_semi")
    not_hot = big.join(F.broadcast(hot), big[big_key] == hot["_hot"], "left_anti")
    hot_part = is_hot.join(F.broadcast(hot_small), is_hot[big_key] == hot_small[small_key], how)
    cold_part = not_hot.join(small, not_hot[big_key] == small[small_key], how)
    # Both parts list big's columns then small's, so they line up by position.
    return hot_part.union(cold_part)


def _ascending_key(expr: Column, data_type, descending: bool, nulls_last: bool) -> Column:
    """Rewrite a sort key so that ascending, nulls-first order gives the wanted order."""
    key = expr
    if descending:
        if isinstance(data_type, BooleanType):
            key = ~expr
        elif isinstance(data_type, (FloatType, DoubleType, DecimalType)):
            key = -expr
        elif isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
            # Widen first so negating the smallest integer cannot overflow.
            key = -expr.cast("decimal(20,0)")
        else:
            raise TypeError(f"descending order needs a number or boolean, not {data_type}")
    if nulls_last:
        return F.struct(expr.isNull().alias("n"), key.alias("v"))
    return key


def number_rows(
    df: DataFrame,
    order: Sequence[tuple[str, bool, bool]],
    name: str = "row_no",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    copy_chunk: int = COPY_CHUNK,
    unique: bool = False,
) -> DataFrame:
    """Number every row 1..n without gaps in the given order, in parallel.

    ``order`` lists ``(column, descending, nulls_last)``. Rows tied on the order
    get consecutive numbers in an unspecified order; identical rows are free to
    swap, so the numbering is as deterministic as the order allows.

    Plan: identical rows are collapsed to one row with a count (map-side
    partial aggregation, so one key holding a third of the data costs one
    row); the distinct rows are range-partitioned on the order key, and the
    partition assignment is frozen by a reliable checkpoint; each range gets
    its start from the running total of range sizes (one row per range, so a
    bounded broadcast); rows are numbered inside their range; copies are
    expanded back, in chunks so no task expands an unbounded run. When a
    count proves there are at most ``SINGLE_WINDOW_ROWS`` distinct rows, the
    range split is skipped and one ordered window numbers them. The input is
    computed once: the collapsed rows are checkpointed before anything else.
    ``unique=True`` says that no two rows are identical, which saves the grouping.
    """
    ensure_checkpoint_dir(df.sparkSession)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(df.columns)
    if unique:
        grouped = df.withColumn("_copies", F.lit(1).cast("long"))
    else:
        grouped = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
            F.count(F.lit(1)).alias("_copies")
        )

    keys = [
        _ascending_key(F.col(f"`{c}`"), types[c], desc, nulls_last).alias(f"_k{i}")
        for i, (c, desc, nulls_last) in enumerate(order)
    ]
    # Remaining orderable columns break ties so the order inside a range is total.
    order_names = {c for c, _, _ in order}
    rest = [
        F.col(f"`{c}`")
        for c in cols
        if c not in order_names and not isinstance(types[c], MapType)
    ]
    keyed = grouped.select("*", *keys, F.xxhash64(*[F.col(f"`{c}`") for c in cols]).alias("_h"))
    key_names = [f"_k{i}" for i in range(len(order))] + ["_h"]

    # One pass over the (possibly expensive) input: the collapsed rows are
    # written to reliable storage, and sizing, range sampling and numbering
    # all read that checkpoint instead of recomputing the input.
    # The sizes are observed while the checkpoint is written: no extra job.
    sizes_seen = Observation(f"number_rows_{uuid.uuid4().hex}")
    keyed = keyed.observe(
        sizes_seen, F.count(F.lit(1)).alias("n"), F.max("_copies").alias("m")
    ).checkpoint(eager=True)
    stats = sizes_seen.get
    distinct, longest_run = stats["n"], stats["m"] or 0
    ranges = max(1, -(-distinct // max(1, rows_per_range)))
    if distinct > min(SINGLE_WINDOW_ROWS, rows_per_range):
        parallel = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        ranges = max(2, ranges, min(parallel, -(-distinct // MIN_ROWS_PER_RANGE)))
    order_cols = [*[F.col(k) for k in key_names], *rest]

    if ranges == 1:
        # The count proves the input is small: a single ordered window over
        # at most SINGLE_WINDOW_ROWS distinct rows.
        numbered = keyed.withColumns({"_range": F.lit(0), "_before": F.lit(0).cast("long")})
        numbered = numbered.withColumn(
            "_upto",
            F.sum("_copies").over(
                Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(
                    Window.unboundedPreceding, 0
                )
            ),
        )
    else:
        ranged = keyed.repartitionByRange(ranges, *[F.col(k) for k in key_names]).withColumn(
            "_range", F.spark_partition_id()
        )
        # The reliable checkpoint freezes each row's range, so a recomputed
        # task cannot move rows between ranges after their starts are known.
        ranged = ranged.checkpoint(eager=True)
        sizes = ranged.groupBy("_range").agg(F.sum("_copies").alias("_size"))
        # One row per range: the running total runs over ``ranges`` rows only.
        starts = sizes.select(
            "_range",
            F.coalesce(
                F.sum("_size").over(
                    Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
            .cast("long")
            .alias("_before"),
        )
        within = Window.partitionBy("_range").orderBy(*order_cols)
        # As many tasks as ranges, whatever the session's number of shuffle partitions.
        numbered = ranged.repartition(ranges, "_range").withColumn(
            "_upto", F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, 0))
        ).join(F.broadcast(starts), "_range")
    first = F.col("_before") + F.col("_upto") - F.col("_copies") + F.lit(1)
    numbered = numbered.withColumn("_first", first)
    out_cols = [F.col(name).cast("long").alias(name), *[F.col(f"`{c}`") for c in cols]]

    # Ordinary rows: expand their (few) copies in place.
    small = numbered.where(F.col("_copies") <= copy_chunk).withColumn(
        name,
        F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)),
    )
    if longest_run <= copy_chunk:
        return small.select(*out_cols)
    # Runs longer than a chunk: split into chunks, spread the chunks over tasks,
    # then expand each chunk.
    chunk_count = F.floor((F.col("_copies") - 1) / F.lit(copy_chunk)).cast("long")
    big = (
        numbered.where(F.col("_copies") > copy_chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunk_count)))
        .repartition("_first", "_chunk")
    )
    chunk_first = F.col("_first") + F.col("_chunk") * F.lit(copy_chunk)
    chunk_last = F.least(
        chunk_first + F.lit(copy_chunk - 1), F.col("_first") + F.col("_copies") - 1
    )
    big = big.withColumn(name, F.explode(F.sequence(chunk_first, chunk_last)))
    return small.select(*out_cols).unionByName(big.select(*out_cols))
