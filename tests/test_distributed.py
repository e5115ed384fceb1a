"""Global numbering and size-checked broadcast, against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from fleetlens.operators.distributed import broadcast_if_small, number_rows


def _brute(rows, key):
    ordered = sorted(rows, key=key)
    return [(i + 1, *r) for i, r in enumerate(ordered)]


def test_numbering_multi_range_with_hot_key_and_copies(spark):
    rnd = random.Random(7)
    rows = [(f"{rnd.randrange(50):04d}", rnd.randrange(3)) for _ in range(400)]
    rows += [("0007", 1)] * 150  # one hot id holding a quarter of the rows
    df = spark.createDataFrame(rows, "id string, v int").repartition(5)
    got = number_rows(df, [("id", False, False)], rows_per_range=7, copy_chunk=4).collect()
    numbers = sorted(r.row_no for r in got)
    assert numbers == list(range(1, len(rows) + 1))
    # Ascending by id: every id's numbers lie before every larger id's numbers.
    by_id = {}
    for r in got:
        by_id.setdefault(r.id, []).append(r.row_no)
    spans = sorted((min(v), max(v), k) for k, v in by_id.items())
    assert [k for _, _, k in spans] == sorted(by_id)
    assert all(spans[i][1] < spans[i + 1][0] for i in range(len(spans) - 1))
    assert len(by_id["0007"]) == sum(1 for r in rows if r[0] == "0007")


def test_numbering_descending_nulls_first_matches_brute_force(spark):
    rows = [(i, None if i % 7 == 0 else float((i * 37) % 11)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, m double")
    got = number_rows(df, [("m", True, False), ("id", False, False)], name="rank", rows_per_range=9)
    got = sorted((r["rank"], r.id, r.m) for r in got.collect())

    def key(r):
        return (r[1] is not None, -(r[1] or 0.0), r[0])

    assert got == _brute(rows, key)


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 13:02d}", i % 5) for i in range(200)]
    a = number_rows(spark.createDataFrame(rows, "k string, x int").repartition(1), [("k", False, False), ("x", False, False)], rows_per_range=11)
    b = number_rows(spark.createDataFrame(rows, "k string, x int").repartition(7), [("k", False, False), ("x", False, False)], rows_per_range=5)
    assert sorted(a.collect()) == sorted(b.collect())


def test_numbering_spreads_ranges_over_as_many_tasks(spark):
    # The session has 4 shuffle partitions; more rows must mean more tasks, not larger ones.
    numbered = number_rows(spark.range(2000), [("id", False, False)], rows_per_range=100)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(_range#\d+, 20\), REPARTITION_BY_NUM", plan)
    assert sorted((r.row_no, r.id) for r in numbered.collect()) == [(i + 1, i) for i in range(2000)]


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert number_rows(df, [("id", False, False)]).collect() == []


def test_long_copy_runs_are_expanded_in_chunks(spark):
    same = spark.range(12).select(F.lit("same").alias("id"))
    other = spark.createDataFrame([("a",), ("z",), ("z",)], "id string")
    df = same.unionByName(other)
    got = number_rows(df, [("id", False, False)], rows_per_range=3, copy_chunk=5).collect()
    assert sorted((r.row_no, r.id) for r in got) == (
        [(1, "a")] + [(i, "same") for i in range(2, 14)] + [(14, "z"), (15, "z")]
    )


def test_broadcast_only_when_counted_small(spark):
    small = spark.range(10)
    big = spark.range(100)
    joined_small = spark.range(1000).join(broadcast_if_small(small, max_rows=20), "id")
    joined_big = spark.range(1000).join(broadcast_if_small(big, max_rows=20), "id")
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()


def test_join_splitting_hot_keys_matches_plain_join(spark):
    from fleetlens.operators.distributed import join_splitting_hot_keys

    big = spark.createDataFrame(
        [("hot", i) for i in range(40)] + [(f"k{i % 5}", i) for i in range(20)] + [(None, 0), ("none", 1)],
        "dev string, n int",
    )
    small = spark.createDataFrame(
        [("hot", "H"), ("hot", "H2"), ("k1", "A"), ("k2", "B"), ("k9", "Z")], "uid string, name string"
    )
    for how in ("inner", "left"):
        split = join_splitting_hot_keys(big, small, "dev", "uid", how=how, hot_rows=10)
        plain = big.join(small, big["dev"] == small["uid"], how)
        assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
