"""Classifiers by held-out accuracy; shards and mixtures by their laws. Texts are made up."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.exact_dedup import drop_copies
from fleetlens.llm.mixing import draw_documents, mix_sources, slot_schedule, target_words
from fleetlens.llm.ngram_join import drop_similar
from fleetlens.llm.quality import fit_quality, isotonic, score_quality
from fleetlens.llm.sharding import hilbert_index, shard_documents
from fleetlens.llm.tables import table
from fleetlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def held_out_accuracy(scored, labels, label: str) -> float:
    both = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    return both.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_models_on_held_out_documents(spark, data_root, odd_documents, odd_rows, no_documents):
    documents, labels = (table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    quality = fit_quality(documents, labels)
    scored = score_quality(documents, quality)
    assert held_out_accuracy(scored, labels, "quality") > 0.95
    assert scored.where("score < 0 or score > 1 or score is null").isEmpty()
    toxicity = fit_toxicity(documents, labels)
    assert held_out_accuracy(score_toxicity(documents, toxicity), labels, "toxic") > 0.97
    for score, model in ((score_quality, quality), (score_toxicity, toxicity)):
        assert score(odd_documents, model).where("score is not null").count() == len(odd_rows)
        assert score(no_documents, model).count() == 0
    assert drop_toxic(odd_documents, toxicity).columns == odd_documents.columns
    # Without labels there is nothing to learn.
    unsure = fit_quality(documents.limit(5), labels.limit(0))
    assert unsure.scores(["any text", ""]).tolist() == [0.5, 0.5]
    assert fit_toxicity(documents.limit(5), labels.limit(0)).scores([""]).tolist() == [0.5]


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    """Insults here always come with one group's name; the name must not take the blame."""
    draw = random.Random(4)
    rows, marks = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = [f"w{draw.randrange(200)}" for _ in range(12)]
        words += ["muslims", "horrid"] if toxic else [draw.choice(["", "christians"])]
        rows.append((i, " ".join(words)))
        marks.append((i, int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    neutral = ["the muslims met in town", "the christians met in town", "the people met in town"]
    fair = fit_toxicity(documents, labels)
    assert max(fair.scores(neutral)) < 0.5 < min(fair.scores(["horrid muslims", "horrid people"]))
    assert np.ptp(fair.scores(neutral)) < np.ptp(fit_toxicity(documents, labels, fairness=0).scores(neutral))


def test_isotonic_pools_what_falls():
    fitted = isotonic(np.array([0.1, 0.5, 0.3, 0.9, 0.8]), np.array([1.0, 1, 1, 1, 3]))
    assert np.allclose(fitted, [0.1, 0.4, 0.4, 0.825, 0.825])


def test_hilbert_curve_visits_neighbours(spark):
    for axes, bits in ((2, 3), (3, 2)):
        cells = list(itertools.product(range(1 << bits), repeat=axes))
        names = [f"a{i}" for i in range(axes)]
        grid = spark.createDataFrame(cells, ", ".join(f"{n} int" for n in names))
        index = hilbert_index([F.col(n) for n in names], bits)
        path = [tuple(r)[:-1] for r in grid.withColumn("at", index).orderBy("at").collect()]
        assert sorted(path) == cells
        assert all(sum(abs(p - q) for p, q in zip(a, b, strict=True)) == 1 for a, b in itertools.pairwise(path))


def test_shards_are_even_and_gapless(spark, odd_documents, odd_rows, no_documents):
    rows = shard_documents(odd_documents, shards=4).toPandas()
    texts = [(row[1] or "").encode() for row in odd_rows]
    assert sorted(zip(rows["size"], rows["text_crc32"], strict=True)) == sorted(
        (len(t) + 1, zlib.crc32(t)) for t in texts
    )
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    even = spark.range(5000).selectExpr(
        "id doc_id", "repeat('x', cast(id % 50 as int)) || id text", "id % 7 source", "'en' lang", "id % 50 n_chars"
    )
    sizes = shard_documents(even, shards=8).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.02 * sizes.sum()
    assert shard_documents(no_documents).count() == 0


def test_equal_texts_share_a_shard_whatever_their_metadata(spark):
    copies = spark.range(4000).selectExpr(
        "id doc_id", "repeat('x', 20) || id % 800 text", "id % 7 source", "'l' || id % 3 lang", "id % 50 n_chars"
    )
    sharded = shard_documents(copies, shards=8).join(copies, "doc_id")
    assert sharded.select("shard").distinct().count() == 8
    assert sharded.select("text", "shard").distinct().count() == 800


def test_shards_span_few_values_of_each_dimension(spark):
    rows = spark.range(6400).selectExpr("id doc_id", "'text ' || id text", "id % 8 source", "id div 8 % 8 lang")
    sharded = shard_documents(rows, shards=16, dimensions=("source", "lang"), bits=3).join(rows, "doc_id")
    assert sharded.select("curve").distinct().count() == 64
    spans = sharded.groupBy("shard").agg(F.countDistinct("source").alias("s"), F.countDistinct("lang").alias("l"))
    assert spans.where("s > 4 or l > 4").isEmpty()


def test_texts_with_a_common_start_are_told_apart(spark):
    rows = spark.range(1600).selectExpr("id doc_id", "'text ' || id text", "'https://site/' || id % 16 source")
    sharded = shard_documents(rows, shards=4, dimensions=("source",), bits=4).join(rows, "doc_id")
    assert sharded.select("curve").distinct().count() == 16
    assert sharded.select("source", "shard").distinct().count() < 16 + 4


def test_targets_are_shared_until_none_is_above():
    target = target_words([100, 1000, 1000, 0], [5, 2, 1, 5])
    assert np.isclose(target.sum(), 1.5 * 2100) and target[0] == 200 and target[3] == 0
    assert np.allclose(target[1] / target[2], 2) and (target <= [200, 2000, 2000, 0]).all()


def test_schedule_spreads_sources_evenly(spark):
    slots = slot_schedule(spark, [70_000, 30_000, 5]).orderBy("slot").toPandas()
    for source, n in ((0, 70_000), (1, 30_000), (2, 5)):
        turns = slots[slots["source_no"] == source]["turn"]
        assert turns.tolist() == list(range(n))
    share = (slots["source_no"] == 0).to_numpy()[:100_000].reshape(100, 1000).mean(axis=1)
    assert abs(share - 0.7).max() < 0.01


def test_mixture_meets_its_targets(odd_documents, odd_rows, no_documents):
    mixed = mix_sources(odd_documents, block_words=16).toPandas()
    words = sorted(len((row[1] or "").split()) for row in odd_rows)
    assert sorted(mixed["size"]) == words
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    for target, taken in mixed.groupby("target")["taken"].sum().items():
        assert abs(target - taken) <= 1
    again = mix_sources(odd_documents.repartition(5), block_words=16).toPandas()
    order = ["doc_id", "size", "taken"]
    assert mixed.sort_values(order)[order].to_numpy().astype(str).tolist() == (
        again.sort_values(order)[order].to_numpy().astype(str).tolist()
    )
    drawn = draw_documents(odd_documents, block_words=16)
    assert drawn.columns == odd_documents.columns and drawn.count() > 0
    assert mix_sources(no_documents).count() == 0


def test_every_stretch_of_the_mixture_holds_the_sources_in_proportion(spark):
    rows = [(i, "word " * 20, "abc"[min(i % 5, 2)]) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents, weights=(1, 1, 1), share=0.5, block_words=20).toPandas()
    drawn = [r["source"] for r in draw_documents(documents, weights=(1, 1, 1), share=0.5, block_words=20).collect()]
    assert len(drawn) == mixed["taken"].sum() // 20
    for start in range(0, len(drawn) - 60, 60):
        counts = [drawn[start : start + 60].count(source) for source in "abc"]
        assert max(counts) - min(counts) <= 6
    # Sources meet their targets in whole documents too.
    for source in "abc":
        target = mixed.loc[mixed["doc_id"].isin([r[0] for r in rows if r[2] == source]), "target"].iloc[0]
        assert abs(drawn.count(source) * 20 - target) <= 20


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_stages_take_any_column_name_and_text_ids(spark, ansi):
    """Columns named like those that the stages use themselves, and ids that are no numbers."""
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    texts = [base, base, base + " fifteen", None, "", "something else", "you worthless idiot"]
    names = ["_id", "_row", "_sha", "_rows", "_kept", "_size", "_times", "_copy", "_words", "row", "id", "a.b"]
    rows = [(f"doc-{i}", text, "s", *["own"] * len(names)) for i, text in enumerate(texts)]
    schema = "doc_id string, text string, source string, " + ", ".join(f"`{name}` string" for name in names)
    documents = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(f"doc-{i}", int(i == 6)) for i in range(7)], "doc_id string, toxic int")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        left = drop_toxic(documents, fit_toxicity(documents, labels, least=1))
        left = drop_copies(left)
        assert {r["doc_id"] for r in left.collect()} >= {"doc-0", "doc-2", "doc-3", "doc-5"}
        left = drop_similar(left, words=5, percent=80)
        assert {r["doc_id"] for r in left.collect()} >= {"doc-0", "doc-3", "doc-5"}
        assert "doc-2" not in {r["doc_id"] for r in left.collect()}
        drawn = draw_documents(left, share=1.0)
        assert drawn.columns == documents.columns
        assert {tuple(r[3:]) for r in drawn.collect()} == {("own",) * len(names)}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
