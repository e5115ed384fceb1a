"""Copies, near copies, similar vectors and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from fleetlens.llm import line_dedup
from fleetlens.llm.components import connected_components
from fleetlens.llm.exact_dedup import drop_copies, find_copies
from fleetlens.llm.line_dedup import drop_repeated_lines, within_one_word
from fleetlens.llm.ngram_join import drop_similar, similar_documents
from fleetlens.llm.projection_dedup import similar_vectors


def roots(count: int, pairs) -> list[int]:
    """Smallest member of each item's group, by brute force."""
    parent = list(range(count))

    def find(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_of_odd_documents(odd_documents, odd_rows, no_documents, keep):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(text or "", []).append(doc_id)
    got = find_copies(odd_documents, keep).collect()
    best = min if keep == "smallest" else max
    assert len(got) == len(odd_rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in got:
        ids = by_digest[row["text_sha256"]]
        named = [i for i in ids if i is not None]
        assert row["keep_id"] == (best(named) if named else None)
        assert row["group_size"] == len(ids)
    assert sum(row["kept"] for row in got) == len(groups)
    kept = drop_copies(odd_documents, keep)
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)
    assert find_copies(no_documents).count() == 0


def test_a_group_that_spans_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = [(i, "same" if i % 3 else f"own {i}") for i in range(3000)]
        got = find_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
        same = got.where("group_size = 2000")
        assert same.count() == 2000
        assert {r["keep_id"] for r in same.select("keep_id").distinct().collect()} == {1}
        assert got.where("kept").count() == 1001
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def shingles(text: str | None, n: int) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if 0 < len(words) < n:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def near_links(sets: list[frozenset], percent: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for j in range(len(sets))
        for i in range(j)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]


def test_similar_documents_equal_brute_force(odd_documents, odd_rows, no_documents):
    sets = [shingles(row[1], 4) for row in odd_rows]
    group = roots(len(sets), near_links(sets, 85))
    names: dict[int, list] = {}
    for i, root in enumerate(group):
        names.setdefault(root, []).append(odd_rows[i][0])
    expected = []
    for i, row in enumerate(odd_rows):
        named = [n for n in names[group[i]] if n is not None]
        expected.append((row[0], len(sets[i]), min(named) if named else None))
    got = similar_documents(odd_documents, words=4, percent=85).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert similar_documents(no_documents).count() == 0


def test_large_blocks_lose_no_link(spark):
    """A chain of documents, each one word from the next, in blocks far too small for it."""
    draw = random.Random(9)
    words = [f"w{draw.randrange(10**6)}" for _ in range(60)]
    rows = []
    for i in range(150):
        words[draw.randrange(60)] = f"n{i}"
        rows.append((i, " ".join(words)))
    sets = [shingles(text, 5) for _, text in rows]
    group = roots(len(sets), near_links(sets, 80))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_documents(documents, words=5, percent=80, block_rows=16).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))
    left = drop_similar(documents, words=5, percent=80)
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(group))


def test_components_of_long_and_wide_graphs(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1001 + i) for i in range(200)]
    edges = spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(201)}
    assert connected_components(edges.where("a < 0")).count() == 0


def test_small_graphs_take_few_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        edges = spark.range(20).selectExpr("id as a", "id + 1 as b")
        found = connected_components(edges)
        # One task for the edges and one for the roots, however many partitions shuffles have.
        assert found.rdd.getNumPartitions() == 2
        assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(21)}
    finally:
        spark.conf.set(setting, before)


def test_similar_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((400, 32))
    for i in range(0, 200, 2):  # pairs at all distances around the threshold
        vectors[i + 1] = vectors[i] + draw.standard_normal(32) * (0.02 + i / 600)
    rows = [(i, v.tolist(), i // 2 % 3) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), 0) for i in range(30)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = roots(len(rows), zip(*map(np.ndarray.tolist, np.nonzero(linked)), strict=True))
    expected = {r[0]: (int(linked[i].sum()), rows[group[i]][0]) for i, r in enumerate(rows)}
    odd = [(2000, None, 0), (2001, [0.0] * 32, 0), (2002, [float("nan")] * 32, 0)]
    odd += [(2003, [], 0), (2004, vectors[0].tolist(), None), (2005, [1.0, None], 0)]
    expected |= {r[0]: (0, r[0]) for r in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = similar_vectors(table, block_rows=50).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert similar_vectors(table.where("vec_id < 0")).count() == 0


def test_vectors_that_all_point_one_way(spark):
    """Signs cannot part them, so they meet in parts and in every turn; each link counts once."""
    draw = np.random.default_rng(4)
    vectors = 1 + draw.standard_normal((300, 16)) * draw.uniform(0.05, 0.4, (300, 1))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    group = roots(len(unit), zip(*map(np.ndarray.tolist, np.nonzero(linked)), strict=True))
    rows = [(i, v.tolist(), "one") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table, block_rows=40).collect()}
    assert got == {i: (int(linked[i].sum()), group[i]) for i in range(len(unit))}


def test_repeated_lines(spark, odd_documents, odd_rows, no_documents):
    line = "the quick brown fox jumps over it"
    rows = [
        (1, f"{line}\nshort one\n\nanother line that is quite its own"),
        (2, f"short one\n{line.upper()}\nstays here as nobody else has it"),
        (3, "the quick brown fox leaps over it\nthe quick fox jumps over it"),
        (4, "the quick red brown fox jumps over it\nthe slow red fox walks under it"),
        (5, None),
    ]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in got} == {
        1: (4, 0, rows[0][1]),
        2: (3, 2, "stays here as nobody else has it"),
        3: (2, 2, ""),
        4: (2, 1, "the slow red fox walks under it"),
        5: (0, 0, None),
    }
    assert drop_repeated_lines(odd_documents).count() == len(odd_rows)
    assert drop_repeated_lines(no_documents).count() == 0


def test_short_lines_go_only_as_exact_copies(spark):
    rows = [(1, "les.\n\nand so on\nles."), (2, "Les.\n\nand so forth\n \nand  so on"), (3, "les.")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_dropped"], r["text"]) for r in got} == {
        1: (1, "les.\n\nand so on"),
        2: (2, "\nand so forth\n "),
        3: (1, ""),
    }


@pytest.mark.parametrize("last_rows", [0, 100_000])
def test_lines_go_only_for_a_near_line_that_stays(spark, monkeypatch, last_rows):
    """Random lines of few different words hang together in long chains."""
    monkeypatch.setattr(line_dedup, "LAST_ROWS", last_rows)
    draw = random.Random(5)
    texts = [[" ".join(draw.choices("abc", k=draw.randint(5, 7))) for _ in range(6)] for _ in range(40)]
    texts.append(["one two three four five", "one two three four 5", "one two three 4 5"])
    stays, kept = [], []
    for lines in texts:
        kept.append([])
        for line in lines:
            words = np.array([hash(w) for w in line.split()])
            if not any(within_one_word(words, other) for other in stays):
                stays.append(words)
                kept[-1].append(line)
    assert kept[-1] == [texts[-1][0], texts[-1][2]]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {i: "\n".join(k) for i, k in enumerate(kept)}


def test_edit_distance_of_words():
    a = np.array([1, 2, 3, 4])
    near = [[1, 2, 3, 4], [1, 2, 3], [2, 3, 4], [1, 9, 3, 4], [1, 2, 9, 3, 4], [1, 2, 3, 4, 9]]
    far = [[1, 2], [2, 1, 3, 4], [1, 9, 9, 4], [9, 1, 2, 3], [1, 2, 3, 4, 9, 9]]
    assert all(within_one_word(a, np.array(b)) and within_one_word(np.array(b), a) for b in near)
    assert not any(within_one_word(a, np.array(b)) for b in far)
