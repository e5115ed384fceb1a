"""Curve packing, centroid clusters and the source audit against plain Python; all rows are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import divergence
from fleetlens.llm.clustering import cluster_vectors
from fleetlens.llm.curve_packing import pack_along_curve
from fleetlens.llm.divergence import audit_sources
from fleetlens.llm.perfect_hash import PerfectHash, build_shard, shard_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_curve_sequences_hold_every_token_once(odd_documents, odd_rows, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_bpe())
    pieces = pack_along_curve(odd_documents, word_bpe(), tokens=64).collect()
    total = sum(len(p["ids"]) // 4 for p in pieces)
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append(piece)
    texts = Counter()
    whole = defaultdict(bytes)
    for number, held in sequences.items():
        at = 0
        for piece in sorted(held, key=lambda p: p["offset"]):
            assert piece["offset"] == at
            at += len(piece["ids"]) // 4
        # Only the last sequence may have room left.
        assert at == 64 or (number == max(sequences) and at == total % 64)
    # Repeated rows lie apart in the order, so their pieces are told apart by sequence and offset.
    current = None
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        if piece["start"] == 0:
            current = (piece["doc_id"], piece["sequence_id"], piece["offset"])
        assert piece["start"] == len(whole[current]) // 4
        whole[current] += piece["ids"]
    texts = Counter((doc, data) for (doc, _, _), data in whole.items())
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id, np.array(ids, dtype="<u4").tobytes()] += 1
    assert texts == expected
    assert pack_along_curve(no_documents, word_bpe()).count() == 0


def test_curve_sequences_keep_similar_texts_together(spark):
    from tokenizers import Tokenizer

    draw = random.Random(4)
    whole_words = sorted(t[:-4] for t in Tokenizer.from_file(word_bpe()).get_vocab() if re.fullmatch("[a-z]{5}</w>", t))
    words = [draw.sample(whole_words, 60) for _ in range(4)]
    rows = [(i, " ".join(draw.choices(words[i % 4], k=80))) for i in range(200)]
    pieces = pack_along_curve(spark.createDataFrame(rows, "doc_id long, text string"), word_bpe(), 512)
    placed = [(piece["sequence_id"], piece["doc_id"] % 4) for piece in pieces.collect()]
    sequences, topics = zip(*placed, strict=True)

    def topics_per_sequence(topics) -> float:
        return len(set(zip(sequences, topics, strict=True))) / len(set(sequences))

    assert topics_per_sequence(topics) < 0.75 * topics_per_sequence(draw.sample(topics, len(topics)))


def clustered(rows: list[tuple], clusters: int, rounds: int, size: int) -> tuple[list, list]:
    """The same clusters with Python's own integers."""
    kept = [
        (i, [int(np.floor(1024 * float(x))) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)
    ]
    hashed = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in hashed[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = defaultdict(list)
        for _, v in kept:
            held[nearest(v)[1]].append(v)
        for n, members in held.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return [(i, *reversed(nearest(v))) for i, v in kept], centroids


@pytest.mark.parametrize("rounds", [0, 1, 30])
def test_clusters_equal_plain_integer_arithmetic(spark, rounds):
    draw = random.Random(9)
    rows = [(i, [draw.gauss(i % 5, 1.5) for _ in range(6)]) for i in range(300)]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] * 6, [0.0] * 6]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [rows[0], rows[0], (None, [2.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = cluster_vectors(vectors, clusters=4, rounds=rounds, components=6)
    expected, centroids = clustered(rows, 4, rounds, 6)
    assert sorted(map(str, map(tuple, found.assigned.collect()))) == sorted(map(str, expected))
    assert found.centroids.tolist() == centroids


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, cluster string, id string"
    two = spark.createDataFrame([(1, [0.5, 0.5], "x", "y"), (2, [0.5, 0.5], None, None)], schema)
    found = cluster_vectors(two, components=2)
    assert [tuple(r) for r in found.assigned.orderBy("vec_id").collect()] == [(1, 0, 0), (2, 0, 0)]
    assert cluster_vectors(two.limit(0), components=2).assigned.count() == 0


def test_perfect_hash_finds_stored_keys_only():
    keys = [f"key{i}".encode() for i in range(5000)] + ["é".encode(), b"x" * 10_000]
    parts = {}
    for shard in range(3):
        parts[shard] = build_shard([key for key in keys if shard_of(key, 3) == shard])
    whole = PerfectHash.of(3, parts)
    assert sorted(whole.find(keys)) == list(range(len(keys)))
    assert (whole.find([b"", b"key5000", b"other"]) == -1).all()
    part = PerfectHash.of(3, {1: parts[1]})
    assert [slot >= 0 for slot in part.find(keys)] == [shard_of(key, 3) == 1 for key in keys]


def audited(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The audit with Python's own dictionaries and integers."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, source, lang in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [term.translate(str.maketrans(UPPER, LOWER)) for term in found]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = []
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= least]

        def shares(count, kept=kept):
            size = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // size for term in kept}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        sources = {source: shares(count) for (of, source), count in counts.items() if of == lang}
        usual = shares(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        for source, own in sources.items():
            pairs = [(-sum(differ(own[t], sources[o][t]) for t in kept), o) for o in sources if o != source]
            more = [t for t in kept if counts[lang, source][t] and own[t] > usual[t]]
            terms = [(-differ(own[t], usual[t]), t) for t in more]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, source, part, item, -v, n + 1) for n, (v, item) in enumerate(items)]
    return result


@pytest.mark.parametrize("pass_bytes", [400, 64_000_000])
def test_audit_equals_plain_counting(spark, odd_rows, monkeypatch, pass_bytes):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 20)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 100)
    draw = random.Random(2)
    words = ["".join(draw.choice(LOWER + "É") for _ in range(3)) for _ in range(120)]
    texts = [" ".join(draw.choices(words[i % 9 :], k=60)) + ". Don't" for i in range(90)]
    rows = [(text, f"s{i % 4}", ["en", "de", None][i % 3]) for i, text in enumerate(texts)]
    rows += [(row[1], row[2], row[3]) for row in odd_rows]
    rows += [(None, "silent", "en"), ("", None, "en"), ("once only", "a", "xx"), ("", "b", "xx")]
    documents = spark.createDataFrame(rows, "text string, source string, lang string").repartition(3)
    found = audit_sources(documents, least_documents=5, top=4, pass_bytes=pass_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(audited(rows, 5, 4))


def test_audit_of_no_documents(no_documents):
    assert audit_sources(no_documents).count() == 0


def test_audit_looks_a_word_up_once_for_all_sources(monkeypatch):
    words = [f"{a}{b}".encode() for a in LOWER for b in LOWER]
    hashes = {"en": PerfectHash.of(1, {0: build_shard(words)})}
    find, looked_up = PerfectHash.find, Counter()
    monkeypatch.setattr(PerfectHash, "find", lambda self, keys: looked_up.update(keys) or find(self, keys))
    rows = {"lang": ["en"] * 40, "source": [f"s{i % 20}" for i in range(40)], "text": [b" ".join(words)] * 40}
    count = divergence._count_slots(SimpleNamespace(value=hashes))
    counted = pa.Table.from_batches(count(iter([pa.RecordBatch.from_pydict(rows)]))).to_pylist()
    assert looked_up == Counter(words)
    found = Counter((row["source"], row["count"]) for row in counted if row["term"] is not None)
    assert found == {(f"s{i}", 2): len(words) for i in range(20)}


@pytest.mark.parametrize("limit", [30, 5_000_000])
def test_audit_counts_long_texts_whole(monkeypatch, limit):
    for name in ("SLICE", "HELD_TERMS", "HELD_READ"):
        monkeypatch.setattr(divergence, name, limit)
    draw = random.Random(4)
    words = [a + b for a in "abcdef" for b in "xyz"]
    texts = [" ".join(draw.choices(words, k=k)) + ". " for k in (0, 1, 5, 40, 200, 3, 60)]
    rows = {"lang": ["en", "de"] * 3 + ["en"], "text": [text.encode() for text in texts]}
    documents, counts = Counter(), Counter()
    for lang, source, text in zip(rows["lang"], "aabbccd", texts, strict=True):
        documents.update((lang, word) for word in set(re.findall("[a-z]+", text)))
        counts.update((lang, source, word) for word in re.findall("[a-z]+", text) if lang == "en")
    found = Counter()
    for batch in divergence._count_documents(iter([pa.RecordBatch.from_pydict(rows)])):
        for row in batch.to_pylist():
            found[row["lang"], row["term"].decode()] += row["documents"]
    assert found == documents

    hashes = {"en": PerfectHash.of(1, {0: build_shard([word.encode() for word in words])})}
    rows = {"lang": rows["lang"], "source": list("aabbccd"), "text": rows["text"]}
    found, groups = Counter(), set()
    for batch in divergence._count_slots(SimpleNamespace(value=hashes))(iter([pa.RecordBatch.from_pydict(rows)])):
        for row in batch.to_pylist():
            groups.add((row["lang"], row["source"]))
            if row["term"] is not None:
                found[row["lang"], row["source"], hashes["en"].keys[row["term"]].as_py().decode()] += row["count"]
    assert found == counts
    assert groups == set(zip(rows["lang"], rows["source"], strict=True))
