"""Token counts and packing against the tokenizer library and brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from fleetlens.llm.bpe_transducer import BpeTransducer, load_vocabulary
from fleetlens.llm.packing import Limits, pack_documents, plan_bins
from fleetlens.llm.token_counts import count_tokens

WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path(name))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_transducer_gives_the_library_ids(name):
    draw = random.Random(5)
    texts = ["", "'", "x're", " 'tis", "\n \n x  ", "ΑΣ ΣΑΣ İ ß", "a" * 9000, "1234 5,6", "\x00\r\n"]
    texts += ["".join(draw.choice("ab 'stlre\n.,1Éあ") for _ in range(50)) for _ in range(500)]
    texts += ["".join(draw.choice("thenigro") for _ in range(30)) for _ in range(500)]
    expected = [e.ids for e in library(name).encode_batch(texts, add_special_tokens=False)]
    # A small bound makes it forget and compile its states again and again.
    tokenizer = BpeTransducer(load_vocabulary(path(name)), max_states=50)
    for start in range(0, len(texts), 100):
        part = slice(start, start + 100)
        assert [ids.tolist() for ids in tokenizer.ids(texts[part])] == expected[part]
        assert tokenizer.counts(texts[part]).tolist() == [len(ids) for ids in expected[part]]


def test_counts_of_odd_documents(odd_documents, odd_rows, no_documents):
    tokenizer = library(BYTE_BPE)
    got = count_tokens(odd_documents, path(BYTE_BPE), limit=100).collect()
    expected = []
    for doc_id, text, *_ in odd_rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 100))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert count_tokens(no_documents, path(BYTE_BPE)).count() == 0


def test_packing_keeps_every_token_in_place(odd_documents, odd_rows, no_documents):
    tokenizer = library(WORD_BPE)
    pieces = pack_documents(odd_documents, path(WORD_BPE), Limits(tokens=64)).toPandas()
    expected = []
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected.append((doc_id or -1, piece, start, len(part), zlib.crc32(part.tobytes())))
    got = pieces.fillna(-1)[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert sorted(map(tuple, got.astype(int).values.tolist())) == sorted(expected)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 64
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 64) + 1
    assert pack_documents(no_documents, path(WORD_BPE)).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_limit_of_a_sequence_holds(rule):
    draw = random.Random(3)
    lengths = sorted((draw.randint(1, 100) for _ in range(3000)), reverse=True)
    counts = {n: lengths.count(n) for n in set(lengths)}
    limits = Limits(tokens=100, documents=4, attention=6000 + 4000)
    runs = plan_bins(counts, limits, rule)
    bins: dict[int, list[int]] = {}
    for rank, length in enumerate(lengths):
        run = int(np.searchsorted(runs["first"], rank, side="right")) - 1
        nth, within = divmod(rank - int(runs["first"][run]), int(runs["per_bin"][run]))
        content = bins.setdefault(int(runs["bin"][run]) + nth, [])
        assert int(runs["offset"][run]) + within * length == sum(content)
        content.append(length)
    for content in bins.values():
        assert sum(content) <= 100 and len(content) <= 4
        assert sum(n * n for n in content) <= 10_000
    assert sum(map(len, bins.values())) == len(lengths)


def test_a_piece_that_cannot_fit_is_refused():
    with pytest.raises(ValueError):
        plan_bins({11: 1}, Limits(tokens=10))
