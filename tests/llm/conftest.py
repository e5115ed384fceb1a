"""Small documents with every odd case; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, id string, size long"


def sentence(seed: int, words: int = 40) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(
        "".join(draw.choice("abcdefghilmnorstu") for _ in range(draw.randint(2, 9)))
        for _ in range(words)
    )


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in any column, empty and very long texts, copies, near copies, repeated rows."""
    base = sentence(1, 60)
    near = base.replace(base.split()[30], "changed")
    texts = {
        10: base,
        11: near,
        12: base,
        13: base.upper(),
        14: None,
        15: "",
        16: " \n\t ",
        17: "one two",
        18: "one two",
        19: sentence(2, 30_000),
        20: "x" * 20_000,
        21: "héllo wörld 日本語 \U0001f600 don't we'll",
        22: "<|endoftext|> and <|endoftext|>",
        23: sentence(3),
    }
    rows = [(i, t, "ab"[i % 2], "en", len(t or ""), "clash", -1) for i, t in texts.items()]
    rows.append(rows[0])
    rows.append((None, sentence(4), None, None, None, None, None))
    rows += [(100 + i, sentence(100 + i, 20 + i), f"s{i % 3}", "de", i, None, i) for i in range(40)]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
