"""Toxicity scores that do not depend on which group a text mentions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import labelled_documents, partition_sums
from fleetlens.llm.quality import score_texts
from fleetlens.llm.tables import whole_row
from fleetlens.llm.workers import send_package, small_batches
from fleetlens.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\W_]+")
# Words of groups of people that neutral texts mention too.
IDENTITY_TERMS = tuple(
    "women men muslim muslims christian christians jewish jews black white asian latino gay "
    "lesbian transgender immigrants refugees disabled old young".split()
)
ROUNDS = 12
FLUSH_WORDS = 200_000
# Lengths of the word starts that are features too, and the share of a text's words that counts fully.
STARTS = (3, 5, 7)
DENSE = 0.02


def features_of(text: str, wanted: Container[str] | None = None) -> dict[str, float]:
    """The distinct words of a whole text in lower case, and the starts of its words.

    A word counts 1. A start, written with a final '-', counts by how dense the words with
    it are: languages that join words have countless rare ones with a telling start, and a
    long text holds some of them by chance. Only ``wanted`` features are given, if any.
    """
    words = Counter(WORD.findall(text.lower()))
    starts: Counter = Counter()
    for word, count in words.items():
        for length in STARTS:
            if len(word) > length and (wanted is None or word[:length] + "-" in wanted):
                starts[word[:length] + "-"] += count
    found = {word: 1.0 for word in words if wanted is None or word in wanted}
    full = DENSE * words.total()
    return found | {start: min(1.0, count / full) for start, count in starts.items()}


@dataclass
class ToxicityModel:
    """Weights of a bounded list of words and word starts."""

    words: dict[str, int]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Chance that each text is toxic."""
        total = np.full(len(texts), self.weights[-1])
        for i, text in enumerate(texts):
            found = features_of(text, self.words)
            if found:
                total[i] += sum(self.weights[self.words[w]] * value for w, value in found.items())
        return 1 / (1 + np.exp(-total))


def _telling_words(rows: DataFrame, max_words: int, least: int) -> list[str]:
    """Words and word starts whose documents are toxic much more, or less, often than others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in small_batches(batches):
            for text, y in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                both[int(y)].update(features_of(text).keys())
            if len(both[0]) + len(both[1]) > FLUSH_WORDS:
                yield table(both)
                both = (Counter(), Counter())
        yield table(both)

    def table(both: tuple[Counter, Counter]) -> pa.RecordBatch:
        words = list(both[0].keys() | both[1].keys())
        columns = [pa.array([c[w] for w in words], pa.int64()) for c in both]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *columns], ["word", "clean", "toxic"])

    totals = rows.agg(F.sum("y"), F.count(F.lit(1))).first()
    rate = (totals[0] or 0.0) / max(totals[1], 1)
    n = F.col("clean") + F.col("toxic")
    expected = n * rate
    surprise = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - rate) + 1)
    found = (
        rows.mapInArrow(count, "word string, clean long, toxic long")
        .groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(n >= least)
        .orderBy(surprise.desc(), "word")
        .limit(max_words)
    )
    return [row["word"] for row in found.collect()]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 10.0,
    max_words: int = 512,
    least: int = 5,
    ridge: float = 0.1,
    max_labelled: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a logistic model whose scores stay when identity terms are swapped.

    The features are the ``max_words`` most telling words and word starts (see
    ``features_of``), counted over all labelled documents, and the identity terms. Every labelled document that mentions a group
    has counterfactual twins: one for each other term in its place, and one with no
    group named. The squared change of the score between twins, times ``fairness``,
    is added to the loss. So toxic texts about a group do not make the group's name
    toxic. Newton steps sum their equations over partitions. At most
    ``max_labelled`` labels are used; without any every score is 0.5.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    send_package(documents.sparkSession)
    rows = labelled_documents(documents, labels, label, max_labelled, id_column, text_column)
    identity = [t.lower() for t in identity_terms]
    telling = [w for w in _telling_words(rows, max_words, least) if w not in identity]
    words = {word: i for i, word in enumerate([*telling, *identity])}
    size = len(words) + 1
    groups = np.arange(len(telling), len(words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [features_of(text, words) for text in batch.column(0).to_pylist()]
            places = pa.array([[words[w] for w in features] for features in found], pa.list_(pa.int32()))
            values = pa.array([list(features.values()) for features in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([places, values, batch.column(1)], ["x", "v", "y"])

    points = rows.mapInArrow(encode, "x array<int>, v array<double>, y double").checkpoint()

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        x = np.zeros((batch.num_rows, size))
        for row, places, values in zip(x, *(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
            row[places] = values
        x[:, -1] = 1
        return x

    def twins(batch: pa.RecordBatch) -> np.ndarray:
        """Sum of squared differences between documents and their counterfactuals."""
        x = matrix(batch)
        total = np.zeros((size, size))
        for row in x[x[:, groups].any(axis=1)]:
            own = np.zeros(size)
            own[groups] = row[groups]
            changes = np.vstack([own, own - np.eye(size)[groups[row[groups] == 0]]])
            total += changes.T @ changes / len(changes)
        return np.concatenate([total.ravel(), [len(x)]])

    found = partition_sums(points, twins, size * size + 1)
    penalty = fairness * found[:-1].reshape(size, size) + ridge * np.diag([*[1.0] * (size - 1), 1e-6])
    weights = np.zeros(size)
    for _ in range(ROUNDS if found[-1] else 0):

        def step(batch: pa.RecordBatch, weights: np.ndarray = weights) -> np.ndarray:
            x, y = matrix(batch), batch.column(2).to_numpy()
            p = 1 / (1 + np.exp(-(x @ weights)))
            return np.concatenate([x.T @ (y - p), (x.T @ (x * (p * (1 - p))[:, None])).ravel()])

        total = partition_sums(points, step, size + size * size)
        slope = total[:size] - penalty @ weights
        change = np.linalg.solve(
            total[size:].reshape(size, size) + penalty + 1e-6 * np.eye(size), slope
        )
        weights = weights + np.clip(change, -4, 4)
        if np.abs(change).max() < 1e-3:
            break
    return ToxicityModel(words, weights)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every whole text: the id, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Nothing but the text enters a score. Null counts as empty and is scored too.
    """
    send_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return score_texts(
        documents, lambda texts: shared.value.scores(texts), threshold, id_column, text_column
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns.

    Each row is judged by its own text; null counts as empty. Repeated rows share their fate.
    """
    send_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [text or "" for text in batch.column(0).field(text_column).to_pylist()]
            yield batch.filter(pa.array(shared.value.scores(texts) < threshold))

    rows = documents.select(whole_row(documents))
    return rows.mapInArrow(keep, rows.schema).select("row.*")
