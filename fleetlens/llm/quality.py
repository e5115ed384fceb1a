"""Quality scores from document statistics by approximate kernel ridge regression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import is_held_out, labelled_documents, partition_sums
from fleetlens.llm.workers import send_package, small_batches
from fleetlens.session import ensure_checkpoint_dir

FEATURES = 256
BINS = 200
_CLASSES = [
    bytes(range(65, 91)),
    bytes(range(48, 58)),
    b" \t\r\n\x0b\x0c",
    b".,;:'\"-()?",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
]


def document_statistics(text: str) -> list[float]:
    """Numbers that describe a whole text; all zeros for an empty one."""
    data = text.encode("utf-8")
    words = text.split()
    if not words:
        return [0.0] * 16
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    shares = [1 - len(data.translate(None, kind)) / len(data) for kind in _CLASSES]
    n = len(words)
    return [
        np.log1p(n),
        np.log1p(len(text) / n),
        len(counts) / n,
        max(counts.values()) / n,
        # What random text of this length would repeat less.
        np.log(len(counts)) / np.log(n + 1),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        np.log1p(len(max(counts, key=len))),
        1.0,
        *shares,
    ]


STATISTICS = 16


@dataclass
class QualityModel:
    """A fitted scorer; small and of fixed size."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        """Random Fourier features: their products approximate a Gaussian kernel."""
        statistics = np.array([document_statistics(t) for t in texts])
        return _fourier((statistics - self.mean) / self.scale, self.directions, self.phases)

    def scores(self, texts: list[str]) -> np.ndarray:
        return np.interp(self.features(texts) @ self.weights, self.raw, self.calibrated)


def _fourier(points: np.ndarray, directions: np.ndarray, phases: np.ndarray) -> np.ndarray:
    waves = np.sqrt(2 / len(phases)) * np.cos(np.clip(points, -8, 8) @ directions + phases)
    return np.hstack([waves, np.ones((len(points), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Nearest rising sequence in weighted least squares: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            total = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 200_000,
    ridge: float = 1e-3,
    width: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit ridge regression on random Fourier features, then calibrate it.

    Each partition adds up its share of the normal equations, so the driver solves
    one small system whatever the number of rows. Isotonic regression over bins of
    the fitted values turns them into chances. At most ``max_labelled`` labels are
    used. Without any label every score is 0.5.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    send_package(documents.sparkSession)
    rows = labelled_documents(documents, labels, label, max_labelled, id_column, text_column)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [document_statistics(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "y"]
            )

    points = rows.mapInArrow(describe, "x array<double>, y double").checkpoint()

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(batch.column(0).to_pylist(), dtype=np.float64)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch)
        return np.concatenate([[len(x)], x.sum(axis=0), np.square(x).sum(axis=0)])

    total = partition_sums(points, moments, 1 + 2 * STATISTICS)
    n = max(total[0], 1.0)
    mean = total[1 : 1 + STATISTICS] / n
    scale = np.sqrt(np.maximum(total[1 + STATISTICS :] / n - mean**2, 0))
    scale[scale < 1e-9] = 1.0
    drawn = np.random.default_rng(11)
    directions = drawn.standard_normal((STATISTICS, FEATURES)) / width
    phases = drawn.uniform(0, 2 * np.pi, FEATURES)
    size = FEATURES + 1

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z = _fourier((matrix(batch) - mean) / scale, directions, phases)
        return np.concatenate([(z.T @ z).ravel(), z.T @ batch.column(1).to_numpy()])

    total = partition_sums(points, equations, size * size + size)
    gram = total[: size * size].reshape(size, size) + ridge * n * np.diag([*[1.0] * FEATURES, 1e-9])
    weights = np.linalg.lstsq(gram, total[size * size :], rcond=None)[0]
    edges = np.linspace(-0.25, 1.25, BINS + 1)

    def bins(batch: pa.RecordBatch) -> np.ndarray:
        raw = _fourier((matrix(batch) - mean) / scale, directions, phases) @ weights
        at = np.clip(np.searchsorted(edges, raw) - 1, 0, BINS - 1)
        y = batch.column(1).to_numpy()
        return np.concatenate([np.bincount(at, minlength=BINS), np.bincount(at, y, BINS)])

    count, good = np.split(partition_sums(points, bins, 2 * BINS), 2)
    some = count > 0
    if not some.any():
        raw, calibrated = np.array([0.0]), np.array([0.5])
    else:
        raw = ((edges[1:] + edges[:-1]) / 2)[some]
        calibrated = isotonic(good[some] / count[some], count[some])
    return QualityModel(mean, scale, directions, phases, weights, raw, np.clip(calibrated, 0, 1))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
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


def score_texts(documents, scores, threshold: float, id_column: str, text_column: str) -> DataFrame:
    """Apply a scorer of lists of texts to all documents."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.asarray(scores(batch.column(2).to_pylist()), dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(found),
                    pa.array((found >= threshold).astype(np.int32)),
                ],
                ["id", "held_out", "score", "predicted"],
            )

    rows = documents.select(
        F.col(id_column).alias("id"),
        is_held_out(id_column).alias("held_out"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        score, f"id {id_type}, held_out boolean, score double, predicted int"
    ).withColumnRenamed("id", id_column)
