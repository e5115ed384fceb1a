"""Python workers that run this package's functions."""

from __future__ import annotations

import ctypes
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]
_sent: set[str] = set()
_kept: dict[str, object] = {}


def send_package(spark: SparkSession) -> None:
    """Have Spark hand this package to the executors, which need not have it installed."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    archive = Path(tempfile.mkdtemp(prefix="fleetlens-code-")) / f"{PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as file:
        for source in sorted(PACKAGE.rglob("*.py")):
            file.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))
    _sent.add(context.applicationId)


def keep_between_tasks(name: str, make: Callable[[], object]) -> object:
    """What a worker made under ``name``, made anew if it has been dropped."""
    if name not in _kept:
        return_memory()
        _kept[name] = make()
    return _kept[name]


def small_batches(
    batches: Iterator[pa.RecordBatch], rows: int = 1000, keeps: str | None = None
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are unpacked at once.

    Workers live on and share the executor's memory, so what they keep between tasks
    is dropped unless the task at hand ``keeps`` it.
    """
    for name in _kept.keys() - {keeps}:
        del _kept[name]
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    return_memory()


def return_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    Workers outlive their tasks, so one that has freed large arrays would still hold them
    while the next stage runs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
