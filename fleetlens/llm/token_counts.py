"""Token counts of documents by a compiled tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bpe_transducer import load_vocabulary, transducer
from fleetlens.llm.workers import send_package, small_batches


def count_tokens(
    documents: DataFrame,
    vocabulary_path: str,
    limit: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokens of each whole text, exactly as the tokenizer library counts them.

    The vocabulary is read on the driver and compiled by each worker into
    finite-state transducers whose transitions carry token counts (see
    ``bpe_transducer``). Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``, one row per input row.

    A null text counts as empty: no bytes, no tokens. Null or repeated ids pass
    through. Other columns of the input are not read.
    """
    send_package(documents.sparkSession)
    vocabulary = documents.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = transducer(vocabulary.value)
        for batch in small_batches(batches, keeps=vocabulary.value.name):
            counts = tokenizer.counts(batch.column(2).to_pylist())
            tokens = pa.array(counts.astype(np.int64))
            over = pa.array(counts > limit)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), tokens, over],
                ["id", "n_bytes", "n_tokens", "over_limit"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text
    )
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_column)
