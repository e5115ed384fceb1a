"""The corpus tables that the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder: one Parquet file or a folder of parts."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_row(documents: DataFrame) -> Column:
    """All columns of a row as one named ``row``, which clashes with none of their names.

    ``select("row.*")`` gives the columns back as they were.
    """
    return F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row")
