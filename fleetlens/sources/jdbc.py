"""Relational sources and sinks over Spark's JDBC data source.

Staging tables can live in a relational database; the marts read them back
with a query, and staged tables are replaced in full. A large table is read in
parallel by splitting a numeric column into ranges (``partition_column``);
without it Spark reads through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql_table(
    spark: SparkSession,
    url: str,
    *,
    query: str | None = None,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, or the result of a query, from a JDBC database."""
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        if partition_column:
            # Range splitting needs a table expression, so the query becomes a subquery.
            reader = reader.option("dbtable", f"({query}) AS q")
        else:
            reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def replace_sql_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Replace a JDBC table in full with ``df`` (drop and recreate; no append or upsert).

    ``num_partitions`` caps the number of concurrent connections. The replace
    is not atomic in the database: readers can see the table empty while it
    is rewritten.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (
        out.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
