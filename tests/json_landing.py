"""Write the Parquet landing tables in the JSON landing layout, with Spark (test helper)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.landed import PAGED_ENTITIES, read_table

PAGE_SIZE = 100


def _write_text(df, folder: str, partitions: list[str]) -> None:
    df.repartition(*partitions).write.mode("overwrite").partitionBy(*partitions).text(folder)


def land_as_json(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    for name, entity in PAGED_ENTITIES.items():
        table = read_table(spark, source_dir, name)
        record_cols = [c for c in table.columns if c not in ("feed", "page_no", "page_pos")]
        if "page_no" in table.columns:
            pages = table.withColumn("_pos", F.col("page_pos"))
            keys = ["feed", "page_no"]
        else:
            # Pages of about PAGE_SIZE records, cut by a hash of the row.
            pages = table.withColumn(
                "page_no",
                F.floor(F.pmod(F.xxhash64(*record_cols), F.lit(997)) / PAGE_SIZE).cast("long") + 1,
            ).withColumn("_pos", F.xxhash64(*record_cols))
            keys = ["page_no"]
        body = pages.groupBy(*keys).agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("_pos").alias("p"), F.struct(*record_cols).alias("r")))
            ).alias("recs")
        )
        envelope = F.to_json(
            F.struct(
                F.struct(F.lit(None).cast("string").alias("nextPageUrl")).alias("pageDetails"),
                F.transform("recs", lambda x: x["r"]).alias(entity),
            ),
            {"ignoreNullFields": "false"},
        )
        _write_text(body.select(*keys, envelope.alias("value")), f"{target_dir}/{name}", keys)

    account = read_table(spark, source_dir, "rmm_account")
    account.select(F.to_json(F.struct("*")).alias("value")).coalesce(1).write.mode("overwrite").text(
        f"{target_dir}/rmm_account"
    )
    for name, partition in (("eol_windows", ["feed"]), ("support_feed", [])):
        table = read_table(spark, source_dir, name)
        record_cols = [c for c in table.columns if c not in ("feed", "feed_pos")]
        docs = table.groupBy(*partition).agg(
            F.array_sort(
                F.collect_list(F.struct(F.col("feed_pos").alias("p"), F.struct(*record_cols).alias("r")))
            ).alias("recs")
        )
        out = docs.select(*partition, F.to_json(F.transform("recs", lambda x: x["r"])).alias("value"))
        if partition:
            _write_text(out, f"{target_dir}/{name}", partition)
        else:
            out.coalesce(1).write.mode("overwrite").text(f"{target_dir}/{name}")
    products = read_table(spark, source_dir, "eol_products")
    products.agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("position", "product"))), lambda x: x["product"])).alias("value")
    ).coalesce(1).write.mode("overwrite").text(f"{target_dir}/eol_products")
    (
        read_table(spark, source_dir, "asset_export")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{target_dir}/asset_export")
    )
