"""Operating-system support dates: staging, fan-outs and the patch advisory.

The support feeds are small reference data (tens of rows), so fan-outs use
``inline`` of per-row arrays (no shuffle) and the advisory's per-bucket windows
run over a few dozen rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import patterns as P
from fleetlens.functions.expressions import (
    as_of_date_literal,
    as_of_literal,
    date_text_long,
    extract_group,
    iso_date,
)

SERVER_FEED = "windows-server"

STAGED_COLUMNS = [
    "cycle",
    "is_server",
    "release_date",
    "eol_date",
    "os_build",
    "link",
    "os_is_lts",
    "os_release_edition",
    "service_pack",
    "release_info",
]

# Edition copies made from one Standard row: (cycle suffix, edition).
EDITION_COPIES = [("-w", "Workstation"), ("-e", "Enterprise"), ("-s", "Standard")]


def normalize_lifecycle(feed: DataFrame) -> DataFrame:
    """Both support feeds as typed rows with a server marker per feed."""
    return feed.select(
        F.col("cycle"),
        F.col("releaseLabel").alias("release_label"),
        F.coalesce(F.col("feed") == F.lit(SERVER_FEED), F.lit(False)).alias("is_server"),
        iso_date("releaseDate").alias("release_date"),
        iso_date("eol").alias("eol_date"),
        F.col("latest").alias("os_build"),
        F.col("link"),
        F.col("lts").alias("os_is_lts"),
    )


def release_edition(label: Column) -> Column:
    """Edition named in a release label: IoT, (E) Enterprise, (W) Workstation, else Standard."""
    low = F.lower(F.coalesce(label, F.lit("")))
    return (
        F.when(low.contains("iot"), F.lit("IoT"))
        .when(low.contains("(e)"), F.lit("Enterprise"))
        .when(low.contains("(w)"), F.lit("Workstation"))
        .otherwise(F.lit("Standard"))
    )


def parse_release_cycle(lifecycle: DataFrame) -> DataFrame:
    """Add ``release_info``, ``service_pack`` and ``os_release_edition``.

    The release token comes from the cycle (a half-year code such as 23H2, an
    R2 marker, or a four-character head such as 2019), else from the first
    word of the release label; an 'R2' token is completed with its head year.
    """
    cycle = F.col("cycle")
    head = extract_group(cycle, P.CYCLE_HEAD)
    version = F.coalesce(
        extract_group(cycle, P.CYCLE_HALF), extract_group(cycle, P.CYCLE_R2), head
    )
    token = F.coalesce(version, extract_group(F.col("release_label"), P.LABEL_MODEL))
    release_info = F.when(
        token.startswith("R2") & head.isNotNull(), F.concat(head, F.lit(" R2"))
    ).otherwise(token)
    return lifecycle.withColumns(
        {
            "release_info": release_info,
            "service_pack": extract_group(cycle, P.SERVICE_PACK),
            "os_release_edition": release_edition(F.col("release_label")),
        }
    )


def expand_editions(lifecycle: DataFrame) -> DataFrame:
    """Each Standard row becomes Workstation, Enterprise and Standard rows with suffixed cycles."""
    copies = F.array(
        *[
            F.struct(F.concat(F.col("cycle"), F.lit(sfx)).alias("cycle"), F.lit(ed).alias("ed"))
            for sfx, ed in EDITION_COPIES
        ]
    )
    same = F.array(F.struct(F.col("cycle").alias("cycle"), F.col("os_release_edition").alias("ed")))
    fanned = lifecycle.withColumn(
        "_copies",
        F.when(F.col("os_release_edition") == "Standard", copies).otherwise(same),
    ).withColumn("_copy", F.explode("_copies"))
    return fanned.withColumns(
        {"cycle": F.col("_copy.cycle"), "os_release_edition": F.col("_copy.ed")}
    ).select(*STAGED_COLUMNS)


def expand_lts_servers(lifecycle: DataFrame) -> DataFrame:
    """Each LTS server row becomes an '-ltsc' LTS copy and a non-LTS copy."""
    lts_server = F.coalesce(F.col("is_server") & F.col("os_is_lts"), F.lit(False))
    copies = F.array(
        F.struct(F.concat(F.col("cycle"), F.lit("-ltsc")).alias("cycle"), F.lit(True).alias("lts")),
        F.struct(F.col("cycle").alias("cycle"), F.lit(False).alias("lts")),
    )
    same = F.array(F.struct(F.col("cycle").alias("cycle"), F.col("os_is_lts").alias("lts")))
    fanned = lifecycle.withColumn(
        "_copy", F.explode(F.when(lts_server, copies).otherwise(same))
    )
    return fanned.withColumns(
        {"cycle": F.col("_copy.cycle"), "os_is_lts": F.col("_copy.lts")}
    ).select(*STAGED_COLUMNS)


def stage_lifecycle(feed: DataFrame) -> DataFrame:
    """Both feeds normalized, parsed and fanned out: the rows the marts join to."""
    return expand_lts_servers(expand_editions(parse_release_cycle(normalize_lifecycle(feed))))


def eol_flags(lifecycle: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Past-end-of-life flags under the device-mart and patch-mart defaults."""
    past = F.col("eol_date") <= as_of_date_literal(as_of)
    return lifecycle.select(
        "cycle",
        "is_server",
        "os_is_lts",
        "eol_date",
        F.coalesce(past, F.lit(True)).alias("is_eol_device"),
        F.coalesce(past, F.lit(False)).alias("is_eol_patch"),
    )


def advisory_candidates(support_feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Feed rows the advisory considers: up to ten past support and ten still supported.

    Each bucket takes its first ten rows in feed order, then ranks them: 'eol'
    by support date descending, 'newest' by release date descending (NULLs
    last, ties by feed position).
    """
    now = as_of_literal(as_of)
    support = iso_date("support")
    rows = support_feed.select(
        "feed_pos",
        "cycle",
        iso_date("releaseDate").alias("release_date"),
        support.alias("support_date"),
        iso_date("eol").alias("eol_date"),
        "lts",
        "link",
        F.when(support.cast("timestamp_ntz") < now, F.lit("eol"))
        .when(support.cast("timestamp_ntz") > now, F.lit("newest"))
        .alias("bucket"),
    ).where(F.col("bucket").isNotNull())
    first_ten = rows.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("bucket").orderBy("feed_pos"))
    ).where(F.col("_pos") <= 10)
    rank_key = F.when(F.col("bucket") == "eol", F.col("support_date")).otherwise(
        F.col("release_date")
    )
    ranked = first_ten.withColumn(
        "rank",
        F.row_number()
        .over(Window.partitionBy("bucket").orderBy(rank_key.desc_nulls_last(), "feed_pos"))
        .cast("int"),
    )
    return ranked.select(
        "bucket", "rank", "feed_pos", "cycle", "release_date", "support_date",
        "eol_date", "lts", "link",
    )


def lifecycle_advisory(candidates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per bucket and Windows major version, the first workstation release in rank order.

    Adds the dates written out ('March 2nd, 2024') and a rollout date one week
    after the run date.
    """
    cycle = F.col("cycle")
    pattern = "(?d)" + P.ADVISORY_CYCLE
    parsed = candidates.where(cycle.rlike(pattern)).withColumns(
        {
            "win_num": F.regexp_extract(cycle, pattern, 1),
            "release_name": F.regexp_extract(cycle, pattern, 2),
            "edition": F.regexp_extract(cycle, pattern, 3),
        }
    ).where(F.col("edition").isin("(W)", "(E)(W)"))
    first = parsed.withColumn(
        "_n", F.row_number().over(Window.partitionBy("bucket", "win_num").orderBy("rank"))
    ).where(F.col("_n") == 1)
    rollout = F.date_add(as_of_date_literal(as_of), 7)
    return first.select(
        "bucket",
        "win_num",
        "release_name",
        "edition",
        "release_date",
        F.col("support_date").alias("end_of_support_date"),
        F.col("lts").alias("is_lts"),
        "link",
        date_text_long("release_date").alias("release_date_text"),
        date_text_long("support_date").alias("end_of_support_text"),
        rollout.alias("rollout_date"),
        date_text_long(rollout).alias("rollout_text"),
    )
