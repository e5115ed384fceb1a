"""How the sources of each language differ in the words they use."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.perfect_hash import PerfectHash, build_shard
from fleetlens.llm.workers import return_memory, send_package, small_batches
from fleetlens.operators.distributed import broadcast_if_small
from fleetlens.session import ensure_checkpoint_dir

# Term characters are ASCII letters, taken as lower case, and everything beyond ASCII.
TERM_BYTES = bytes(
    byte | 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256)
)
# Bytes of text whose terms are numbered together.
SLICE = 1 << 22
# What a task holds before it sends its counts on: rows of different terms, and terms read.
HELD_TERMS = 1_000_000
HELD_READ = 5_000_000
# A group's number stands above the bits of a slot.
SLOT_BITS = 40
SHARD_TERMS = 50_000
# Terms and their hashes that are broadcast for one pass over the texts.
PASS_BYTES = 64_000_000
# Cells of the matrix of terms by sources that one task compares.
BLOCK_CELLS = 1 << 19
ONE = 1_000_000_000
COUNTS = "lang string, source string, term long, count long"


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text with blanks for all but its terms, cut between terms if it is longer than a slice."""
    text = text.translate(TERM_BYTES)
    at = 0
    while len(text) - at > SLICE:
        end = text.find(b" ", at + SLICE)
        end = end if end >= 0 else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _slices(rows: Iterator[tuple[str, str, bytes]]) -> Iterator[tuple[str, dict[str, list[bytes]]]]:
    """Texts by group for one language at a time, about a slice of text together."""
    held: dict[str, dict[str, list[bytes]]] = defaultdict(lambda: defaultdict(list))
    size = 0
    for lang, group, text in rows:
        held[lang][group].append(text)
        size += getsizeof(text)
        if size > SLICE:
            yield from held.items()
            held.clear()
            size = 0
    yield from held.items()


def _number_terms(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of some texts, each different one held once, and how many each text has.

    An empty term stands between two blanks.
    """
    read = pc.split_pattern(pa.array(texts, pa.binary()), b" ")
    return read.flatten().dictionary_encode(), np.diff(read.offsets.to_numpy())


def audit_sources(
    documents: DataFrame,
    least_documents: int = 10,
    top: int = 10,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Compare each source's words with the other sources and the whole of its language.

    A language keeps the V terms that occur in at least ``least_documents`` of its documents.
    A group of N kept terms gives a term that it holds ``count`` times the share
    ``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))``. Two shares differ by
    ``floor((p - q)**2 / (p + q))``. All of it is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    each other source of the language with the differences summed over all kept terms. Part
    ``term`` has the ``top`` terms that the source uses more than its language does.

    The first pass over the texts counts each term's documents. The kept terms get minimal
    perfect hashes in shards, which are broadcast, and the second pass counts each group's slots.
    A vocabulary of more than ``pass_bytes`` takes several passes, so that no broadcast grows
    with the corpus. A language's sources must be few enough for a result with a row for each
    pair of them.

    Null texts, languages and sources count as ''. Repeated rows count each time. A source
    without terms is compared like others; a language that keeps no term has pairs of value
    0. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    send_package(documents.sparkSession)
    texts = documents.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    shards = _hash_terms(_frequent_terms(texts, least_documents))
    counts = _recount(texts, shards, pass_bytes)
    kept = shards.groupBy("lang").agg(F.sum(F.size("keys")).alias("kept"))
    groups = (
        counts.groupBy("lang", "source")
        .agg(F.sum("count").alias("total"))
        .join(kept, "lang", "left")
        .fillna(0, ["kept"])
        .checkpoint()
    )
    shares = (
        counts.where("term is not null")
        .join(broadcast_if_small(groups), ["lang", "source"])
        .withColumn("share", _share(F.col("count"), F.col("total"), F.col("kept")))
    )
    pairs = _differing_pairs(shares, groups).withColumn("part", F.lit("pair"))
    terms = _telling_terms(shares, groups, shards).withColumn("part", F.lit("term"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def _frequent_terms(texts: DataFrame, least: int) -> DataFrame:
    """Terms in at least ``least`` documents of a language."""
    counted = texts.select("lang", "text").mapInArrow(_count_documents, "lang string, term binary, documents long")
    frequent = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    return frequent.where(F.col("documents") >= least).select("lang", "term").checkpoint()


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language hold each term."""

    def rows() -> Iterator[tuple[str, str, bytes]]:
        for batch in small_batches(batches):
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                pieces = list(_pieces(text))
                if len(pieces) > 1:
                    pieces = [b" ".join({term for piece in pieces for term in piece.split()})]
                yield lang, "", pieces[0]

    def send(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found = pa.concat_tables(held).group_by(["lang", "term"], use_threads=False).aggregate([("documents", "sum")])
        found = found.filter(pc.greater(pc.binary_length(found["term"]), 0))
        yield from found.rename_columns(["lang", "term", "documents"]).to_batches()

    held = []
    for lang, texts in _slices(rows()):
        terms, sizes = _number_terms(texts[""])
        different = len(terms.dictionary)
        held_by = np.sort(np.repeat(np.arange(len(sizes)) * different, sizes) + terms.indices.to_numpy())
        once = held_by[np.diff(held_by, prepend=-1) > 0] % different
        columns = [pa.repeat(pa.scalar(lang, pa.string()), different), terms.dictionary, pa.array(np.bincount(once))]
        held.append(pa.table(columns, ["lang", "term", "documents"]))
        if sum(map(len, held)) > HELD_TERMS:
            yield from send(held)
            held.clear()
    if held:
        yield from send(held)
        held.clear()
    return_memory()


def _hash_terms(frequent: DataFrame) -> DataFrame:
    """A perfect hash for each shard of a language's terms: ``seeds``, and ``keys`` by slot."""

    def build(table: pa.Table) -> pa.Table:
        seeds, keys = build_shard(table["term"].to_pylist())
        row = {"lang": table["lang"][0].as_py(), "shards": table["shards"][0].as_py()}
        row |= {"shard": table["shard"][0].as_py(), "seeds": seeds.tobytes(), "keys": keys}
        return pa.Table.from_pylist([row], schema=schema)

    schema = pa.schema(
        {
            "lang": pa.string(),
            "shards": pa.int32(),
            "shard": pa.int32(),
            "seeds": pa.binary(),
            "keys": pa.list_(pa.binary()),
        }
    )
    shards = frequent.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).cast("int").alias("shards"))
    return (
        frequent.join(broadcast_if_small(shards), "lang")
        .withColumn("shard", (F.crc32("term") % F.col("shards")).cast("int"))
        .groupBy("lang", "shard")
        .applyInArrow(build, "lang string, shards int, shard int, seeds binary, keys array<binary>")
        .checkpoint()
    )


def _passes(shards: DataFrame, pass_bytes: int) -> list[list[tuple[str, int]]]:
    """Sets of shards that are broadcast together, each of at most ``pass_bytes`` if it can."""
    size = F.octet_length("seeds") + F.aggregate(
        "keys", F.lit(0).cast("long"), lambda total, key: total + F.octet_length(key) + 16
    )
    passes, room = [[]], pass_bytes
    for lang, shard, need in shards.select("lang", "shard", size).orderBy("lang", "shard").collect():
        if need > room and passes[-1]:
            passes.append([])
            room = pass_bytes
        passes[-1].append((lang, shard))
        room -= need
    return passes


def _recount(texts: DataFrame, shards: DataFrame, pass_bytes: int) -> DataFrame:
    """How often each source holds each kept term, and a row without a term for each source."""
    context = texts.sparkSession.sparkContext
    counted = None
    for wanted in _passes(shards, pass_bytes):
        languages: dict[str, dict] = defaultdict(dict)
        count = {}
        for one in _shards_at_hand(shards, wanted):
            languages[one["lang"]][one["shard"]] = (np.frombuffer(one["seeds"], np.uint32), one["keys"])
            count[one["lang"]] = one["shards"]
        hashes = {lang: PerfectHash.of(count[lang], parts) for lang, parts in languages.items()}
        found = texts.mapInArrow(_count_slots(context.broadcast(hashes)), COUNTS)
        counted = found if counted is None else counted.unionByName(found)
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count")).checkpoint()


def _shards_at_hand(shards: DataFrame, wanted: list[tuple[str, int]]) -> list:
    if not wanted:
        return []
    chosen = shards.sparkSession.createDataFrame(wanted, "lang string, shard int")
    return shards.join(F.broadcast(chosen), ["lang", "shard"]).toArrow().to_pylist()


def _count_slots(hashes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, bytes]]:
        for batch in small_batches(batches):
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for piece in _pieces(text) if lang in hashes.value else [b""]:
                    yield lang, source, piece

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        held: dict[str, list[tuple[pa.DictionaryArray, np.ndarray]]] = defaultdict(list)
        size = 0
        for lang, texts in _slices(rows(batches)):
            group = np.array([groups.setdefault((lang, source), len(groups)) for source in texts])
            if lang in hashes.value:
                terms, sizes = _number_terms([b" ".join(pieces) for pieces in texts.values()])
                held[lang].append((terms, np.repeat(group.astype(np.int32), sizes)))
                size += len(terms)
            if size > HELD_READ:
                yield from send(groups, held)
                groups.clear()
                size = 0
        yield from send(groups, held)
        return_memory()

    def find(lang: str, read: list[tuple[pa.DictionaryArray, np.ndarray]]) -> Iterator[np.ndarray]:
        """Group and slot of each kept term read; every different term is looked up once."""
        parts = pa.chunked_array([terms for terms, _ in read]).unify_dictionaries().chunks
        slots = hashes.value[lang].find(parts[-1].dictionary.to_numpy(zero_copy_only=False).tolist())
        while parts:
            slot, (_, group) = slots[parts.pop().indices.to_numpy()], read.pop()
            yield ((group.astype(np.int64) << SLOT_BITS) + slot)[slot >= 0]

    def send(groups: dict[tuple[str, str], int], held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0, dtype=np.int64)]
        while held:
            found.extend(find(*held.popitem()))
        read = np.concatenate(found)
        found.clear()
        read.sort()
        first = np.append(0, np.flatnonzero(read[1:] != read[:-1]) + 1)[: len(read)]
        slots, counts = read[first], np.diff(first, append=len(read))
        start = np.searchsorted(slots, np.arange(len(groups) + 1) << SLOT_BITS)
        for (lang, source), one in groups.items():
            own = slice(start[one], start[one + 1])
            filled = slots[own] - (one << SLOT_BITS)
            number = hashes.value[lang].number[filled] if len(filled) else filled
            terms = pa.array([None, *number.tolist()], pa.int64())
            names = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in (lang, source)]
            columns = [*names, terms, pa.array(np.append(0, counts[own]))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count"])

    return count


def _share(count: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * kept))``; null if nothing is kept."""
    wide = "decimal(20,0)"
    part = F.call_function("div", F.lit(ONE).cast(wide) * (count + 2).cast(wide), (total + 2 * kept).cast(wide))
    return F.when(kept > 0, 1 + part)


def _differing_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed differences of every two sources of a language, added up over blocks of terms."""
    sources = groups.groupBy("lang").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) * F.max("kept") / BLOCK_CELLS), F.lit(1)).cast("int").alias("blocks")
    )
    sources = broadcast_if_small(sources)
    columns = groups.join(sources, "lang").select(
        "lang",
        "source",
        _share(F.lit(0), F.col("total"), F.col("kept")).alias("absent"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    cells = shares.join(sources, "lang").select(
        "lang", "source", "term", "share", F.pmod(F.hash("term"), F.col("blocks")).alias("block")
    )

    def compare(key: tuple, cells: pa.Table, columns: pa.Table) -> pa.Table:
        names = columns["source"].combine_chunks()
        terms, row = np.unique(cells["term"].to_numpy(), return_inverse=True)
        share = np.repeat(columns["absent"].fill_null(0).to_numpy()[None, :], len(terms), axis=0)
        share[row, pc.index_in(cells["source"], names).to_numpy()] = cells["share"].to_numpy()
        source, item, value = [], [], []
        for one in range(len(names)):
            own = share[:, one : one + 1]
            others = np.arange(len(names)) != one
            source.append(np.full(len(names) - 1, one))
            item.append(np.flatnonzero(others))
            value.append((np.square(share - own) // np.maximum(share + own, 1)).sum(axis=0)[others])
        return pa.table(
            {
                "lang": pa.array([key[0].as_py()] * (len(names) * (len(names) - 1)), pa.string()),
                "source": names.take(pa.array(np.concatenate(source), pa.int64())),
                "item": names.take(pa.array(np.concatenate(item), pa.int64())),
                "value": pa.array(np.concatenate(value), pa.int64()),
            }
        )

    parts = (
        cells.groupBy("lang", "block")
        .cogroup(columns.toDF(*columns.columns).groupBy("lang", "block"))
        .applyInArrow(compare, "lang string, source string, item string, value long")
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _telling_terms(shares: DataFrame, groups: DataFrame, shards: DataFrame) -> DataFrame:
    """Terms of which a source holds a greater share than its language."""
    texts = shards.select("lang", "shard", F.posexplode("keys").alias("slot", "key")).select(
        "lang",
        (F.shiftleft(F.col("shard").cast("long"), 32) + F.col("slot")).alias("term"),
        F.col("key").cast("string").alias("item"),
    )
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    everywhere = F.sum("count").over(Window.partitionBy("lang", "term"))
    usual = _share(F.col("everywhere"), F.col("lang_total"), F.col("kept"))
    value = F.call_function(
        "div", (F.col("share") - F.col("usual")) * (F.col("share") - F.col("usual")), F.col("share") + F.col("usual")
    )
    return (
        shares.withColumn("everywhere", everywhere)
        .join(broadcast_if_small(languages), "lang")
        .withColumn("usual", usual)
        .where(F.col("share") > F.col("usual"))
        .join(texts, ["lang", "term"])
        .select("lang", "source", "item", value.alias("value"))
    )
