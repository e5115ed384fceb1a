"""The operators applied to a folder of corpus tables; each takes (spark, data_dir)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.clustering import cluster_vectors
from fleetlens.llm.curve_packing import pack_along_curve
from fleetlens.llm.divergence import audit_sources
from fleetlens.llm.exact_dedup import find_copies
from fleetlens.llm.line_dedup import drop_repeated_lines
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.ngram_join import similar_documents
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.projection_dedup import similar_vectors
from fleetlens.llm.quality import fit_quality, score_quality
from fleetlens.llm.sharding import shard_documents
from fleetlens.llm.tables import table, vocabulary_path
from fleetlens.llm.token_counts import count_tokens
from fleetlens.llm.toxicity import fit_toxicity, score_toxicity


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every piece of every document in sequences of at most 2048 tokens."""
    documents = table(spark, data_dir, "documents")
    return pack_documents(documents, vocabulary_path("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the row that stays of its group of equal texts: the largest id."""
    return find_copies(table(spark, data_dir, "documents"), keep="largest")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document in one of 16 shards of near-equal bytes along a Hilbert curve."""
    return shard_documents(table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of the sources takes."""
    return mix_sources(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those of more than 512."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"), words=4, percent=85)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of one label whose cosine similarity is at least 0.98."""
    return similar_vectors(table(spark, data_dir, "embeddings"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the lines that repeat an earlier line but for one word."""
    return drop_repeated_lines(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document by a model fitted on the labelled ones."""
    documents = table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality(documents, table(spark, data_dir, "labels")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document by a model fitted on the labelled ones."""
    documents = table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_toxicity(documents, table(spark, data_dir, "labels")))


def curve_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens that hold similar texts."""
    documents = table(spark, data_dir, "documents")
    pieces = pack_along_curve(documents, vocabulary_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings around 8 centroids; each cluster's inertia and final centroid."""
    found = cluster_vectors(table(spark, data_dir, "embeddings"))
    inertia = dict(found.assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    texts = [",".join(map(str, centroid)) for centroid in found.centroids.tolist()]
    rows = [
        (cluster, inertia.get(cluster, 0), total, hashlib.sha256(text.encode()).hexdigest())
        for cluster, text in enumerate(texts)
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    described = F.broadcast(spark.createDataFrame(rows, schema))  # a row per centroid
    return found.assigned.join(described, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's words differ from the other sources and the whole of its language."""
    return audit_sources(table(spark, data_dir, "documents"))
