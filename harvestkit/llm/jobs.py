"""The text operators applied to the whole tables of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.llm import (
    bpe_codec,
    line_dedup,
    main_text,
    packing,
    pivot_clustering,
    quality_outliers,
    repeated_spans,
    secret_scan,
    shingle_join,
    simhash_dedup,
    toxicity,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are kept, and the counts that decide it."""
    return quality_outliers.judge_quality(_documents(spark, folder), {"doc_id": F.col("doc_id")})


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold secrets, to mask or review them."""
    return secret_scan.scan(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"),
        *[F.col(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.PATTERNS],
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash_dedup.near_duplicates(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text, to prove a lossless encoding."""
    return bpe_codec.round_trip(_documents(spark, folder), BYTE_VOCABULARY).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_documents(spark, folder), WORD_VOCABULARY).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids stays out of training to test on."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    model = toxicity.train(docs, labels, "doc_id", "text", "toxic", toxicity.TRAIN_DOCS)
    scored = toxicity.score_documents(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text.extract_pages(pages, ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long repeated passages."""
    return repeated_spans.remove_repeats(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that nearly repeat an earlier one."""
    return line_dedup.dedup_lines(_documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    return shingle_join.join_similar(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with the spread and the centre of the cluster."""
    found, centroids = pivot_clustering.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = found.checkpoint()
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(spread.values())
    centres = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(c, n, total, centres[c]) for c, n in spread.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
