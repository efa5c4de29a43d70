"""Corpus jobs of ``(spark, data_dir)`` over the tables of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    centroids,
    contamination,
    language,
    likelihood,
    mixing,
    pages,
    quality,
    sharding,
    simhash,
    tokens,
    urls,
    vectors,
    whitening,
)
from tillroll.llm.samples import fold
from tillroll.sources import read_table, work_folder

#: Shards that a corpus is dealt into.
SHARDS = 24

#: Hosts and paths whose pages are wanted or not; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 1, 2 and 3 in turn by name; no document enters more than three times.
    """
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.cycled_weights(docs), repeats=3).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, max_distance=4)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards have nearly equal bytes."""
    shards = sharding.numbered_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains, with up to a tenth of their characters edited."""
    return contamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    network = language.train(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        language.language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    neighbours = quality.train(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         quality.quality(F.col("text"), neighbours).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = read_table(spark, data_dir, "pages").select("page_id", "url", pages.extracted(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so, if any."""
    judged = urls.judged(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-likelihood of every document under a word model learned from nine tenths of them."""
    found = likelihood.scored(read_table(spark, data_dir, "documents"), fold("doc_id", 10) != 0)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's ids stand in the token files written from all documents, and their checksum.

    ``tokenizers`` is the folder of the tokenizer's file, by default the one that ``TOKENIZER_DIR`` names.
    Id 2 ends a document.
    """
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    path = work_folder(spark, "tokens")
    tokens.write_tokens(read_table(spark, data_dir, "documents"), path, definition, end=2)
    found = tokens.read_tokens(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after five rounds of k-means from 40 vectors chosen by hash."""
    points = centroids.whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", length=64, scale=256)
    found = centroids.clustered(points, centroids.smallest_hashes(points, 40, seed=2), rounds=5)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 components that hold most variance."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
