"""Jobs over a folder of text tables: ``documents``, ``benchmark``, ``embeddings``, ``pages``, ``labels``.

Each takes ``(spark, folder)`` and applies one operator to its whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import (
    centroids, licenses, near_duplicates, neighbours, packing, pages, phrase_index, repeats, token_files, tokens, toxicity,
)
from costlens.llm import shards as shard_table
from costlens.llm import url_filter
from costlens.sources.storage_paths import shared_root


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat an earlier 20-word passage, and a hash of what is left."""
    return repeats.remove_repeats(spark, table(spark, folder, "documents"), window=20, with_text=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, over two-word shingles."""
    return near_duplicates.near_duplicates(spark, table(spark, folder, "documents"), shingle_words=2, percent=80)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that belong to a 10-word passage of a benchmark item."""
    found = phrase_index.contamination(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of each document."""
    return licenses.license_mentions(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each with the training shard, of 64, that it belongs to."""
    shards = shard_table.lookup_table(spark, [f"shard-{n:02d}" for n in range(64)])
    return shard_table.assign_shards(table(spark, folder, "documents"), shards, "doc_id")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document, learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    return toxicity.score(spark, docs, toxicity.fit(spark, docs, table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of 1,024 tokens."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, table(spark, folder, "documents"), tokens.definition(file), with_ids=False)


def token_file_contents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = os.path.join(shared_root(spark), f"token-files-{uuid.uuid4().hex}")
    token_files.write_token_files(spark, table(spark, folder, "documents"), tokens.definition(file), path)
    return token_files.read_token_files(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(spark, vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_pages(table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(spark, table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 40 clusters, after five rounds of moving the centroids."""
    return centroids.cluster_vectors(spark, table(spark, folder, "embeddings"), clusters=40, rounds=5, seed=2)
