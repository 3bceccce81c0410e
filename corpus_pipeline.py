"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept.  All stages but the last return documents with the columns
``doc_id, text, lang, source, n_chars``.  ``run`` stores every stage's result as
Parquet in the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import near_duplicates, packing, phrase_index, repeats, tokens, toxicity
from costlens.llm import text as T
from costlens.llm.queries import table
from costlens.sources.storage_paths import shared_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
PASSAGE_WORDS = 50      # a passage of this many words is kept where it stands first


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the severity model, fitted on the labelled ones, takes for toxic."""
    model = toxicity.fit(spark, docs, table(spark, folder, "labels"))
    return toxicity.without_toxic(spark, docs.select(*COLUMNS), model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word shingles."""
    # Documents without id go by their text, so equal ones are one document.
    keyed = docs.where("doc_id is not null").unionByName(docs.where("doc_id is null").dropDuplicates(["text"])).withColumn(
        "key", T.document_key())
    groups = near_duplicates.near_duplicates(spark, keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words=5, percent=80)
    return keyed.join(groups.where("not kept").select(F.col("doc_id").alias("key")), "key", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; documents of which nothing is left go."""
    left = repeats.remove_repeats(spark, docs, window=PASSAGE_WORDS, others=("lang", "source"))
    return left.where("n_removed = 0 or n_removed < n_words").select(
        "doc_id", F.col("kept_text").alias("text"), "lang", "source", F.length("kept_text").cast("long").alias("n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    # Rows go by their id and text together, so a missing or repeated id neither hides a row nor condemns another.
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    index = phrase_index.build_index(spark, keyed.select(F.col("key").alias("doc_id"), "text"))
    found = phrase_index.find_passages(spark, index, table(spark, folder, "benchmark"), window=10)
    return keyed.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 1,024 ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, docs, tokens.definition(file))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    root = os.path.join(shared_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
