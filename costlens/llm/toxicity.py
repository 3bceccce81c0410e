"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a text's grade reaches k is ``sigmoid(x . w - threshold_k)``:
all thresholds share the weights w of sparse features (words and word beginnings), and the expected
severity is the sum of these chances.

The model is fitted on a bounded sample of labelled documents.  Where labels
only say toxic or not, the toxic documents are graded 1 to 3 by how densely
they use the words that set toxic texts apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import text as T
from costlens.sources.storage_paths import shared_root

SAMPLE = 10_000     # labelled documents used for fitting, at most
FEATURES = 300      # words, word beginnings and their repeats that the model weighs
LEAST_DOCS = 8      # labelled texts a feature must occur in
STEMS = (3, 4, 5, 6)   # lengths of word beginnings; insults are inflected and compounded
PURE = 0.97         # share of toxic texts among those with a marked feature
REPEATS = (2, 4)    # occurrences from which a repeated feature counts anew
GRADES = 3


def parts(word: str) -> list[str]:
    """A word and its beginnings, each marked as such."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


def features(counts: dict[str, int]) -> list[str]:
    """Presence features of counted parts, with one more for each level of repetition reached."""
    return [*counts, *(f"{part}*{n}" for part, count in counts.items() for n in REPEATS if count >= n)]


@dataclass
class SeverityModel:
    """Feature weights shared by all grades, and one threshold per grade.

    ``marked`` are the features found in toxic texts only; having any of them is
    a feature of its own, so that one insult is enough and more raise the grade.
    """

    weights: dict[str, float]
    thresholds: np.ndarray
    marked: frozenset[str] = frozenset()
    any_marked: float = 0.0

    def __post_init__(self):
        self.parts = {name.split("*")[0] for name in self.weights}
        self.known: dict[bytes, list[str]] = {}

    def reach(self, words: list[bytes]) -> np.ndarray:
        """The chance of reaching each grade from 1 on."""
        if len(self.known) > 100_000:   # only a cache
            self.known.clear()
        counts: dict[str, int] = {}
        for word in words:
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = [p for p in parts(word.decode(errors="replace")) if p in self.parts]
            for part in found:
                counts[part] = counts.get(part, 0) + 1
        total = sum(self.weights.get(name, 0.0) for name in features(counts))
        total += self.any_marked * (not self.marked.isdisjoint(counts))
        return _sigmoid(total - self.thresholds)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, penalty: float = 2e-4, steps: int = 1000):
    """Maximum likelihood for P(grade >= k) = sigmoid(x . w - t_k), by Adam with an L2 penalty on w."""
    reached = np.array([(grade >= k).mean() for k in range(1, grades + 1)]).clip(1e-4, 1 - 1e-4)
    at = np.concatenate([np.zeros(x.shape[1]), np.maximum.accumulate(np.log(1 / reached - 1) + 1e-3 * np.arange(grades))])
    first, second = np.zeros_like(at), np.zeros_like(at)
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        score = x @ at[:-grades]
        chance = np.ones((len(x), grades + 2))
        chance[:, 1:-1] = _sigmoid(score[:, None] - at[-grades:])
        chance[:, -1] = 0
        slope = chance * (1 - chance)
        likely = np.maximum(chance[rows, grade] - chance[rows, grade + 1], 1e-9)
        low, high = slope[rows, grade] / likely, slope[rows, grade + 1] / likely
        by_threshold = np.zeros((len(x), grades + 2))
        by_threshold[rows, grade] = low
        by_threshold[rows, grade + 1] -= high
        change = np.concatenate([penalty * at[:-grades] - x.T @ (low - high) / len(x), by_threshold[:, 1:-1].mean(0)])
        first, second = 0.9 * first + 0.1 * change, 0.99 * second + 0.01 * change**2
        at = at - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        at[-grades:] = np.maximum.accumulate(at[-grades:])
    return at[:-grades], at[-grades:]


def _sampled_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, toxic in zip(frame["text"], frame["toxic"]):
            words = T.plain_words(text)
            if words:
                counts = Counter(part for word in words for part in parts(word.decode(errors="replace")))
                # Copies of one text share their smallest shingle and count once.
                mark = T.ngram_hashes(T.word_hashes(words), min(5, len(words))).min()
                rows.append((int(mark.view(np.int64)), toxic, len(words), features(counts)))
        yield pd.DataFrame(rows, columns=["mark", "toxic", "n", "features"])


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents, chosen by the hash of their ids.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left out.
    """
    shared_root(spark)
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("text", "toxic").mapInPandas(_sampled_words, "mark long, toxic int, n int, features array<string>")
        .dropDuplicates(["mark"]).checkpoint()
    )
    total, bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return SeverityModel({}, np.full(GRADES, 40.0 if not bad else -40.0))
    # Chi-squared statistic of a feature's presence against the label.  Of beginnings
    # of one word that occur in the same number of texts only the longest stays.
    a, n = F.col("a"), F.col("docs")
    chosen = (
        rows.select("toxic", F.explode("features").alias("name")).groupBy("name").agg(F.sum("toxic").alias("a"), F.count("*").alias("docs"))
        .where((n >= LEAST_DOCS) & (a * total > n * bad))   # only what speaks for toxicity, so unknown words speak against it
        .groupBy("a", "docs", F.substring("name", 1, 3)).agg(F.max_by("name", F.struct(F.length("name"), "name")).alias("name"))
        .withColumn("chi", (a * total - n * bad) ** 2 / (n * (total - n)))
        .orderBy(F.desc("chi"), "name").limit(FEATURES).collect()
    )
    column = {r["name"]: i for i, r in enumerate(chosen)}
    marked = np.array([r["a"] >= PURE * r["docs"] and "*" not in r["name"] for r in chosen], bool)
    x, toxic, density = np.zeros((total, len(column) + 1)), np.zeros(total, int), np.zeros(total)
    found = rows.select("toxic", "n", F.array_intersect("features", F.array(*map(F.lit, column))).alias("features"))
    for i, row in enumerate(found.toLocalIterator()):
        toxic[i] = row["toxic"]
        at = [column[name] for name in row["features"]]
        x[i, at] = 1
        density[i] = marked[at].sum() / row["n"]
        x[i, -1] = density[i] > 0
    steps = np.quantile(density[toxic == 1], np.arange(1, GRADES) / GRADES)
    grade = toxic * (1 + (density[:, None] > steps).sum(1))
    weights, thresholds = fit_ordinal(x, grade, GRADES)
    return SeverityModel({name: float(weights[i]) for name, i in column.items()}, thresholds,
                         frozenset(name for name, i in column.items() if marked[i]), float(weights[-1]))


def score(spark: SparkSession, docs: DataFrame, model: SeverityModel, rejected_at: float = 0.5) -> DataFrame:
    """``doc_id, severity, toxic_chance, toxic`` for every row of ``docs`` (``doc_id``, ``text``).

    ``severity`` is the expected grade, ``toxic_chance`` the chance of any grade
    above 0, and ``toxic`` whether it reaches ``rejected_at``.  Null and empty
    texts are scored as texts without known words.
    """
    shared = spark.sparkContext.broadcast(model)

    def grade(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            reach = np.array([shared.value.reach(T.plain_words(t)) for t in frame["text"]]).reshape(len(frame), -1)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "severity": reach.sum(1), "toxic_chance": reach[:, 0],
                                "toxic": reach[:, 0] >= rejected_at})

    # Ids travel as text: beside a null, numbers would become inexact.
    graded = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        grade, "doc_id string, severity double, toxic_chance double, toxic boolean")
    return graded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def without_toxic(spark: SparkSession, docs: DataFrame, model: SeverityModel, rejected_at: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` stays below ``rejected_at``; nothing is shuffled."""
    shared = spark.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([bool(shared.value.reach(T.plain_words(t))[0] < rejected_at) for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
