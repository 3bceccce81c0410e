"""License mentions in texts, found by ordered signature rules.

Each text is normalized to lower-case words.  One pass finds the rules'
keywords; only rules whose keyword occurs run their pattern.  A detection inside
a wider one of at least its priority is suppressed ("mit license" inside a full
grant), as is the later rule's of two on the same words.  The four base phrases
are counted wherever their words stand and keep their label in any case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm import text as T
from costlens.llm.license_rules import RULES

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

@lru_cache(maxsize=1)
def _rules():
    """The rules in order, and an automaton from keywords to the rules they open."""
    rules, opened = [], {}
    for line in RULES.strip().splitlines():
        label, priority, keyword, pattern = (part.strip() for part in line.split("|", 3))
        opened.setdefault(keyword, []).append(len(rules))
        rules.append((label, int(priority), re.compile(f"(?<= )(?:{pattern})(?= )")))
    automaton = ahocorasick.Automaton()
    for keyword, numbers in opened.items():
        automaton.add_word(keyword, tuple(numbers))
    automaton.make_automaton()
    return rules, automaton


def detections(spaced: str) -> list[tuple[int, int, int, str]]:
    """Surviving detections ``(start, end, priority, label)`` in a normalized text padded with spaces."""
    rules, automaton = _rules()
    tried = sorted({number for _, numbers in automaton.iter(spaced) for number in numbers})
    found = []
    for number in tried:
        label, priority, pattern = rules[number]
        found += [(m.start(), m.end(), priority, label, number) for m in pattern.finditer(spaced)]
    # Widest first at each start; a detection is dropped if an enclosing one ranks at least as high.
    found.sort(key=lambda d: (d[0], -d[1], -d[2], d[4]))
    kept: list[tuple[int, int, int, str]] = []
    open_: list[tuple[int, int]] = []
    for start, end, priority, label, _ in found:
        open_ = [o for o in open_ if o[0] > start]
        if not any(o[0] >= end and o[1] >= priority for o in open_):
            kept.append((start, end, priority, label))
            open_.append((end, priority))
    return kept


def scan(text: bytes | None) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = T.plain_words(text)
    spaced = f" {b' '.join(words).decode()} "
    places, base = [], set()
    for phrase, label in BASE.items():
        at = spaced.find(f" {phrase} ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = spaced.find(f" {phrase} ", at + 1)
    first = last = None
    if places:
        low, high = min(places), max(places)
        first = spaced.count(" ", 0, low)
        last = first + spaced.count(" ", low, high)
    found = detections(spaced)
    labels = base | {d[3] for d in found}
    score = max((d[2] for d in found), default=0) / 100
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = pd.DataFrame([scan(text) for text in frame["text"]], columns=_COLUMNS)
        for name in ("first_word", "last_word"):
            out[name] = out[name].astype("Int64")
        out.insert(0, "doc_id", frame["doc_id"].to_numpy())
        yield out


def license_mentions(docs: DataFrame) -> DataFrame:
    """License labels of each document (``doc_id``, ``text``), one row per input row.

    ``n_base`` counts the places of base phrases; ``first_word`` and
    ``last_word`` are the smallest and largest word numbers at which one starts
    (null without any).  ``labels`` adds the labels of all surviving rules, and
    ``score`` is the highest priority among them, from 0 to 1.  Null and empty
    texts have no words and no labels.
    """
    # Ids travel as text: beside a null, numbers would become inexact.
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.make_valid_utf8("text").cast("binary").alias("text")).mapInPandas(
        _scan, "doc_id string, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
