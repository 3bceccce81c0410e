"""Words, word hashes and n-gram hashes of whole texts, for the text operators.

Texts travel as UTF-8 bytes (``cast("binary")``), so splitting and lower-casing
work on bytes and only touch ASCII: other letters are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP = b"0123456789abcdefghijklmnopqrstuvwxyz"
# Lower-case A-Z; every other ASCII character that is no digit or letter becomes a space.
_PLAIN = bytes(
    c if c >= 0x80 or c in _KEEP else (c | 0x20 if 0x41 <= c <= 0x5A else 0x20) for c in range(256)
)


def document_key() -> Column:
    """``doc_id``, or for a row without one a large number that follows from its text, so that equal texts share it."""
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII digits and letters and of all non-ASCII characters."""
    return text.translate(_PLAIN).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs between ASCII white space, unchanged."""
    return text.split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(multiplier | 1)
    return x ^ (x >> np.uint64(29))


def ngram_hashes(words: np.ndarray, n: int, multiplier: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive word hashes; empty when there are fewer words.

    Hashes of doubling lengths are combined, so the cost grows with log2(n).
    """
    if len(words) < n:
        return np.empty(0, np.uint64)
    out, done, power, size = None, 0, words, 1
    while True:
        if n & size:
            if out is None:
                out = power
            else:
                count = len(words) - (done + size) + 1
                out = mix(out[:count], multiplier) + power[done:done + count]
            done += size
        if done == n:
            return out if n > 1 else out.copy()
        power = mix(power[:-size], multiplier + 2 * size) + power[size:]
        size *= 2


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark longs with the same bits."""
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def slices(frames: Iterator[pd.DataFrame], column: str, most: int) -> Iterator[pd.DataFrame]:
    """Regroup rows so that each frame holds about ``most`` bytes of ``column`` (or one longer value)."""
    held, size = [], 0
    for frame in frames:
        lengths = frame[column].map(lambda t: len(t) if t is not None else 0).to_numpy()
        start, ends = 0, np.cumsum(lengths)
        while start < len(frame):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most - size, "right")))
            held.append(frame.iloc[start:end])
            size += int(ends[end - 1] - before)
            start = end
            if size >= most or start < len(frame):
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)
