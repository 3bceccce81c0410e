"""Exact token ids of whole texts, from the definition in a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Byte-level split patterns always part a text before a single space, and around a
# single line break, between visible characters.  Other spacing is encoded as it stands.
_IRREGULAR = re.compile(r"(?:^|[^!-~À-ɏ])[ \n]|[ \n](?:[^!-~À-ɏ]|$)")
_ODD = re.compile(r"[0-9]|.\s|[^\x00-ɏ]", re.S)   # words not to be encoded together with others
_MARK = " 0"                                       # always a token of its own next to such parts
_CACHED = 150_000                                  # words per generation of the cache
_PARTS = 400_000                                   # the same for parts of words, which take less memory
_encoders: dict[tuple, object] = {}


class _PerProcess:
    """Encoders are costly to set up, so each worker process keeps the last one."""

    @classmethod
    def of(cls, definition: str):
        if (cls, definition) not in _encoders:
            _encoders.clear()
            _encoders[cls, definition] = cls(definition)
        return _encoders[cls, definition]


class Encoder(_PerProcess):
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True       # their names in a text are ordinary text
        self.mark = self._ids(_MARK)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, which costs half as much as one by one."""
        plain = [w for w in words if not _ODD.search(w) and w[:1] != "\n"]
        if plain:
            ids = self._ids(f"{_MARK} {f'{_MARK} '.join(plain)}{_MARK}")
            ends = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(ends) == len(plain) + 1:
                raw, ends = ids.tobytes(), (4 * ends).tolist()
                self.recent.update((w, raw[a + 4:b]) for w, a, b in zip(plain, ends, ends[1:]))
        for word in words:
            if word not in self.recent:
                self.recent[word] = self._ids(word if word[:1] == "\n" else " " + word).tobytes()

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; none for null and empty texts."""
        if len(self.recent) > _CACHED:
            self.older, self.recent = self.recent, {}
        out, split = [], []
        for text in texts:
            if text and not _IRREGULAR.search(text):
                first, *words = text.replace("\n", " \n").split(" ")
                out.append(self._ids(first).tobytes())
            else:
                words = []
                out.append(self._ids(text).tobytes() if text else b"")
            split.append(words)
        new = []
        for word in set(chain.from_iterable(split)):
            if word not in self.recent:
                if word in self.older:
                    self.recent[word] = self.older[word]
                else:
                    new.append(word)
        for start in range(0, len(new), 500):
            self._learn(new[start:start + 500])
        return [head + b"".join(map(self.recent.__getitem__, words)) for head, words in zip(out, split)]


# Definitions that drop white space and case, and then part words by these patterns.
_WORDS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None, "truncation": None, "padding": None,
}
# The same patterns but for runs of letters, which remain between the others.
_APART = r"('(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+)"
_FOREIGN = "[^!-~¡-įı-ɏ]"                          # words with such characters are left whole to the library


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    # Visible Latin-1 characters stand for their own byte, characters from 256 on for the others in order.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in set(own))}


class WordEncoder(_PerProcess):
    """The ids of a definition that drops white space and case, with each distinct part of a word encoded once.

    Texts are parted and put together in Arrow columns; only parts not met before reach the ``tokenizers`` model.
    """

    def __init__(self, definition: str):
        if not self.fits(definition):
            raise ValueError("not a definition that drops white space and case")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True       # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.symbols = {byte: symbol for symbol, byte in _byte_symbols().items() if byte != 32}
        self.recent: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    @staticmethod
    def fits(definition: str) -> bool:
        """Whether a definition is of this kind."""
        parsed = json.loads(definition)
        return all(parsed[key] == value for key, value in _WORDS.items()) and all(token["special"] for token in parsed["added_tokens"])

    def _learn(self, parts: list[str]) -> None:
        foreign = [part for part in parts if re.search(_FOREIGN, part)]
        for part, found in zip(foreign, self.tokenizer.encode_batch_fast(foreign, add_special_tokens=False)):
            self.recent[part] = np.array(found.ids, "<u4").tobytes()
        plain = [part for part in parts if part not in self.recent] if foreign else parts
        if plain:
            symbols = " ".join(plain).encode().decode("latin-1").translate(self.symbols).split(" ")
            found = [self.model.tokenize(part) for part in symbols]
            raw, end = np.array([token.id for tokens in found for token in tokens], "<u4").tobytes(), 0
            for part, tokens in zip(plain, found, strict=True):
                start, end = end, end + 4 * len(tokens)
                self.recent[part] = raw[start:end]

    def _encode_parts(self, parts: list[str]) -> pa.Array:
        if len(self.recent) > _PARTS:
            self.older, self.recent = self.recent, {"": b""}
        ids = list(map(self.recent.get, parts))
        places = [place for place, found in enumerate(ids) if found is None]
        missing = [parts[place] for place in places]
        self.recent.update((part, self.older[part]) for part in missing if part in self.older)
        new = [part for part in missing if part not in self.recent]
        for start in range(0, len(new), 1_000):
            self._learn(new[start:start + 1_000])
        for place, part in zip(places, missing):
            ids[place] = self.recent[part]
        return pa.array(ids, pa.large_binary())

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; none for null and empty texts."""
        split = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.large_string()))
        words = split.flatten().dictionary_encode()
        whole = words.dictionary
        apart = pc.replace_substring_regex(pc.utf8_lower(whole), _APART, r" \1 ")
        inner = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(whole, _FOREIGN), whole, apart))
        parts = inner.flatten().dictionary_encode()
        ids = self._encode_parts(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        return _joined(split, _joined(inner, ids.take(parts.indices)).take(words.indices)).to_pylist()


def _joined(lists: pa.ListArray, ids: pa.Array) -> pa.Array:
    """The ids of all members of each list."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids), pa.scalar(b"", pa.large_binary()))


_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder(_PerProcess):
    """The ids of a plain byte-level BPE definition, computed by ``tiktoken`` in a third of the time.

    Such vocabularies number their merges in order, so ids serve as merge ranks.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        split, model = parsed["pre_tokenizer"], parsed["model"]
        if parsed["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or model["end_of_word_suffix"]:
            raise ValueError("not a plain byte-level definition")
        special = {token["content"] for token in parsed["added_tokens"]}
        byte = _byte_symbols()
        ranks = {bytes(byte[c] for c in token): number for token, number in model["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; none for null and empty texts."""
        return [self.encoding.encode_to_numpy(text).astype("<u4").tobytes() if text else b"" for text in texts]


def fastest_encoder(definition: str) -> type[Encoder] | type[WordEncoder]:
    """The encoder that suits a definition; both give the exact ids of the ``tokenizers`` library."""
    return WordEncoder if WordEncoder.fits(definition) else Encoder


def definition(path: str) -> str:
    """The content of a tokenizer file, to be shipped to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
