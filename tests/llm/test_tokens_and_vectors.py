"""Packing and token files by exact round trips; vector search against brute force."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costlens.llm import neighbours, packing, token_files, tokens
from costlens.llm.hilbert import hilbert_keys
from text_fixtures import documents, prose, tokenizer_folder

ODD = [None, "", "  a   b \n\n c ", "it's 2,500 x\n y", "é ü 日本 語", "<|endoftext|> z", "ab " * 4_000]


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", tokens.ByteLevelEncoder), ("byte_bpe_50k.json", tokens.Encoder),
                                           ("word_bpe_49k.json", tokens.Encoder), ("word_bpe_49k.json", tokens.WordEncoder)])
def test_encoders_equal_the_library(tokenizer_folder, name, encoder, prose):
    text = tokens.definition(os.path.join(tokenizer_folder, name))
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    texts = [t or "" for t in ODD] + [prose(200), prose(50).title().replace(" ", ". ")]
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder(text).encode_batch(texts)] == expected


def test_parts_of_words_are_encoded_once(tokenizer_folder):
    text = tokens.definition(os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    encoder = tokens.fastest_encoder(text)(text)
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    shapes = ["a{0}b {0} A{0}'S", "{0}", "x{0}{0}1 '{0}ll"]
    characters = [chr(c) for c in [*range(0x250), 0x2BC, 0x300, 0x323, 0x331, 0x3A3, 0x1E9E, 0x2019, 0x2028, 0x3000, 0x65E5, 0x1F600]]
    texts = ODD + [shape.format(c) for c in characters for shape in shapes]
    texts += ["H\u0331 ΟΔΟΣ \u0301e e \u0301", "can't'S'RE 'sound ..'s it''s 12½ a_b", "\t lead\r\n\x0b trail \x0c"]
    expected = [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode_batch(texts)] == expected
    encoder = tokens.fastest_encoder(text)(text)
    encoder.encode_batch(["The cat, the CAT. (The) cat's", "the,cat"])
    assert set(encoder.recent) == {"", "the", "cat", ",", ".", "(", ")", "'s"}


def test_words_outlive_a_full_cache(tokenizer_folder, monkeypatch, prose):
    text = tokens.definition(os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    texts = [prose(30) for _ in range(12)]
    expected = tokens.WordEncoder(text).encode_batch(texts)
    monkeypatch.setattr(tokens, "_PARTS", 10)
    encoder = tokens.WordEncoder(text)
    assert [encoder.encode_batch([t])[0] for t in texts] == expected


def test_closest_fill_finds_the_best_sum():
    assert sum(packing.closest_fill({3: 2, 5: 1, 9: 4}, 10)) == 9
    assert sorted(packing.closest_fill({3: 2, 5: 1}, 11)) == [3, 3, 5]
    assert packing.closest_fill({12: 1}, 10) == []


def test_packing_keeps_every_id_once(spark, documents, tokenizer_folder, prose):
    text = tokens.definition(os.path.join(tokenizer_folder, "byte_bpe_50k.json"))
    texts = ODD + [prose(n * 17 % 400) for n in range(60)]
    pieces = packing.pack_documents(spark, documents(texts), text).orderBy("doc_id", "start").collect()
    encoded = tokens.ByteLevelEncoder(text).encode_batch(texts)
    for doc, ids in enumerate(encoded):
        own = [p for p in pieces if p["doc_id"] == doc]
        assert b"".join(bytes(p["ids"]) for p in own) == ids + bytes(4)
        assert all(p["ids_crc32"] == zlib.crc32(bytes(p["ids"])) for p in own)
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 1024 or end & (end - 1) == 0


def test_token_files_round_trip(spark, documents, tokenizer_folder, tmp_path):
    text = tokens.definition(os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    token_files.write_token_files(spark, documents(ODD), text, str(tmp_path / "files"))
    got = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(got, tokens.Encoder(text).encode_batch(ODD), strict=True):
        ids += (1).to_bytes(4, "little")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(3).zipf(1.4, 3001) % 50_000
    matrix = token_files.read_shard(token_files.write_shard(np.arange(1), np.array([3001]), ids))[2]
    assert (matrix.decode() == ids).all() and all(matrix[i] == ids[i] for i in range(0, 3001, 50))
    for token in (1, 2, 7, 49_999, 10**6):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 1000) == (places < 1000).sum()
        assert [matrix.select(token, n) for n in range(len(places))][:40] == places[:40].tolist()
    with pytest.raises(IndexError):
        matrix.select(10**6, 0)


@pytest.mark.parametrize("size, most", [(0, 9), (1, 1), (32_768, 50_000), (70_001, 50_000), (70_001, 200_000)])
def test_wavelet_matrix_spans_blocks(size, most):
    ids = np.random.default_rng(size).integers(0, most, size).astype("<u4")
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all() and all(matrix[i] == ids[i] for i in range(0, size, 997))


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(6_000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(6_000 + i, vectors[0].tolist()) for i in range(12)]
    odd = [(7_000, None), (7_001, [0.0] * 16), (7_002, [float("nan")] * 16), (7_003, [None] * 16), (7_004, [1.0]), (7_005, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(spark, table, table.where("vec_id % 100 = 0")).collect()
    every = np.array([v for _, v in rows])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    hit = total = 0
    for query in range(0, 6_100, 100):
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        best = np.lexsort((np.arange(len(unit)), -scores))[:5]
        found = [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])]
        hit, total = hit + len(set(best) & set(found)), total + 5
        if query == 0:
            assert found == [6_000, 6_001, 6_002, 6_003, 6_004]
    assert hit / total >= 0.9
    assert neighbours.nearest(spark, table.where("vec_id < 3"), table.where("vec_id = 1")).count() == 2
    assert neighbours.nearest(spark, table.where("false"), table).count() == 0
