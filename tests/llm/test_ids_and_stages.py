"""Null, repeated and very large ids and odd texts through every operator and pipeline stage."""

import numpy as np
import pytest

import corpus_pipeline
from costlens.llm import licenses, neighbours, packing, phrase_index, token_files, tokens, toxicity
from text_fixtures import documents, prose, tokenizer_folder

LARGE = (1 << 60) + 1


@pytest.fixture
def odd(spark, prose):
    """Documents made up for the test, among them text that is not valid UTF-8."""
    item = prose(14)
    rows = [(None, f"{prose(40)} {item} {prose(3)}"), (LARGE, prose(50)), (7, prose(30)), (7, f"{item} {prose(9)}"), (7, None), (None, ""),
            (None, prose(60)), (8, "mit license " * 3_000)]
    rows.append((None, rows[6][1]))
    docs = spark.createDataFrame([(i, t, "en", "s", LARGE if i is None else None) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    broken = spark.sql("select 9L as doc_id, cast(x'ff206162ff' as string) as text, 'en' as lang, 's' as source, 5L as n_chars")
    return docs.unionByName(broken).repartition(1), item


def test_every_row_keeps_its_id(spark, odd, tokenizer_folder, tmp_path):
    docs, item = odd
    ids = sorted(str(r["doc_id"]) for r in docs.select("doc_id").collect())
    same = lambda found: sorted(str(r["doc_id"]) for r in found.select("doc_id").collect()) == ids
    assert same(licenses.license_mentions(docs))
    model = toxicity.SeverityModel({"bad": 9.0}, np.array([1.0, 2.0, 3.0]))
    assert same(toxicity.score(spark, docs, model))
    assert sorted(map(str, toxicity.without_toxic(spark, docs, model).drop("text").collect())) == sorted(map(str, docs.drop("text").collect()))
    pieces = packing.pack_documents(spark, docs, tokens.definition(f"{tokenizer_folder}/byte_bpe_50k.json"))
    assert same(pieces.where("start = 0"))
    token_files.write_token_files(spark, docs, tokens.definition(f"{tokenizer_folder}/word_bpe_49k.json"), str(tmp_path / "f"))
    found = token_files.read_token_files(spark, str(tmp_path / "f"))
    assert same(found)
    start = 0
    for row in found.orderBy("start").collect():
        assert row["start"] == start
        start += row["n_tokens"]
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    hits = phrase_index.contamination(spark, docs, items)
    assert same(hits) and [r["n_hit"] for r in hits.where("doc_id is null").collect()].count(14) == 1


def test_repeated_ids_fill_several_shards(spark, tokenizer_folder, tmp_path, monkeypatch, prose):
    docs = spark.createDataFrame([(1, prose(20)) for _ in range(9)], "doc_id long, text string").coalesce(1)
    writer = token_files._shards
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 60)
    frames = lambda *a: writer(*a)
    monkeypatch.setattr(token_files, "_shards", frames)
    token_files.write_token_files(spark, docs, tokens.definition(f"{tokenizer_folder}/word_bpe_49k.json"), str(tmp_path / "f"))
    rows = token_files.read_token_files(spark, str(tmp_path / "f")).orderBy("start").collect()
    assert len(rows) == 9 and [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(9)]


def test_parallel_vectors_tie_by_id(spark):
    base = [float(x) for x in np.random.default_rng(4).integers(1, 9, 16)]
    table = spark.createDataFrame([(i, [x * 2.0 ** (i % 20) for x in base]) for i in range(40)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(spark, table, table.where("vec_id = 39")).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [0, 1, 2, 3, 4]


def test_no_contaminated_document_passes(spark, odd, tmp_path):
    docs, item = odd
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = [r["text"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()]
    assert len(left) == 8 and not any(item in (t or "") for t in left)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).where("doc_id is null").collect()
    assert len(kept) == 3      # the copy without id went
