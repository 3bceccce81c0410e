"""URL verdicts, hash trees and vector clusters against brute-force versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm import centroids, merkle_log, url_filter

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("Example.COM/de", "block"), ("org/fr/", "allow"),
         ("a.org", "block"), ("a.org", "allow"), (None, "block")]
URLS = [None, "", "example.net/en/", "http://x.Example.NET/en/a?q=1", "https://example.net/de/", "http://badexample.net", "ftp://net/",
        "http://example.com/dear?x", "http://example.com/DE/", "http://a.org/fr/#x", "http://a.org", "http://b.org/fr/x/fr/",
        "http://x.net?/en/", "http://x.net/a://y.org/fr/", "//net/", "http:///net/", "http://example.net:80/en/", "http://a..net/\nx",
        "http://" + "w." * 500 + "net/" + "long/" * 2_000]


def judge(url):
    """The verdict by trying every rule."""
    _, found, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    best = None
    for rule, verdict in RULES if found else []:
        if rule:
            domain, slash, start = rule.partition("/")
            domain = domain.lower()
            if f".{host}".endswith(f".{domain}") and path.startswith(slash + start):
                best = max(best or (0, "", ""), (len(rule), domain + slash + start, "allow" if rule == "a.org" else verdict))
    return (host, path, best and best[1], best[2] if best else "unknown")


def test_url_verdicts_equal_trying_every_rule(spark):
    # Made-up addresses, each twice, with a column that clashes with a result.
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = url_filter.judge_urls(spark, pages, rules, otherwise="unknown").orderBy("page_id")
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()] == [judge(u) for u in URLS * 2]
    assert url_filter.judge_urls(spark, pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(spark, pages, rules.limit(0)).collect()} == {"allow"}


def test_bloom_filter_knows_every_listed_key(spark):
    keys = [f"site-{i}.example/" for i in range(3_000)]
    words = url_filter.bloom_filter(spark.createDataFrame([(k,) for k in keys], "key string"), "key")
    hits = lambda some: np.mean([(words[b] & m) == m for b, m in zip(*url_filter._places(some, len(words)))])
    assert hits(keys) == 1 and hits([f"other-{i}.example/" for i in range(3_000)]) < 0.05


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and, for each, the digests beside its way up."""
    beside, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for at in range(len(run)):
                for leaf in owners[start + at]:
                    beside[leaf] += "".join(run[:at] + run[at + 1:])
            parents.append(sha("".join(run)))
            below.append(sum(owners[start:start + 8], []))
        nodes, owners = parents, below
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 513, None: 9, "": 1, "é": 8, "z": 64}, {"en": 4_200, "de": 512}])
def test_manifest_equals_a_tree_built_in_memory(spark, tmp_path, sizes):
    rows = [(None if n == 0 and lang == "z" else n * 7 % 5_003, lang, "t" * (n % 3)) for lang, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, path string")
    merkle_log.write_manifest(spark, docs.withColumn("digest", merkle_log.row_digest("doc_id", "lang")), str(tmp_path / "m"), "lang", ["doc_id"])
    proofs = merkle_log.read_proofs(spark, str(tmp_path / "m"))
    got = proofs.select("lang", "doc_id", "digest", "subroot", "root", merkle_log.siblings_of(F.col("path")).alias("beside"),
                        merkle_log.fold(F.col("digest"), F.col("path")).alias("folded"),
                        merkle_log.fold(F.lit("0"), F.col("path")).alias("wrong")).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted((r[0] for r in rows if r[1] == lang), key=lambda i: (i is not None, i or 0)) for lang in order}
    trees = {lang: tree([sha(field(i) + field(lang)) for i in leaves[lang]]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    expected = {(lang, doc): (sha(field(doc) + field(lang)), trees[lang][0], root, beside + above[at])
                for at, lang in enumerate(order) for doc, beside in zip(leaves[lang], trees[lang][1])}
    assert len(got) == len(rows)
    assert {(r["lang"], r["doc_id"]): (r["digest"], r["subroot"], r["root"], r["beside"]) for r in got} == expected
    assert all(r["folded"] == root and r["wrong"] != root for r in got)


def test_manifest_of_repeated_and_of_no_rows(spark, tmp_path):
    same = spark.createDataFrame([(1, "en", sha("x"))] * 70, "doc_id long, lang string, digest string")
    for name, docs, count in (("same", same, 70), ("none", same.limit(0), 0)):
        merkle_log.write_manifest(spark, docs, str(tmp_path / name), "lang", ["doc_id"])
        proofs = merkle_log.read_proofs(spark, str(tmp_path / name))
        assert proofs.where(merkle_log.fold(F.col("digest"), F.col("path")) == F.col("root")).count() == count == proofs.count()


def test_log_positions_are_those_of_the_written_nodes():
    digests = [sha(str(i)) for i in range(77)]
    log = merkle_log.build_segment(digests, 3)
    assert [log[64 * merkle_log.position(i, 0):][:64] for i in range(77)] == digests
    assert log[64 * merkle_log.position(15, 1):][:64] == sha("".join(digests[8:16]))
    assert merkle_log.position(76, 3) == len(log) // 64 - 1


def test_bit_planes_give_exact_dot_products():
    source = np.random.default_rng(3)
    a, b = source.integers(-900, 900, (2, 50, 64))
    pa, pb = centroids.to_planes(a, 11), centroids.to_planes(b, 11)
    assert (centroids.from_planes(pa) == a).all()
    assert (centroids.dot_products(pa, pb) == (a * b).sum(axis=1)).all()


def lloyd(vectors, k, rounds, seed):
    ids = sorted(vectors, key=lambda i: sha(f"{seed}:{i}"))[:k]
    centres = [list(vectors[i]) for i in ids]
    nearest = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in vectors.items()}
        for n in set(own.values()):
            members = [vectors[i] for i in own if own[i] == n]
            centres[n] = [sum(column) // len(members) for column in zip(*members)]
    found = {i: nearest(v) for i, v in vectors.items()}
    return {i: (n, d, sha(",".join(map(str, centres[n])))) for i, (d, n) in found.items()}


def test_clusters_equal_a_plain_version(spark):
    source = np.random.default_rng(5)
    good = {i: [float(x) for x in source.normal(i % 4, 0.4, 64)] for i in range(90)}
    good |= {2 ** 60 + 1: good[3], 91: good[3], 92: [-7.25] * 64}
    # Vectors made up to be unusable.
    bad = [(100, None), (101, []), (102, [1.0] * 63), (103, [None] + [1.0] * 63), (104, [float("nan")] * 64), (105, [float("inf")] * 64)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*good.items(), *bad]], "vec_id long, embedding array<float>, cluster string")
    got = centroids.cluster_vectors(spark, rows, clusters=7, rounds=3, seed=2).collect()
    whole = {i: [int(np.floor(float(np.float32(x)) * 256)) for x in v] for i, v in good.items()}
    expected = lloyd(whole, 7, 3, 2)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in got} == expected
    assert {r["inertia"] for r in got} == {sum(d for _, d, _ in expected.values())}
    for r in got:
        assert r["cluster_inertia"] == sum(d for n, d, _ in expected.values() if n == r["cluster"])
    few = centroids.cluster_vectors(spark, rows.where("vec_id < 3 or vec_id is null"), clusters=7, rounds=1)
    assert few.agg(F.sum("distance")).first()[0] == 0
    assert centroids.cluster_vectors(spark, rows.where("vec_id = 100"), clusters=7, rounds=1).count() == 0
