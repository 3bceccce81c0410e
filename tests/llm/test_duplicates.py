"""Repeated passages and near-duplicates against brute force."""

import itertools

import corpus_pipeline
from text_fixtures import documents, prose
from costlens.llm.near_duplicates import near_duplicates
from costlens.llm.repeats import remove_repeats

ODD = [None, "", "  \n ", "one", "One two", "one TWO", "é ü 日本 語", "a " * 5_000]


def test_repeats_match_brute_force(spark, documents, prose):
    shared = prose(30)
    texts = [*ODD, f"{prose(12)} {shared} {prose(9)}", f"{prose(5)}\n{shared}  {prose(4)}", shared, shared, f"{prose(7)} {shared} {shared}"]
    got = {r["doc_id"]: r for r in remove_repeats(spark, documents(texts), window=20).collect()}
    seen = set()
    for doc, text in enumerate(texts):
        words = (text or "").split()
        covered = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                covered.update(range(at, at + 20))
            seen.add(window)
        assert (got[doc]["n_words"], got[doc]["n_removed"]) == (len(words), len(covered)), doc
        kept = [w for i, w in enumerate(words) if i not in covered]
        assert (got[doc]["kept_text"] or "").split() == kept
        if not covered:
            assert got[doc]["kept_text"] == text


def test_repeats_of_an_empty_table(spark, documents):
    empty = documents(["x"]).where("false")
    assert remove_repeats(spark, empty).count() == 0


def test_rows_delivered_twice_and_rows_without_id(spark, prose):
    shared, whole, nameless, short = prose(60), prose(80), prose(70), prose(10)
    changed = [f"{prose(20)} {shared}", f"{shared} {prose(90)}"]
    rows = [(1, whole), (1, whole), (2, shared), (3, changed[0]), (3, changed[1]), (None, nameless), (None, nameless),
            (None, f"{short} {whole}"), (4, short), (4, short), (5, None), (5, None), ((1 << 60) + 1, "far")]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    expected = [(1, whole), (2, shared), (3, changed[0][:-len(shared) - 1]), (3, changed[1][len(shared) + 1:]),
                (None, nameless), (None, short), (4, short), (5, None), ((1 << 60) + 1, "far")]
    for parts in (1, 13):       # copies meet within a task, and in different ones
        kept = corpus_pipeline.cut_repeated_passages(spark, docs.repartition(parts), "")
        assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
            str((i, t, "en", "src", None if t is None else len(t))) for i, t in expected)


def test_repeated_rows_pass_the_duplicate_stages(spark, prose):
    whole, nameless = prose(80), prose(70)
    docs = spark.createDataFrame([(i, t, "en", "src", len(t)) for i, t in [(1, whole), (1, whole), (2, prose(60)), (None, nameless)]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "")
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(found) == 3 and (1, whole) in found and (None, nameless) in found


def shingles(text, size):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + min(size, len(words))]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_near_duplicates_match_brute_force(spark, documents, prose):
    base = prose(80).split()
    texts = [*ODD, " ".join(base)]
    for n in range(40):         # copies at all distances from the first
        copy = list(base)
        for at in range(0, (n % 12) * 3, 3):
            copy[(at * 7 + n) % 80] = f"new{n}x{at}"
        texts.append(" ".join(copy))
    texts += [prose(60) for _ in range(20)] + [texts[-1]]
    for size in (2, 5):
        sets = [shingles(t, size) for t in texts]
        groups = list(range(len(texts)))
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]
        got = near_duplicates(spark, documents(texts), shingle_words=size)
        expected = [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, groups))]
        assert sorted(map(tuple, got.collect())) == expected


def test_near_duplicates_of_an_empty_table(spark, documents):
    assert near_duplicates(spark, documents(["x"]).where("false")).count() == 0
