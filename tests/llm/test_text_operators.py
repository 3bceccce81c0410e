"""Passage search, licenses, toxicity, pages and shards on small rows made for the tests."""

import re

import pytest

from costlens.llm import licenses, pages, phrase_index, queries, shards, toxicity
from costlens.llm.license_rules import RULES
from text_fixtures import documents, prose

ODD = [None, "", " \n", "one", "é ü 日本"]


def test_passages_exact_and_near(spark, documents, prose):
    item = prose(14)
    words = item.split()
    close = " ".join(words[:5] + ["inserted"] + words[5:])
    texts = [*ODD, f"{prose(8)} {item.upper()}! {prose(3)}", close, prose(50), " ".join(words[:9])]
    items = spark.createDataFrame([("a", item), ("b", item), ("c", None), ("d", "--"), ("e", "one")], "item_id string, text string")
    exact = {r["doc_id"]: r for r in phrase_index.contamination(spark, documents(texts), items).collect()}
    assert {d: (r["n_hit"], r["item_ids"]) for d, r in exact.items() if r["n_hit"]} == {3: (1, ["e"]), 5: (14, ["a", "b"])}
    assert exact[0]["n_words"] == exact[1]["n_words"] == 0
    near = phrase_index.contamination(spark, documents(texts), items, slop=1)
    assert {r["doc_id"] for r in near.where("n_hit > 1").collect()} == {5, 6}
    assert phrase_index.contamination(spark, documents(texts), items.where("false")).where("n_hit > 0").count() == 0
    with pytest.raises(ValueError):
        phrase_index.find_passages(spark, phrase_index.build_index(spark, documents(texts)), items, slop=1000)


def test_items_that_repeat_a_text_are_searched_for_once(spark, documents, prose, monkeypatch):
    item, other = prose(12), prose(15)
    items = spark.createDataFrame([(n, item) for n in range(300)] + [(300, other)], "item_id long, text string")
    index = phrase_index.build_index(spark, documents([f"{prose(5)} {item} {prose(5)}", other, prose(30)]))
    searched, prepare = [], phrase_index.Phrases.__init__
    monkeypatch.setattr(phrase_index.Phrases, "__init__", lambda self, texts, window: searched.extend(texts) or prepare(self, texts, window))
    found = {(r["doc_id"], r["item_id"]) for r in phrase_index.find_passages(spark, index, items).collect()}
    assert found == {(0, n) for n in range(300)} | {(1, 300)}
    assert sorted(searched) == sorted([item.encode(), other.encode()])


def test_license_scan():
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0)
    text = b"See the MIT License. GNU General Public License, version 3; the mit  license"
    n_words, n_base, first, last, base, labels, score = licenses.scan(text)
    assert (n_words, n_base, first, last, base) == (13, 3, 2, 11, "gpl,mit")
    assert labels == "gpl,gpl-3.0,mit" and score == 0.8
    assert licenses.scan(b"summit license")[1] == 0


def test_enclosed_detection_of_lower_rank_is_suppressed():
    found = licenses.detections(" licensed under the apache license version 2 0 ")
    assert [d[3] for d in found] == ["apache-2.0"]


def forms(pattern):
    """Every spelling that a rule's pattern accepts, with gaps left empty and the ends of character ranges."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|\.\{0,\d+\}|([^]()])(\?)", pattern)
    if not part:
        return [pattern]
    group, may_lack_group, letters, may_lack_letter, single, _ = part.groups()
    if group is not None:
        choices = group.split("|") + [""] * bool(may_lack_group)
    elif letters is not None:
        choices = list(letters.replace("-", "")) + [""] * bool(may_lack_letter)
    else:
        choices = [single, ""] if single else [""]
    return [form for choice in choices for form in forms(pattern[:part.start()] + choice + pattern[part.end():])]


def test_license_keywords_occur_in_every_form():
    for line in RULES.strip().splitlines():
        _, _, keyword, pattern = (part.strip() for part in line.split("|", 3))
        found = forms(pattern)
        assert all(re.fullmatch(pattern, form) for form in found), pattern
        assert [form for form in found if keyword not in form] == [], pattern


@pytest.mark.parametrize("text, label", [
    ("Creative Commons Attribution Non-Commercial", "cc-by-nc"), ("Creative Commons Attribution Share Alike", "cc-by-sa"),
    ("Creative Commons Attribution No Derivatives", "cc-by-nd"), ("the PostgreSQL Licence", "postgresql")])
def test_license_spellings(text, label):
    assert licenses.scan(text.encode())[5] == label


def test_license_rows(documents):
    assert licenses.license_mentions(documents(ODD)).count() == len(ODD)


def test_severity_on_held_out_documents(spark, documents, prose):
    # The insults are made up for the test.
    bad = ["grumbolt", "snazzard", "flobwit"]
    texts = []
    for i in range(600):
        words = prose(40).split()
        for n in range(i % 3 + 1 if i % 4 == 0 else 0):
            words[n * 5] = bad[(i // 4 + n) % 3]
        texts.append(" ".join(words))
    docs = documents(texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(7, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r for r in toxicity.score(spark, docs, toxicity.fit(spark, docs, labels)).collect()}
    right = sum(scores[i]["toxic"] == (i % 4 == 0) for i in range(400, 600))
    assert right >= 196 and len(scores) == len(texts) + len(ODD)
    assert all(not scores[600 + i]["toxic"] for i in range(len(ODD)))
    kept = toxicity.without_toxic(spark, docs, toxicity.fit(spark, docs, labels))
    assert kept.columns == docs.columns and kept.count() == sum(not r["toxic"] for r in scores.values())


def test_severity_without_labels_rejects_nothing(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(["a b", None])
    assert toxicity.score(spark, docs, toxicity.fit(spark, docs, none)).where("toxic").count() == 0


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a><li>News</nav>
<div class="side sidebar"><p>Read more of our long and well written stories about everything here</p></div>
<article><h1>A  title &amp; more</h1><p>First <b>paragraph</b>
with <a href=x>a link</a>.<p>Ok.</p><div id="comments"><p>I liked reading this text very much indeed</p></div></article>
<footer>&copy; us</footer>"""


def test_page_text(spark):
    assert pages.main_text(PAGE) == "A title & more\n\nFirst paragraph with a link.\n\nOk."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p") == ""
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None)], "page_id long, url string, html string")
    assert [r["n_chars"] for r in pages.extract_pages(rows).orderBy("page_id").collect()] == [49, 0]


@pytest.mark.parametrize("frame", [
    "<form id=aspnet>{}</form>", "<div class='content has-sidebar'>{}</div>", "<div class=no-sidebar>{}</div>",
    "<div class=modal>{}</div>", "<div class=sidebar><main>{}</main></div>"])
def test_article_inside_what_looks_like_clutter(frame):
    article = ("<article><header class='entry-header'><h1>A title of the page</h1></header><p>The first paragraph is here.</p>"
               "<form><p>Leave your address for our letters</p></form></article>")
    others = "<div id=comments><article><p>I liked reading this text very much indeed</p></article></div><aside><article>More</article></aside>"
    got = pages.main_text(frame.format(article + others))
    assert got.startswith("A title of the page\n\nThe first paragraph is here.") and "liked" not in got and "More" not in got


def test_page_in_a_form_without_article():
    text = "This paragraph has a good number of words so that it can only be the text of the page itself. " * 2
    assert pages.main_text(f"<form><ul><li><a>Home</a><li><a>News</a></ul><p>{text}<p>{text}</form>").count("good number") == 4


@pytest.mark.parametrize("tag", ["object", "button", "select", "svg", "canvas", "noscript", "template"])
def test_text_after_an_element_without_end_tag_stays(tag):
    page = f"<nav>Home</nav><article><p>One is here.<p>Two <{tag}>label<p>Three is here.</p><p>Four.</p></article><footer>Legal</footer>"
    assert pages.main_text(page) == "One is here.\n\nTwo\n\nThree is here.\n\nFour."
    nested = f"<article><p>One <{tag}>a<{tag}>b</{tag}>c<div>d</div></{tag}> two.</article>"
    assert pages.main_text(nested) == "One two."


def test_formulas_are_text():
    formula = "<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>"
    assert pages.main_text(f"<article><p>Let {formula} hold.</article>") == "Let x=1 hold."


def test_many_elements_without_end_tag_take_linear_time():
    page = "<article><p>One." + "<svg><button><div>" * 30_000 + "</nav></svg>" * 30_000 + "<p>Two.</article>"
    assert pages.main_text(page).startswith("One.")


# Whole pages without article tags, made up for the test: ``-`` starts clutter, ``+`` main text, and [] are links.
PLAIN_PAGES = ["""
- [Home]
- [Our valley]
- [Contact us]
- Free delivery this week
+ How the old mill by the river was saved
+ The mill had stood empty for [thirty years] when a group of neighbours met in the kitchen of the baker and decided that somebody had to mend the roof before winter.
+ They first wrote to the [county archive] for drawings.
+ Nobody there had heard of the building, but a clerk found a map of 1820 on which the wheel, the pond and both [sluice gates] were marked, and sent a copy by post.
+ With that map in hand the work took two summers, and the first flour was ground in front of the whole village on a wet morning in October.
- Share this
- [Print]
- [Send by mail]
- All rights reserved
""", """
- [Start]
- [Recipes]
- Buy two, pay one
- [Log in]
+ Bread that keeps for a week
+ Most loaves dry out because the crumb holds too little water, so this dough starts with a [cooked paste] of flour and milk that binds more of it than raw flour can.
+ Stir the paste until it is [smooth and thick].
+ Let it cool, add the rest of the flour, the salt and the yeast, and knead for ten minutes until the dough comes away from the bowl without leaving traces behind.
+ Bake it in a closed pot, as described in [our guide to ovens], and wait for at least two hours before you cut the first slice, however good it smells.
- Advertisement
- [More bread]
- [More cakes]
- Made with care
""", """
- [News]
- [Sport]
- [Weather]
- We use cookies to make this site work
- [Accept]
+ Night trains return to the coast
+ From the first of May two sleepers a week will run between the capital and the harbour, the railway said on [Tuesday], nine years after the last one left.
+ Tickets go on sale [next month].
+ It was asked for, said a spokesman.
+ The carriages were bought second hand from a northern line and have been fitted with new beds, quieter brakes and a small kitchen that serves soup until midnight.
+ A single cabin costs about as much as a simple hotel room, and [students travel at half price] outside the summer holidays.
- Related stories
- [Bridge closed for repairs]
- [Ferry timetable changes again]
- Subscribe to our weekly letter
- Copyright of the publisher
"""]


@pytest.mark.parametrize("page", PLAIN_PAGES)
def test_whole_pages_without_article_tags(page):
    lines = [line.replace("[", "<a href=x>").replace("]", "</a>") for line in page.strip().splitlines()]
    expected = [line[2:].replace("[", "").replace("]", "") for line in page.strip().splitlines() if line[0] == "+"]
    assert pages.main_text("".join(f"<div>{line[2:]}</div>" for line in lines)).split("\n\n") == expected


def test_page_tree_on_held_out_blocks():
    rows, main = pages.labelled_blocks()
    right = 0
    for part in range(5):
        held = [i for i in range(len(main)) if i % 5 == part]
        rest = [i for i in range(len(main)) if i % 5 != part]
        tree = pages.grow_tree(rows[rest], main[rest])
        for i in held:
            node = tree
            while not isinstance(node, float):
                node = node[2] if rows[i][node[0]] <= node[1] else node[3]
            right += (node >= 0.5) == main[i]
    assert right / len(main) > 0.9


def test_shards_are_even_and_stable(spark, documents):
    names = [f"s{n}" for n in range(10)]
    table = shards.fill_table(names)
    sizes = [table.count(n) for n in range(10)]
    assert max(sizes) - min(sizes) <= 1
    fewer = shards.fill_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved / len(table) < 0.1
    docs = documents(ODD).withColumnRenamed("bucket", "shard")
    placed = shards.assign_shards(docs, shards.lookup_table(spark, names), "doc_id")
    assert placed.count() == len(ODD) and placed.columns.count("shard") == 1 and placed.where("shard is null").count() == 0
    with pytest.raises(ValueError):
        shards.fill_table(["a", "a"])


def test_sharded_documents_keep_all_columns(spark, documents, tmp_path):
    docs = documents(ODD)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = queries.document_shards(spark, str(tmp_path))
    assert placed.columns == [*docs.columns, "shard"]
    assert sorted(map(str, placed.drop("shard").collect())) == sorted(map(str, docs.collect()))
