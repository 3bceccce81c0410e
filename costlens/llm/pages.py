"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page becomes a list of text blocks in page order.  Each is described by its
word count and link density, those of the blocks before and after it, and the
kind of container it stands in.  A decision tree, trained on the labelled blocks
below, keeps the article's blocks and drops the rest.

The container decides where it is known.  On pages without an article or main
element the word counts and link densities of a block and its neighbours do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
_SKIPPED = frozenset(
    "script style noscript template title textarea select button svg annotation annotation-xml iframe object canvas".split())
_ASIDE = frozenset("nav aside footer form menu dialog".split())
_HOLDERS = _ASIDE | frozenset("article main header div section ul ol table details figure".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Whole class and id names that mark what surrounds an article.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets "
    "site-header site-footer page-header page-footer main-nav site-nav nav-menu main-menu side-bar cookie-banner cookie-notice "
    "cookie-consent comment-list comments-area related-posts related-articles share-buttons social-links ad-container ad-slot".split())
# Those whose elements hold articles of their own: replies, teasers and adverts.
_OTHER_ARTICLES = frozenset(
    "ad ads advert advertisement comment comments disqus popup promo promoted related replies reply respond sidebar sponsor sponsored "
    "widget widgets side-bar comment-list comments-area related-posts related-articles ad-container ad-slot".split())
_UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*$")     # a tag cut off by the end of the page
MAIN, PLAIN, ASIDE = 2, 1, 0
LEAST_BLOCKS = 4     # training blocks behind a leaf of the tree
# Kinds of ASIDE while a page is read: a main element still counts inside the first, nothing does inside the second.
_NO_ARTICLE, _SHUT = -1, -2


def _place(tag: str, attrs: dict[str, str], around: int) -> int:
    """The place of what stands in an element, given the place of the element itself."""
    role = attrs.get("role")
    if (tag in _ASIDE and tag != "form" or tag == "header" and around != MAIN or "hidden" in attrs
            or role in _ASIDE_ROLES or "display:none" in attrs.get("style", "").replace(" ", "")):
        return _SHUT
    if (tag == "main" or role == "main") and around >= _NO_ARTICLE:
        return MAIN
    names = _ASIDE_NAMES.intersection(f"{attrs.get('class', '')} {attrs.get('id', '')}".split())
    if names & _OTHER_ARTICLES:
        return min(around, _NO_ARTICLE)
    if (tag == "article" or role == "article") and around >= ASIDE:
        return MAIN
    if tag == "form" or names - ({"header", "page-header"} if around == MAIN else set()):
        return min(around, ASIDE)
    return around


_START, _END, _TEXT = range(3)


def _ends_of_skipped(events: list[tuple]) -> dict[int, int]:
    """Where each skipped element stops, by the index of its start: after its end tag or, without one, at the next block."""
    ends, unclosed = {}, []
    stack: list[tuple[str, int]] = []
    depth = Counter()
    for at, (kind, tag, _) in enumerate(events):
        if kind == _TEXT or tag not in _SKIPPED and tag not in _HOLDERS:
            continue
        if kind == _START:
            stack.append((tag, at))
            depth[tag] += 1
        elif depth[tag]:
            inner = None
            while inner != tag:
                inner, start = stack.pop()
                depth[inner] -= 1
                if inner in _SKIPPED:
                    if inner == tag:
                        ends[start] = at + 1
                    else:
                        unclosed.append(start)
    unclosed += [start for tag, start in stack if tag in _SKIPPED]
    following = len(events)
    waiting = sorted(unclosed)
    for at in range(len(events) - 1, -1, -1):
        if not waiting:
            break
        if waiting[-1] == at:
            ends[waiting.pop()] = following
        elif events[at][0] != _TEXT and events[at][1] in _BLOCKS:
            following = at
    return ends


class _Blocks(HTMLParser):
    """Collects ``(text, words, linked words, place)`` per block; place is MAIN, PLAIN or ASIDE."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.events: list[tuple] = []
        self.found: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, int]] = []      # tag, place, and the place if forms were plain elements
        self.formless: list[int] = []
        self.text: list[str] = []
        self.linked = self.links = 0

    def handle_starttag(self, tag, attrs):
        self.events.append((_START, tag, attrs))

    def handle_endtag(self, tag):
        self.events.append((_END, tag, None))

    def handle_data(self, data):
        self.events.append((_TEXT, None, data))

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            _, place, formless = self.open[-1] if self.open else ("", PLAIN, PLAIN)
            self.found.append((" ".join(words), len(words), min(self.linked, len(words)), max(place, ASIDE)))
            self.formless.append(max(formless, ASIDE))
        self.text, self.linked = [], 0

    def _start(self, tag: str, attrs: list[tuple]) -> None:
        if tag == "a":
            self.links = 1      # links do not nest
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in _BLOCKS:
            self._end_block()
            self.links = 0
        if tag in _HOLDERS:
            _, place, formless = self.open[-1] if self.open else ("", PLAIN, PLAIN)
            names = {k: (v or "").lower() for k, v in attrs}
            inner = _place(tag, names, place)
            if tag == "form" or place != formless:
                self.open.append((tag, inner, _place("div" if tag == "form" else tag, names, formless)))
            else:
                self.open.append((tag, inner, inner))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in _BLOCKS:
            self._end_block()
        if tag in _HOLDERS:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break

    def close(self):
        super().close()
        skipped = _ends_of_skipped(self.events)
        at = 0
        while at < len(self.events):
            kind, tag, value = self.events[at]
            if at in skipped:
                at = skipped[at]
                continue
            if kind == _START:
                self._start(tag, value)
            elif kind == _END:
                self._end(tag)
            else:
                self.text.append(value)
                if self.links:
                    self.linked += len(value.split())
            at += 1
        self._end_block()
        # A form around most of the text is the frame of the page, not something to fill in.
        moved = sum(block[1] for block, place in zip(self.found, self.formless) if block[3] != place)
        if 2 * moved > sum(block[1] for block in self.found):
            self.found = [(*block[:3], place) for block, place in zip(self.found, self.formless)]


def blocks(html: str | None) -> list[tuple[str, int, int, int]]:
    """The text blocks of a page, malformed and truncated markup included."""
    parser = _Blocks()
    if html:
        parser.feed(_UNFINISHED.sub("", html))
    parser.close()
    return parser.found


def describe(page: list[tuple]) -> np.ndarray:
    """Per block: words, link density, place, then words and density of the previous and the next block."""
    own = np.array([(words, linked / words, place) for words, linked, place in page], float).reshape(-1, 3)
    near = np.pad(own[:, :2], ((1, 1), (0, 0)))
    return np.hstack([own, near[:-2], near[2:]])


# Labelled pages made up for training, one a line: blocks as words/linked words, with m for
# blocks inside an article or main element, a for blocks inside a menu, footer, advert, form
# or the like, and nothing elsewhere; + marks the main text.
_LABELLED = """
1/1a 1/1a 2/2a 1/1a 9/0a 8/0m+ 64/0m+ 41/2m+ 2/0m+ 80/0m+ 1/0m+ 12/1a
2/2a 1/1a 3/3a 30/0a 12/0m+ 5/0m+ 3/0m+ 120/4m+ 33/0m+ 6/2a 20/0a
1/1a 1/1a 7/0m+ 2/0m+ 1/0m+ 4/0m+ 9/1a
3/3a 2/2a 45/0a 6/0m+ 210/9m+ 75/0m+ 14/14m+ 22/0m+ 60/0a 48/0a 5/5a
2/2 1/1 3/3 2/2 9/0+ 85/1+ 60/0+ 44/3+ 4/4 3/3 8/1
1/1 1/1 2/2 7/0+ 130/2+ 12/0+ 95/0+ 70/4+ 6/6 5/5 7/7 9/2
4/4 2/2 1/1 2/1 11/0+ 52/0+ 9/0+ 66/1+ 38/0+ 3/3 2/2 10/3
2/2 2/2 3/3 5/5 4/4 6/6 3/2 2/2
1/1 3/3 2/2 8/0+ 40/0+ 75/2+ 31/0+ 5/5 4/4 4/4 6/1
18/0a 25/1a 14/0a 1/1a 33/0a 2/0a
55/0+ 48/0+ 7/0+ 62/1+
6/0+ 24/0+ 90/0+ 3/0+ 41/0+ 2/2 2/2
1/0m+
3/0m+ 1/0m+
12/0a 3/3a 1/0m+ 45/40m+ 8/8m+ 30/0m+ 2/2a
1/1a 2/2a 6/6m+ 12/3m+ 3/1m+ 50/8m+ 9/9m+ 4/0m+ 22/5m+ 3/0a 40/0a
2/2 1/1 2/2 3/0 9/0+ 48/4+ 10/1+ 62/9+ 35/5+ 5/0 3/3 4/4 2/0
1/1 1/1 3/3 8/0+ 70/6+ 41/5+ 10/1+ 55/0+ 28/4+ 3/0 2/2 2/2 6/0
4/4 3/3 2/0 11/0+ 33/4+ 58/7+ 12/2+ 90/10+ 4/0 5/5 6/6 9/0
2/2 2/2 1/1 7/0+ 26/3+ 44/0+ 9/1+ 39/6+ 72/8+ 2/0 1/1 1/1 1/1 5/0
3/0 1/1 2/2 1/1 10/0+ 64/5+ 30/3+ 8/0+ 51/7+ 47/4+ 6/0 4/4 3/3 8/2
12/0 2/2 1/1 1/1 8/0+ 37/2+ 81/11+ 24/4+ 60/3+ 3/0 7/7 6/6 8/8 4/0
9/1 1/1 3/3 2/2 6/0+ 120/14+ 45/0+ 11/1+ 66/5+ 4/0 2/2 3/3 7/0
1/1 2/2 2/2 5/0 3/3 12/0+ 52/6+ 29/0+ 77/9+ 10/2+ 43/3+ 2/0 3/0 5/5
2/2 4/4 1/1 9/0+ 31/0+ 10/1+ 40/5+ 10/0+ 56/6+ 3/3 2/0 4/4 10/0
1/1 1/1 1/1 4/0 2/0 7/0+ 88/8+ 34/4+ 49/2+ 5/0 2/0 1/1 3/0
6/0 3/3 2/2 10/0+ 42/5+ 67/0+ 9/1+ 53/7+ 25/3+ 8/0 1/1 2/2 11/1
2/2 3/3 8/0 1/1 9/0+ 75/9+ 38/4+ 11/0+ 46/6+ 4/0 6/6 5/5 3/0 2/2
1/1 2/2 14/0 2/2 8/0+ 57/3+ 23/2+ 95/12+ 36/0+ 6/0 3/3 4/4 12/0
3/3 1/1 2/2 2/0 11/0+ 28/4+ 61/5+ 10/1+ 10/1+ 74/6+ 1/0 2/2 1/1 7/1
5/0 2/2 1/1 2/2 7/0+ 45/6+ 50/0+ 32/3+ 12/2+ 69/8+ 3/0 8/8 7/7 5/0
2/2 1/1 3/3 4/4 9/0+ 110/9+ 27/4+ 41/0+ 2/0 9/0 2/2 2/2 4/0
1/1 1/1 2/2 7/0 3/0 10/0+ 39/3+ 84/7+ 9/1+ 58/5+ 5/0 4/0 3/3 6/0
2/2 2/2 10/0 1/1 12/0+ 63/8+ 22/3+ 48/0+ 71/4+ 3/0 5/5 4/4 2/0 8/0
3/3 2/2 1/1 6/0+ 54/7+ 11/1+ 37/0+ 8/0+ 65/6+ 30/4+ 4/0 1/1 3/3 9/0
1/1 4/4 3/0 2/2 3/0 2/2 5/0 3/3 6/0 1/1 4/0
2/2 1/1 6/0 9/9 12/3 8/8 11/2 10/10 14/3 7/7 5/0 2/2
3/3 5/0 2/2 4/0 1/1 8/0 2/2 2/0
1/1 2/2 3/0 8/0+ 36/6+ 8/3+ 29/0+ 13/4+ 44/9+ 6/2+ 52/3+ 2/0 3/3
2/2 1/1 9/0+ 27/2+ 7/2+ 60/8+ 9/4+ 33/0+ 11/3+ 40/12+ 4/0 2/2 3/0
3/3 2/2 5/0 10/0+ 49/5+ 5/0+ 31/10+ 10/4+ 26/0+ 7/3+ 38/4+ 1/1 6/0
1/1 1/1 34/0+ 58/9+ 12/5+ 47/6+
2/2 7/0+ 41/3+ 9/3+ 25/8+ 66/0+
30/3+ 8/2+ 45/11+ 6/0+ 37/0+
2/2 3/3 24/4+ 70/0+
1/1 2/2 7/0 2/2 8/0+ 43/3+ 6/0+ 9/2+ 35/4+ 18/3+ 2/0 4/4 5/5 3/0
2/2 1/1 24/0 1/1 6/0+ 31/0+ 5/2+ 8/0+ 47/6+ 21/0+ 3/0 3/3 6/6 5/0
1/1 3/3 18/1 2/2 9/0+ 52/5+ 7/0+ 5/0+ 29/2+ 16/4+ 2/0 7/7 4/4 8/0
3/3 2/2 1/1 7/0+ 38/4+ 6/1+ 10/0+ 61/0+ 24/6+ 1/0 5/5 5/5 2/0
1/1 1/1 28/0 1/1 10/0+ 34/0+ 8/2+ 6/0+ 42/3+ 14/2+ 2/2 3/3 4/0
2/2 2/2 21/2 3/3 7/0+ 56/7+ 5/1+ 7/0+ 33/0+ 19/0+ 3/3 2/2 20/0
"""


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 6, least: int = 1):
    """A decision tree by Gini impurity: nested ``(feature, limit, at most, above)``, with chances as leaves.

    A leaf stands for ``least`` blocks or more.
    """
    share = main.mean()
    if depth == 0 or share in (0, 1):
        return float(share)
    best = (share * (1 - share) * len(main) - 1e-9, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            if min(low.sum(), (~low).sum()) < least:
                continue
            impure = sum(part.mean() * (1 - part.mean()) * len(part) for part in (main[low], main[~low]))
            if impure < best[0]:
                best = (impure, feature, float(limit))
    _, feature, limit = best
    low = rows[:, feature] <= limit
    if low.all() or not low.any():
        return float(share)
    return feature, limit, grow_tree(rows[low], main[low], depth - 1, least), grow_tree(rows[~low], main[~low], depth - 1, least)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the training blocks."""
    rows, labels = [], []
    for line in _LABELLED.split("\n"):
        found = re.findall(r"(\d+)/(\d+)([ma]?)(\+?)", line)
        if found:
            rows.append(describe([(int(w), int(n), {"m": MAIN, "a": ASIDE}.get(p, PLAIN)) for w, n, p, _ in found]))
            labels += [bool(keep) for *_, keep in found]
    return np.vstack(rows), np.array(labels)


@lru_cache(maxsize=1)
def _tree():
    """One tree for each place, so that an article's own marks outweigh what pages without them teach."""
    rows, main = labelled_blocks()
    aside, plain, inside = (grow_tree(rows[at], main[at], least=LEAST_BLOCKS) for at in (rows[:, 2] == place for place in (ASIDE, PLAIN, MAIN)))
    return 2, 1.5, (2, 0.5, aside, plain), inside


def is_main(features: np.ndarray) -> bool:
    """Whether the tree takes a described block for main text."""
    node = _tree()
    while not isinstance(node, float):
        feature, limit, low, high = node
        node = low if features[feature] <= limit else high
    return node >= 0.5


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, parted by an empty line."""
    page = blocks(html)
    features = describe([block[1:] for block in page]).tolist()
    return "\n\n".join(block[0] for block, row in zip(page, features) if is_main(row))


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        text = frame["html"].map(main_text, na_action=None)
        yield frame[["page_id", "url"]].assign(text=text, n_chars=text.map(len))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page (``page_id``, ``url``, ``html``).

    White space inside a block becomes one space.  Scripts, controls and embedded
    objects are left out; one whose end tag is missing ends at the next block.  Pages without main text, and
    null or empty ones, give an empty text.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
