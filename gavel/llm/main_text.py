"""The main text of web pages: a tree-structured model over each page's elements.

Every block-level element is content or not.  What an element looks like (tag,
names, text length, links) speaks for one or the other, and parents and children
tend to agree; sum-product messages up and down the element tree turn both into
each element's probability of being content.  The model's tables are counted on
pages that mark their article themselves; they then also serve pages that don't.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import ship_package

LABELLED = 5_000  # pages that the model is learned from, at most
CLIP = {"tag": 1.0, "size": 1.0, "links": 2.0, "name": 3.0, "place": 8.0, "marked": 6.0}  # most that one feature says, as log-odds

#: Elements whose text is never shown as text.
HIDDEN = frozenset("title script style template noscript svg annotation annotation-xml iframe object select textarea canvas "
                   "audio video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on within a line; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var "
                   # Formulas, whose parts run on as well.
                   "math maction menclose merror mfenced mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()) | VOID
#: An element that ends an open one of these kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
#: Elements that aren't the article, and words of class or id that speak against it.
OUTSIDE_TAGS = frozenset("nav header footer aside form button dialog menu".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
MAIN = ("article", "main")
#: What such a word says about its element, and about those within it.
MARKED = {"marked itself": -6.0, "marked within": -3.0}
MOST = 4  # times the page's other text that an element holds if it is the page's wrapper
#: Names that authors give to the article's container, where no page teaches them.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
#: Elements that hold anything; their tags say nothing.
CONTAINERS = frozenset("page html body div section center".split())


class Element(NamedTuple):
    tag: str
    names: frozenset
    parent: int
    outside: bool
    marked: bool


class Page(HTMLParser):
    """Block-level elements of a page in order, and its blocks of text with the element that owns each."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks = [Element("page", frozenset(), -1, False, False)], []
        self.open, self.unseen = [0], set()
        self.hidden: list[str] = []  # open elements from one that is never shown on
        self.named: list[str] = []  # open elements of the line from one whose names speak against it on
        self.text: list[str] = []
        self.against, self.names = 0, frozenset()
        self.linked, self.links, self.in_link = 0, Counter(), 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        """End the current line; HTML ends the elements inside it here too, with or without their end tags."""
        text = " ".join("".join(self.text).split())
        if text:
            owner = self.open[-1]
            if 2 * self.against > sum(map(len, self.text)):
                owner = len(self.elements)
                self.elements.append(Element("span", self.names, self.open[-1], False, True))
            self.blocks.append((owner, text))
            self.links[owner] += self.linked
        self.text, self.linked, self.against, self.named = [], 0, 0, []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag == "head":  # it may lack its end tag, and what may stand in it is never shown
            return
        given = {k: v or "" for k, v in attrs}
        names = frozenset(re.findall(r"[a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower()))
        unseen = tag not in ("html", "body") and ("hidden" in given or re.search(r"display\s*:\s*none", given.get("style", "")))
        if tag in HIDDEN or (unseen and tag in INLINE - VOID):
            self.hidden.append(tag)
        elif tag in VOID:
            self.text.append(" ")
            if tag == "hr":
                self.end_block()
        elif tag in INLINE:
            if self.named or names & OUTSIDE_WORDS:
                self.names = self.names if self.named else names
                self.named.append(tag)
            self.in_link += tag == "a"
        else:
            self.end_block()
            for other in ("p", *ENDS.get(tag, ())):
                if self.elements[self.open[-1]].tag == other:
                    self.open.pop()
            marked = bool(names & OUTSIDE_WORDS) and tag not in ("html", "body", *MAIN)
            self.open.append(len(self.elements))
            if unseen:
                self.unseen.add(len(self.elements))
            self.elements.append(Element(tag, names, self.open[-2], tag in OUTSIDE_TAGS, marked))

    def handle_endtag(self, tag: str) -> None:
        around = tag not in INLINE and any(self.elements[i].tag == tag for i in self.open[1:])
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
        elif tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            if tag in self.named:
                while self.named.pop() != tag:
                    pass
        elif around:
            self.hidden = []  # the end of an element around them ends hidden ones
            self.end_block()
            while self.elements[self.open.pop()].tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden and self.unseen.isdisjoint(self.open):
            self.text.append(data)
            self.linked += len(data) * bool(self.in_link)
            self.against += len(data) * bool(self.named)


def marked_elements(page: Page, size: Counter, holds: list[bool]) -> list[bool]:
    """Elements whose names speak against them, without wrappers of an article or of most of the page's text."""
    marked = [e.marked and not h for e, h in zip(page.elements, holds)]
    loose = [size[i] for i in range(len(marked))]  # text that isn't in a marked or outside element further down
    for i in range(len(marked) - 1, 0, -1):
        if not marked[i] and (holds[i] or not page.elements[i].outside):
            loose[page.elements[i].parent] += loose[i]
    rest, closed = loose[0], [False] * len(marked)
    for i, e in enumerate(page.elements[1:], 1):
        closed[i] = closed[e.parent] or (e.outside and not holds[i])
        if marked[i] and not closed[i]:
            if loose[i] > MOST * rest:
                marked[i] = False
                rest += loose[i]
            else:
                closed[i] = True
    return marked


def describe(page: Page) -> tuple[list[list[str]], list[bool], list[bool]]:
    """For each element its features, whether it is certainly outside, and whether it lies in a marked article."""
    size = Counter()
    for owner, text in page.blocks:
        size[owner] += len(text)
    holds = [e.tag in MAIN and not e.outside for e in page.elements]
    for i in range(len(holds) - 1, 0, -1):
        holds[page.elements[i].parent] |= holds[i]
    marked = marked_elements(page, size, holds)
    features, outside, inside, within = [], [], [], []
    for i, e in enumerate(page.elements):
        # A form or banner around the whole page doesn't make its article go.
        outside.append((e.outside and not holds[i]) or (i > 0 and outside[e.parent]))
        inside.append((e.tag in MAIN and not e.outside) or (i > 0 and inside[e.parent]))
        within.append(e.tag not in MAIN and (marked[i] or (i > 0 and within[e.parent])))
        own = [f"tag {'any' if e.tag in CONTAINERS else e.tag}", *(f"name {n}" for n in sorted(e.names))]
        if size[i]:
            own += [f"size {min(int(math.log2(size[i])), 10)}", f"links {int(3 * min(1, page.links[i] / size[i]))}"]
        if within[i]:
            own.append(f"marked {'itself' if marked[i] else 'within'}")
        if holds[0] and not (within[i] and inside[i]):
            own.append(f"place {inside[i]}")
        features.append(own)
    return features, outside, [i and not w for i, w in zip(inside, within)]


class Model(NamedTuple):
    odds: dict[str, float]  # log-odds of content that each feature adds
    follow: tuple[tuple[float, float], tuple[float, float]]  # probability of a child's state by its parent's


def learn(counts: dict[tuple[str, int], int]) -> Model:
    """Tables from counts of (feature, state) and ("parent <state>", state); without counts they say little."""
    total = [sum(n for (f, s), n in counts.items() if s == state and f.startswith("tag ")) + 2 for state in (0, 1)]
    odds = {f"name {word}": 2.0 for word in CONTENT_WORDS} | {"tag any": 0.0}
    for name in {f for f, _ in counts if not f.startswith("parent ")} - {"tag any"}:
        ratio = math.log((counts.get((name, 1), 0) + 0.5) / total[1]) - math.log((counts.get((name, 0), 0) + 0.5) / total[0])
        most = CLIP[name.split(" ")[0]]
        odds[name] = max(-most, min(most, ratio))
    odds |= MARKED
    follow = []
    for parent, prior in ((0, (0.9, 0.1)), (1, (0.1, 0.9))):  # half the weight, for pages built unlike the labelled ones
        n = [counts.get((f"parent {parent}", s), 0) + prior[s] for s in (0, 1)]
        follow.append(((n[0] / sum(n) + prior[0]) / 2, (n[1] / sum(n) + prior[1]) / 2))
    return Model(odds, (follow[0], follow[1]))


def marginals(parents: list[int], evidence: list[float], follow: tuple) -> list[float]:
    """Log-odds of content for every element, by one sweep of messages up the tree and one down."""
    (stay, rise), (fall, keep) = follow
    up, sent = list(evidence), [0.0] * len(parents)

    def passed(odds: float, a: tuple[float, float], b: tuple[float, float]) -> float:
        """log((a0 + a1 x) / (b0 + b1 x)) for x = exp(odds)."""
        x = math.exp(min(odds, 50.0))
        return math.log((a[0] + a[1] * x) / (b[0] + b[1] * x))
    for i in range(len(parents) - 1, 0, -1):
        sent[i] = passed(up[i], (fall, keep), (stay, rise))
        up[parents[i]] += sent[i]
    for i in range(1, len(parents)):
        above = max(-50.0, up[parents[i]] - sent[i])
        up[i] += passed(above, (rise, keep), (stay, fall))
    return up


def main_text(html: str | None, model: Model) -> str:
    page = Page(html or "")
    features, outside, _ = describe(page)
    evidence = [-1000.0 if out else sum(model.odds.get(f, 0.0) for f in own) for own, out in zip(features, outside)]
    odds = marginals([e.parent for e in page.elements], evidence, model.follow)
    # Text that nothing speaks for or against stays (its odds are 0, up to rounding).
    return "\n".join(text for owner, text in page.blocks if odds[owner] > -1e-9 and not outside[owner])


def feature_counts(pages: DataFrame, most: int = LABELLED) -> dict[tuple[str, int], int]:
    """Counts over at most ``most`` pages (chosen by hash) that mark their article; the marks are the labels."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for frame in frames:
            for html in frame["html"]:
                page = Page(html)
                features, outside, inside = describe(page)
                state = [int(i and not o) for i, o in zip(inside, outside)]
                if not any(state):
                    continue
                for i, own in enumerate(features):
                    total.update((f, state[i]) for f in own)
                    if i:
                        total[f"parent {state[page.elements[i].parent]}", state[i]] += 1
        yield pd.DataFrame([(f, s, n) for (f, s), n in total.items()], columns=["feature", "state", "n"])
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    ids = marked.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most).distinct()
    rows = marked.join(F.broadcast(ids), "page_id", "left_semi").select("html").mapInPandas(count, "feature string, state int, n long")
    return {(r[0], r[1]): r[2] for r in rows.groupBy("feature", "state").agg(F.sum("n")).collect()}


def extracted(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page.

    Blocks are in page order, joined by a line break; white space inside a block is
    one space.  ``labelled`` (default: the pages themselves) are pages to learn from.
    A null or empty page has an empty text.  Rows that repeat a page each get its text.
    """
    ship_package(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(learn(feature_counts(labelled if labelled is not None else pages)))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html, model.value) for html in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})
    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
