"""Main text of web pages by scoring the tree of elements.

Every paragraph gives points for its length and commas to the elements around it. The element
with the most points, less the share of its text that is links, holds the article. Beside an article
tag, siblings that score well too belong to it, and headings in the same main part; on other pages
all siblings do that are not mostly links, and the headings above.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

#: Elements that never hold article text.
DROPPED_TAGS = frozenset("head title script style noscript template nav footer aside form button select textarea "
                         "iframe object svg canvas dialog menu".split())
#: Words in a class, id or role that mark menus, notices, adverts, side columns and comments.
DROPPED_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                          "consent disqus footer menu nav navbar navigation newsletter notice pagination popup promo "
                          "related replies responses share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Of these, words that articles also use for their own sections, such as "related work". A section in an article
#: with only such words stays if it holds this much text, nearly none of it in links.
DOUBTFUL_NAMES = frozenset("menu notice related share sharing social".split())
SECTION_CHARS, SECTION_LINKS = 200, 0.1
#: Elements that end the text before them. Others, such as bold text, are part of a block.
BLOCK_TAGS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
                       "h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead "
                       "tr ul".split()) | DROPPED_TAGS
#: Open elements that a new one of the same kind closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
#: Elements without an end tag.
EMPTY_TAGS = frozenset(["hr"])

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element with more than this share of its text in links is a list of links.
MOST_LINKS = 0.5

_NAME = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("tag", "parent", "dropped", "doubtful", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.points = self.chars = self.link_chars = 0


class Page(HTMLParser):
    """Blocks of text in page order, each with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.now = Element("", None, False)
        self.blocks: list[tuple[Element, str]] = []
        self.parts: list[str] = []
        self.links = self.link_chars = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.blocks = [(element, text) for element, text in self.blocks if not self.is_menu(element)]

    @staticmethod
    def is_menu(element: Element | None) -> bool:
        """Whether a doubtful name around this element turns out to be right."""
        while element is not None:
            if element.doubtful and (element.chars < SECTION_CHARS or element.link_chars > SECTION_LINKS * element.chars):
                return True
            element = element.parent
        return False

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        self.parts = []
        links, self.link_chars = min(self.link_chars, len(text)), 0
        if not text or self.now.dropped:
            return
        self.blocks.append((self.now, text))
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        element, share = self.now, 1.0
        if element.tag == "p":
            element.chars += len(text)
            element.link_chars += links
            element = element.parent
        while element is not None:
            element.points += points * share
            element.chars += len(text)
            element.link_chars += links
            element, share = element.parent, share / 2

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCK_TAGS:
            return
        self.end_block()
        if tag in EMPTY_TAGS:
            return
        if tag in CLOSES:
            at = self.now
            while at.parent is not None and at.tag in CLOSES[tag]:
                at = at.parent
            self.now = at
        elif self.now.tag == "p":
            self.now = self.now.parent
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in _NAME.findall(v.lower())}
        page_header = tag == "header" and not self.inside("article", "main")
        marks = names & DROPPED_NAMES if tag not in ("html", "body", "article", "main") else frozenset()
        doubtful = bool(marks) and marks <= DOUBTFUL_NAMES and tag == "section" and self.inside("article", "main")
        out = tag in DROPPED_TAGS or page_header or bool(marks) and not doubtful
        self.now = Element(tag, self.now, self.now.dropped or out, doubtful)

    def inside(self, *tags: str) -> bool:
        at = self.now
        while at is not None and at.tag not in tags:
            at = at.parent
        return at is not None

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCK_TAGS and self.inside(tag):
            self.end_block()
            while self.now.tag != tag:
                self.now = self.now.parent
            self.now = self.now.parent

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.link_chars += len(data)


def _score(element: Element) -> float:
    return element.points * (1 - element.link_chars / max(1, element.chars))


def main_text(html: str) -> str:
    """The article of a page, one line per block; empty if the page has no text outside of its frame."""
    page = Page(html)
    if not page.blocks:
        return ""
    holders = {}
    for element, _ in page.blocks:
        while element is not None and id(element) not in holders:
            holders[id(element)] = element
            element = element.parent
    # An article tag names the article. Among equals, the inner element comes first.
    named = [e for e in holders.values() if e.tag in ("article", "main")]
    best = max(named or holders.values(), key=_score)
    if named:
        least = max(3.0, 0.2 * _score(best))
        siblings = {id(e) for e in holders.values() if e.parent is best.parent and e.tag not in ("li", "ul", "ol")
                    and (_score(e) >= least or e.tag in HEADINGS and best.parent.tag == "main")}
    else:
        around, at = set(), best.parent
        while at is not None:
            around.add(id(at))
            at = at.parent
        siblings = {id(e) for e in holders.values() if e.link_chars <= MOST_LINKS * e.chars
                    and (e.parent is best.parent or e.tag in HEADINGS and id(e.parent) in around)}
    siblings.add(id(best))

    def kept(element: Element | None) -> bool:
        while element is not None and id(element) not in siblings:
            element = element.parent
        return element is not None

    return "\n".join(text for element, text in page.blocks if kept(element))


@arrow_udf(T.StringType())
def _main_text(column: pa.Array) -> pa.Array:
    return pa.array([main_text(value.as_py() or "") for value in column], pa.string())


def extract_text(html: Column) -> Column:
    """Main text of a page; empty for a null or a page without an article."""
    return _main_text(html)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text`` and its length ``n_chars``. Columns of these names are replaced."""
    text = pages.withColumn("_text", extract_text(F.col(html))).drop(html, "text", "n_chars")
    return text.withColumn("n_chars", F.length("_text").cast("long")).withColumnRenamed("_text", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", "n_chars")
