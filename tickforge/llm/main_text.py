"""Main text of web pages by scoring the element tree.

Each text block gives points for its length and commas to the elements around it,
fewer the further out they are; an element's points are discounted by the share of
its text that is links.  An element around nothing but another one is no further out
than that one.  The best container is the article.  Siblings that read like text too,
such as a title above it or a short last section, are kept with it, and everything
inside is returned except parts that are marked as something else: menus, adverts,
forms, notices, reader comments.

Names such as ``has-sidebar`` mark whole pages too.  So where a marked part holds more
text than everything outside marked parts, it is the article's, and its names count no more.

Pages are independent, so they are read in one narrow pass.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.arrow_maps import map_texts
from tickforge.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is not shown as such.
SKIPPED_TAGS = frozenset("head title script style noscript template button select textarea iframe svg object".split())
#: What a head can hold; anything else ends it, as its end tag is optional.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
#: Drawings and formulas, where a slash closes any element.
FOREIGN_TAGS = frozenset(("svg", "math"))
#: Elements for other parts of a page; a form may also go around all of it.
OTHER_TAGS = frozenset("nav footer aside form dialog menu".split())
#: Words in a class or id, or roles, that mark other parts of a page.
SKIPPED_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                          "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
                          "pager pagination popup promo promoted related share sharing sidebar social sponsor "
                          "sponsored subscribe toolbar widget complementary contentinfo search alert".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A start tag that ends an open element of the same group (end tags are optional there).
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: An article beside the best one is kept with this share of its score.
SIBLING_SHARE = 0.2
#: Other elements beside the best one are kept if less of their text is links.
LINK_SHARE = 0.5


class Element:
    """An open or closed element: its place in the tree, and what its text adds up to."""

    __slots__ = ("tag", "parent", "skipped", "marks", "points", "chars", "link_chars", "all_chars")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.skipped, self.marks = tag, parent, skipped, marks
        self.points = 0.0
        self.chars = self.link_chars = self.all_chars = 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0

    def wrapped(self) -> bool:
        """Whether the element around this one holds no other text, marked parts included."""
        return self.parent is not None and self.parent.all_chars == self.all_chars


class Block:
    """A text block, the element that holds it, and how many of its characters are links."""

    __slots__ = ("holder", "text", "linked", "points")

    def __init__(self, holder: Element, text: str, linked: int):
        self.holder, self.text, self.linked = holder, text, min(linked, len(text))
        self.points = 1 + text.count(",") + min(len(text) / 100, 3)


def _marks(tag: str, attrs: list) -> frozenset[str]:
    """Names of an element that mark another part of the page: its tag, role, id or classes."""
    names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
    found = {n for n in names if not SKIPPED_WORDS.isdisjoint(re.split(r"[^a-z]+", n))}
    return frozenset(found | {f"<{tag}>"} if tag in OTHER_TAGS else found)


class PageReader(HTMLParser):
    """Collects text blocks with the element that holds each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = self.root = Element("", None, False)
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.holder = self.root
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(self.holder, text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_TAGS:
            self.close({"head"})
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in CLOSES or self.at.tag == "p":
            self.close(CLOSES.get(tag, {"p"}))
        marks = frozenset() if tag in ("body", "html", *ARTICLE_TAGS) else _marks(tag, attrs)
        if tag == "header" and not self.inside(ARTICLE_TAGS):
            marks |= {"<header>"}
        self.at = self.holder = Element(tag, self.at, self.at.skipped or tag in SKIPPED_TAGS, marks)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        closed = tag not in VOID and (tag in FOREIGN_TAGS or self.inside(FOREIGN_TAGS))
        self.handle_starttag(tag, attrs)
        if closed:  # elsewhere a slash closes nothing but void elements
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        if self.inside({tag}):
            while self.at.tag != tag:
                self.at = self.at.parent
            self.at = self.at.parent
        self.holder = self.at

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and not data.isspace():
            self.close({"head"})
        if not self.at.skipped:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def inside(self, tags) -> bool:
        node = self.at
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def close(self, tags=None) -> None:
        """Close an open element of one of ``tags`` if it is the innermost block; without tags, end the page."""
        if tags is None:
            super().close()
            self.end_block()
        elif self.at.tag in tags:
            self.at = self.holder = self.at.parent


def article_blocks(blocks: list[Block]) -> list[Block]:
    """Blocks outside the parts that are marked as something else.

    Text belongs to the innermost marked element, article or main around it.  If one
    of these lies in a marked part and has more points than all text outside marked
    parts, the names on the way up to it do not mark other parts on this page.  A name
    that is nothing but a listed word, or the tag of a menu or footer, is taken at its
    word, unless an article lies inside.
    """
    outside, parts = 0.0, {}
    for b in blocks:
        points = b.points * (1 - b.linked / len(b.text))
        if any(n.marks for n in _upwards(b.holder)):
            part = next(n for n in _upwards(b.holder) if n.marks or n.tag in ARTICLE_TAGS)
            parts[part] = parts.get(part, 0.0) + points
        else:
            outside += points
    sure = SKIPPED_WORDS | {f"<{t}>" for t in (*OTHER_TAGS, "header") if t != "form"}
    parts = {n: x for n, x in parts.items() if x > outside and sure.isdisjoint(n.marks)}
    if parts:
        way = set(_upwards(max(parts, key=parts.get)))
        void = frozenset().union(*(n.marks for n in way)) - sure
    else:
        way, void = set(), frozenset()
    return [b for b in blocks if all(n in way or n.marks <= void for n in _upwards(b.holder))]


def rate(blocks: list[Block]) -> None:
    """Give the points and lengths of text blocks to the elements around them."""
    for b in blocks:
        level = 0
        for node in _upwards(b.holder):
            node.chars += len(b.text)
            node.link_chars += b.linked
            node.points += b.points / max(level, 1)
            level += not node.wrapped()


def beside(best: Element, blocks: list[Block]) -> set[Element]:
    """Siblings of the best container, or of the wrappers around it, that belong to the article.

    A page that marks articles as such says where one ends.  There only other articles of some
    weight are kept, and headings if the best one does not begin with its own.
    """
    top = best
    while top.wrapped():
        top = top.parent
    found = {n for b in blocks for n in _upwards(b.holder) if n is not top and n.parent is top.parent}
    if best.tag not in ARTICLE_TAGS:
        return {n for n in found if n.link_chars < LINK_SHARE * n.chars}
    first = next(b.holder for b in blocks if best in _upwards(b.holder))
    titled = any(n.tag in HEADINGS for n in _upwards(first))
    least = max(SIBLING_SHARE * best.score(), 1)
    return {n for n in found if (not titled if n.tag in HEADINGS else n.score() >= least)}


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    page = PageReader()
    page.feed(html)
    page.close()
    for b in page.blocks:
        for n in _upwards(b.holder):
            n.all_chars += len(b.text)
    blocks = article_blocks(page.blocks)
    rate(blocks)
    nodes = dict.fromkeys(n for b in blocks for n in _upwards(b.holder))
    if not nodes:
        return ""
    best = max([n for n in nodes if n.tag in ARTICLE_TAGS] or nodes, key=Element.score)
    kept = {best} | beside(best, blocks)
    return "\n\n".join(b.text for b in blocks if not kept.isdisjoint(_upwards(b.holder)))


def _upwards(node: Element | None):
    while node is not None:
        yield node
        node = node.parent


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Add ``text``, the article of each page, to the columns ``keep``.

    A null, empty or article-less page gives an empty text.  Pages are read whole and
    one by one, so repeated rows repeat and an empty table stays empty.  A kept column
    named ``text`` is replaced.
    """
    def run():
        return lambda pages: [pa.array([main_text(p.decode()) for p in pages], pa.string())]

    return map_texts(pages, html, list(keep), "text string", run)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text and its length for every stored page."""
    return extract_main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
