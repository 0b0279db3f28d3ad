"""Main text of web pages by composite text density.

A page becomes a tree of elements.  An element's density is its characters per
tag, raised where few of them are links and lowered where many are, against the
share of links in the whole page.  The element whose children have the largest
sum of densities holds the article; the lowest density on the way down to it
from the body decides which neighbours, such as further sections, belong to it.
Parts that say what they are (menus, footers, forms, adverts, comments) never count.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements whose names say nothing about a part of the page.
WHOLE = INLINE | {"article", "main", "h1", "h2", "h3", "h4", "h5", "h6", "pre"}
#: Elements that never belong to an article.
LEFT_OUT = frozenset("aside audio button canvas dialog footer form head iframe input menu nav noscript object script "
                     "select style svg template textarea title video".split())
_PARTS = (r"ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|"
          r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|respond|"
          r"search|share|sharing|sidebar|social|sponsored|sponsor|subscribe|toolbar|widget")
_KINDS = (r"area|banner|bar|block|box|buttons?|container|content|footer|form|header|icons?|inner|items?|links?|list|main|"
          r"menu|nav|outer|panel|posts?|primary|section|site|secondary|thread|top|bottom|left|right|unit|widget|wrap|wrapper|[0-9]+")
#: A class, id or role that marks such a part: one of its names, alone or with words for a kind of box.
LEFT_OUT_NAMES = re.compile(rf"(?:(?:{_KINDS})[_-]+)*(?:{_PARTS})(?:[_-]+(?:{_KINDS}|{_PARTS}))*", re.IGNORECASE)
#: A new one of these ends an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "select"}


class Element:
    __slots__ = ("tag", "parent", "children", "left_out", "parts", "chars", "tags", "link_chars", "link_tags",
                 "density", "density_sum")

    def __init__(self, tag: str, parent: Element | None, left_out: bool):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.children: list[Element] = []
        self.parts: list[str | Element] = []  # texts and children in page order
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class Page(HTMLParser):
    """Builds the tree; forgives missing and surplus end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("body", None, False)
        self.count: Counter[str] = Counter()  # open elements by tag
        self.all = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end({"p"}, HOLDERS | {"table", "td", "th", "button"})
        if tag in SIBLINGS:
            self._end(SIBLINGS[tag], HOLDERS)
        above = self.open
        named = tag not in WHOLE and any(LEFT_OUT_NAMES.fullmatch(name) for k, v in attrs if k in ("class", "id", "role") and v
                                         for name in v.split())
        header = tag == "header" and not self.count["article"]
        new = Element(tag, above, above.left_out or tag in LEFT_OUT or named or header)
        above.children.append(new)
        above.parts.append(new)
        self.all.append(new)
        if tag not in VOID:
            self.open = new
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end({tag}, {"article"} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of these tags, unless one of ``within`` comes first."""
        if not any(self.count[tag] for tag in tags):
            return
        at = self.open
        while at.parent is not None:
            if at.tag in tags:
                while self.open is not at.parent:
                    self.count[self.open.tag] -= 1
                    self.open = self.open.parent
                return
            if at.tag in within:
                return
            at = at.parent


def measure(page: Page) -> None:
    """Fill in counts and densities, children before parents."""
    for x in reversed(page.all):
        if x.left_out:
            continue
        x.chars += sum(len("".join(p.split())) for p in x.parts if isinstance(p, str))
        if x.tag == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        if x.parent is not None:
            up = x.parent
            up.chars += x.chars
            up.tags += x.tags + (x.tag != "br")
            up.link_chars += x.link_chars
            up.link_tags += x.link_tags
    body = page.root
    for x in page.all:
        if x.chars and not x.left_out:
            tags, links = max(x.tags, 1), max(x.link_chars, 1)
            plain = max(x.chars - x.link_chars, 1)
            base = log(x.chars * x.link_chars / plain + body.link_chars * x.chars / body.chars + e)
            share = x.chars / links * tags / max(x.link_tags, 1)
            x.density = x.chars / tags * max(log(share), 0.0) / log(base + e - 1)
    for x in page.all:
        x.density_sum = sum(c.density for c in x.children)


def article(page: Page) -> tuple[Element, Element, float]:
    """The element that holds the article, the densest one in it, and the threshold for its neighbours."""
    dense = max((x for x in page.all if not x.left_out), key=lambda x: x.density_sum)
    path = [dense]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    named = [x for x in path if x.tag in ("article", "main")]
    if named:
        return named[0], named[0], 0.0
    marked = [x for x in page.all if x.tag == "article" and x.chars and not x.left_out]
    if marked and dense is page.root:  # a short article, over which the body's sum prevails
        longest = max(marked, key=lambda x: x.chars)
        return longest, longest, 0.0
    return page.root, dense, min(x.density for x in path)


def blocks(top: Element, dense: Element, threshold: float) -> list[str]:
    """Texts of the blocks below ``top``: all within ``dense``, and neighbours on the way that reach the threshold."""
    path = {id(dense)}
    at = dense
    while at is not top:
        at = at.parent
        path.add(id(at))
    out, current = [], []

    def flush() -> None:
        if text := " ".join("".join(current).split()):
            out.append(text)
        current.clear()

    todo: list = [(top, top is dense)]
    while todo:
        x, whole = todo.pop()
        if x is None:
            flush()
        elif isinstance(x, str):
            if whole:
                current.append(x)
        elif x.tag == "br":
            current.append(" ")
        elif not x.left_out and (whole or id(x) in path or x.density_sum >= threshold > 0):
            whole = whole or x is dense or id(x) not in path
            if x.tag not in INLINE:
                flush()
                todo.append((None, False))
            todo += [(p, whole) for p in reversed(x.parts)]
    flush()
    return out


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one to a line."""
    page = Page(html)
    measure(page)
    return "\n".join(blocks(*article(page))) if page.root.chars else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html).

    Returns per row: page_id, url, text (empty for a null or empty page or
    one without an article) and n_chars, its code points.
    """
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")

    def run(keys: list[dict], sources: list[str]) -> dict[str, list]:
        found = list(map(main_text, sources))
        return {"page_id": [k["page_id"] for k in keys], "url": [k["url"] for k in keys],
                "text": found, "n_chars": list(map(len, found))}

    return map_texts(keyed, "page", "html", "page_id long, url string, text string, n_chars long", run)
