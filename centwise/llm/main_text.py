"""The main text of web pages, found by scoring the page's tree.

Every paragraph gives points for its length and its commas, fewer the more of it is link
text, to the container it stands in, half as many to the next one out, and so on. The
container with most points is the article's, or lies in it; it is kept with those siblings
that are text rather than links. Elements made for something else, such as menus, forms,
adverts or reader comments, are known by tag, role or name and count nowhere.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.llm.tables import small_batches

#: Elements that hold paragraphs.
CONTAINERS = set("html body main article section div td".split())
#: Elements that begin and end a block of text. All others stand inside one.
BLOCKS = CONTAINERS | set(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr legend li ol p pre summary table tbody tfoot th thead tr ul".split()
)
#: Elements that never belong to an article.
ASIDE = set("aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Words in classes and ids of such parts.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice popup promo promotion recommended related replies responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: An element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
WITHOUT_END = set("hr br img input meta link area base col embed source track wbr".split())

_UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names after these words say how the rest of the page looks, as in "with-sidebar".
_ABOUT_OTHERS = {"has", "with", "no", "without"}


class _Element:
    __slots__ = ("tag", "parent", "children", "aside", "first", "last", "points")

    def __init__(self, tag: str, parent: _Element | None, aside: bool, first: int) -> None:
        self.tag, self.parent, self.aside, self.first = tag, parent, aside, first
        self.children: list[_Element] = []
        self.last, self.points = first, 0.0


class Page(HTMLParser):
    """A page's blocks of text in order, as (text, share of link text), and the elements around them."""

    def __init__(self, html: str, by_name: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.root = self.at = _Element("html", None, False, 0)
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[tuple[str, float]] = []
        self.parts: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.feed(_UNFINISHED.sub("", html))
        self.close()
        while self.at is not self.root:
            self._leave()
        self._end_block()
        self.root.last = len(self.blocks)

    def _is_aside(self, tag: str, attrs: list) -> bool:
        given = {k: v or "" for k, v in attrs}
        if tag in ASIDE or given.get("role", "").lower() in ASIDE_ROLES or "hidden" in given or "display:none" in given.get("style", "").replace(" ", "").lower():
            return True
        if not self.by_name or tag in ("html", "body", "main"):
            return False
        names = [n.lower() for n in _NAME.findall(f"{given.get('class', '')} {given.get('id', '')}")]
        return any(n in ASIDE_NAMES and before not in _ABOUT_OTHERS for before, n in zip(["", *names], names))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append(" ")
        aside = self._is_aside(tag, attrs)
        if tag in WITHOUT_END and tag != "hr" or tag in ("html", "body") and self.open_tags[tag] or not (aside or tag in BLOCKS):
            return
        self._end_block()
        if self.at.tag == "p" or self.at.tag in ENDS.get(tag, ()):
            self._leave()
        if tag != "hr":
            self.open_tags[tag] += 1
            inner = _Element(tag, self.at, aside or self.at.aside, len(self.blocks))
            self.at.children.append(inner)
            self.at = inner

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        while self.open_tags[tag]:
            ended = self.at.tag
            self._leave()
            if ended == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.at.aside:
            self.parts.append(data)
            self.link_chars += len(data) * self.in_link

    def _leave(self) -> None:
        self._end_block()
        self.open_tags[self.at.tag] -= 1
        self.at.last = len(self.blocks)
        self.at, self.in_link = self.at.parent, False

    def _end_block(self) -> None:
        given = "".join(self.parts)
        if text := " ".join(given.split()):
            links = min(1.0, self.link_chars / len(given))
            self.blocks.append((text, links))
            container, points = self.at, (len(text) / 100 + text.count(",")) * (1 - links)
            while container and points > 0.01:
                if container.tag in CONTAINERS:
                    container.points += points
                    points /= 2
                container = container.parent
        self.parts, self.link_chars = [], 0

    def main_blocks(self) -> list[str]:
        """The texts of the best container and of its siblings that are text; of the whole article, if that is marked."""
        best, open_elements = self.root, [self.root]
        while open_elements:
            element = open_elements.pop()
            if element.points > best.points:
                best = element
            open_elements += reversed(element.children)
        article = best
        while article.parent and article.tag != "article":
            article = article.parent
        if article.tag == "article" or not best.parent:
            found = article if article.tag == "article" else best
            return [text for text, _ in self.blocks[found.first : found.last]]
        siblings = [c for c in best.parent.children if c.last > c.first]
        starts = [c.first for c in siblings]
        kept = []
        for place in range(best.parent.first, best.parent.last):
            text, links = self.blocks[place]
            sibling = siblings[bisect_right(starts, place) - 1] if starts[0] <= place else None
            if sibling and place < sibling.last and sibling.tag in CONTAINERS:
                wanted = sibling.points >= best.points / 20
            else:
                wanted = links < 0.5
            if wanted:
                kept.append(text)
        return kept


def main_text(html: str | None) -> str:
    """The blocks of a page's article, one a line."""
    # A page whose names mark all of it as something else is read by its tags alone.
    blocks = Page(html or "", True).main_blocks() or Page(html or "", False).main_blocks()
    return "\n".join(blocks)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "main_text_html", 16 << 20):
        texts = [main_text(html) for html in batch.column("main_text_html").to_pylist()]
        given = batch.drop_columns(["main_text_html"])
        columns = [*given.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*given.schema.names, "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The rows of pages (html) with the main text and its number of characters, text and n_chars, in place of html.

    White space inside a block of text becomes one blank. Pages without an article, null and
    empty ones included, have an empty text. Columns named text or n_chars are replaced.
    """
    given = pages.drop("text", "n_chars").withColumn("main_text_html", F.col("html").cast("string")).drop("html")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name != "main_text_html")
    return given.mapInArrow(_extract, f"{kept}{', ' if kept else ''}text string, n_chars long")
