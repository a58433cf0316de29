"""The main text of web pages by tree scoring.

Every block of text gives points for its length and its commas to the elements
around it, fewer the further away they are; an element's points are discounted by
the share of its text that lies in links.  The best element is the container of
the article; it is kept with the siblings that read like it.  Menus, adverts,
comments and other parts that their tag, role or name gives away never take part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text; all others are part of a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks of text within a container rather than containers themselves.
TEXT_BLOCKS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# An open element that a new one of the same row ends, and the elements that it does not reach across.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

NO_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object script select "
    "style svg template textarea title video".split()
)
NO_TEXT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in class names and ids of parts that do not belong to an article.
NO_TEXT_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising advertorial banner breadcrumb breadcrumbs comment comments "
    "commentlist consent cookie cookies discussion disqus footer gdpr login menu modal nav navbar navigation newsletter "
    "notice notices notification outbrain overlay pager pagination popup promo promotion recommended related replies "
    "respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar topbar "
    "trending widget widgets".split()
)
HEADER_NAMES = frozenset({"header", "masthead"})
ARTICLE_NAMES = frozenset({"article", "content", "entry", "post", "story"})
# "has-sidebar" tells what else is on the page and "category-social" what an article is about, not what the element is.
NAME_WORDS = re.compile(r"(?:\b|_)(?:has|with|without|no|category|tag)[-_][a-z]+|[A-Z]?[a-z]+|[A-Z]+")

# A comment, a tag with its name and attributes, or another declaration; each may run to the end of the page.
# Possessive groups read every character once, also on broken pages.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Their content is text up to the end tag, whatever it looks like.
RAW_TEXT_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("iframe", "script", "style", "textarea", "title")}

NEAR_LEVELS = 5
LINK_LIST = 0.6


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article."""
    if tag in ("html", "body", "main"):
        return False
    if tag in NO_TEXT:
        return True
    words = set()
    for name, value in ATTRIBUTE.findall(attributes):
        value = unescape(value.strip("\"'"))
        if name.lower() != "role":
            words.update(word.lower() for word in NAME_WORDS.findall(value))
        elif value.strip().lower() in NO_TEXT_ROLES:
            return True
    if words & NO_TEXT_NAMES:
        return True
    return (tag == "header" or bool(words & HEADER_NAMES)) and not in_article and not words & ARTICLE_NAMES


class _Page:
    """Block elements in page order with their parents, and the blocks of text in them."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents = ["html"], [-1]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters inside links
        self.open: list[tuple[str, int]] = [("html", 0)]  # tag and element, -1 where text is left out
        self.counts = Counter(["html"])
        self.parts: list[str] = []
        self.in_link = False
        self.link_chars = 0
        at = 0
        while at < len(html):
            markup = MARKUP.search(html, at)
            if markup is None:
                break
            self.add_text(html[at : markup.start()])
            at = markup.end()
            end, name, attributes = markup.groups()
            tag = (name or "").lower()
            if end:
                self.end(tag)
            elif tag:
                self.start(tag, attributes)
                if tag in RAW_TEXT_END:
                    closing = RAW_TEXT_END[tag].search(html, at)
                    at = closing.start() if closing else len(html)
        self.add_text(html[at:])
        if self.open[-1][1] >= 0:
            self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(self.link_chars, len(text))))
        self.parts, self.link_chars = [], 0

    def pop_to(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.counts[tag] -= 1
        del self.open[depth:]

    def end_earlier(self, tag: str) -> None:
        """End the elements that a new ``tag`` ends without an end tag of their own."""
        if self.open[-1][0] == "p":
            self.pop_to(len(self.open) - 1)
        ended, limits = ENDS.get(tag, ((), ()))
        if not any(self.counts[t] for t in ended):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in limits:
                return
            if self.open[depth][0] in ended:
                self.pop_to(depth)
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag == "body":  # also where the head was never closed
            self.parts, self.link_chars = [], 0
            self.pop_to(1)
        if tag in EMPTY:
            if tag == "hr" and self.open[-1][1] >= 0:
                self.end_block()
            elif tag == "br":
                self.add_text(" ")
            return
        is_block, left_out = tag in BLOCKS, self.open[-1][1] < 0
        if tag == "a":
            self.in_link = True
        if is_block and not left_out:
            self.end_block()
            self.end_earlier(tag)
        aside = left_out or _is_aside(tag, attributes, self.counts["article"] + self.counts["main"] > 0)
        if aside:
            self.open.append((tag, -1))
        elif is_block:
            self.tags.append(tag)
            self.parents.append(self.open[-1][1])
            self.open.append((tag, len(self.tags) - 1))
        else:
            return
        self.counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag == "html" or not self.counts[tag]:
            return
        if self.open[-1][1] >= 0:
            self.end_block()
        depth = len(self.open) - 1
        while self.open[depth][0] != tag:
            depth -= 1
        self.pop_to(depth)

    def add_text(self, text: str) -> None:
        if text and self.open[-1][1] >= 0:
            text = unescape(text)
            self.parts.append(text)
            if self.in_link:
                self.link_chars += len(text.strip())


def _points(text: str) -> float:
    commas = text.count(",") + text.count("，") + text.count("、") + text.count("،")
    return (len(text) >= 25) + commas + min(len(text) / 100, 3)


def main_text(html: str | None) -> str:
    """The blocks of the article of a page in page order, joined by an empty line; '' if there are none."""
    page = _Page(html or "")
    size = len(page.tags)
    points, chars, linked, links = [0.0] * size, [0] * size, [0] * size, [0] * size
    for element, text, link_chars in page.blocks:
        chars[element] += len(text)
        linked[element] += link_chars
        links[element] += link_chars > 0
        value = _points(text) * (1 - link_chars / len(text))
        at = page.parents[element] if page.tags[element] in TEXT_BLOCKS else element
        for level in range(NEAR_LEVELS):
            if at < 0:
                break
            points[at] += value / (1, 2, 6, 9, 12)[level]
            at = page.parents[at]
    for element in range(size - 1, 0, -1):  # parents come before their children
        parent = page.parents[element]
        chars[parent] += chars[element]
        linked[parent] += linked[element]
        links[parent] += links[element]
    scores = [p * (1 - k / c) if c else 0.0 for p, k, c in zip(points, linked, chars)]
    best = max(range(size), key=lambda i: scores[i])
    around = best
    while around >= 0 and page.tags[around] not in ("article", "main"):
        around = page.parents[around]
    best = around if around >= 0 else best

    # An element is kept with its parent; link lists are menus even inside the container.
    kept = [False] * size
    for element in range(size):
        parent, tag = page.parents[element], page.tags[element]
        is_text = tag in TEXT_BLOCKS
        is_menu = not is_text and links[element] >= 3 and linked[element] > LINK_LIST * chars[element]
        beside = parent == page.parents[best] and (
            scores[element] >= 0.2 * scores[best] or (is_text and linked[element] < 0.3 * chars[element])
        )
        kept[element] = element == best or (not is_menu and (beside or (parent >= 0 and kept[parent])))
    return "\n\n".join(text for element, text, _ in page.blocks if kept[element])


def extracted(pages: DataFrame) -> DataFrame:
    """Return page_id, url, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    The whole ``html`` is read.  Null and empty html, and pages of menus only, give an
    empty text; repeated rows are extracted each; other columns are left behind.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col("html").cast("string"))
    schema = rows.drop("html").schema.add("text", "string")
    return rows.mapInArrow(extract, schema).withColumn("n_chars", F.char_length("text").cast("long"))
