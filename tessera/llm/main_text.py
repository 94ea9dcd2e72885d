"""The main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element. Each line weighs as much
as its text outside links. Where the weight of a few neighbouring lines surges
the article begins, where it dives it ends, and the text between is kept whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.common import corpus_job
from tessera.sources.tables import read_table

#: Lines in a sliding window.
WINDOW = 3
#: Characters outside links that make a line prose rather than a label.
PROSE = 40
#: An article element with fewer characters outside links may be a teaser for another page.
CARD = 200

#: Elements whose content is never text of the page, and comments.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)", re.I | re.S)
TAG = re.compile(r"""<(/?)([a-z][\w:-]*)((?:[^"'>]|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.I)
CUT_TAG = re.compile(r"<[a-z/!?][^<>]*\Z", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr", "br"}
BOILERPLATE = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "fieldset"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3"}
ANCHORED = HEADINGS | {"h4", "h5", "h6"}
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
#: Words in a class, id or role that mark an element as no part of the article, if all its other words are neutral.
COMMENTS = re.compile(r"comments?|disqus|replies|respond", re.I)
MARKS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|cookies?|consent|gdpr|notice|menu|nav|navbar|navigation"
    r"|breadcrumbs?|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|popup|modal|footer"
    r"|masthead|contentinfo|complementary|dialog|alert|search", re.I)
NEUTRAL = re.compile(
    r"site|page|main|post|entry|article|top|bottom|left|right|primary|secondary|global|user|reader|area|bar|block|box"
    r"|buttons?|container|content|form|icons?|inner|items?|label|links?|list|message|overlay|panel|posts|articles?"
    r"|stories|section|side|sign|up|slot|thread|unit|widget|wrap|wrapper|\d+", re.I)
#: An article's own header holds its title, so only these names mark a header to leave out.
SITE_HEADER = re.compile(r"(?:(?:site|top|main|global)[-_]*)?header(?:[-_]*(?:wrap|wrapper|container|inner|bar))?", re.I)
COPYRIGHT = re.compile(r"\W*(?:\xa9|copyright\b|all rights reserved)", re.I)

#: Elements that hold one piece of a text, and those that a text passes through between its pieces.
CELLS = {"li", "td", "th", "dt", "dd"}
PIECES = CELLS | ANCHORED | {"p", "blockquote", "pre", "figcaption", "caption"}
PASSED = {"ul", "ol", "dl", "li", "dt", "dd", "table", "tbody", "thead", "tfoot", "tr", "blockquote", "figure"}


def marked(name: str, mark: re.Pattern) -> bool:
    """Whether a class name such as ``cookie-notice`` or ``user_comments`` says ``mark``, in any order of its words."""
    words = [w for w in re.split(r"[-_]+", name.lower().replace("side-bar", "sidebar")) if w]
    return any(mark.fullmatch(w) for w in words) and all(
        mark.fullmatch(w) or MARKS.fullmatch(w) or NEUTRAL.fullmatch(w) for w in words)


class Line(NamedTuple):
    text: str
    weight: int
    in_article: bool
    element: str  # the block element around the text
    box: int  # the element that holds it and its neighbours


def names_of(attributes: str, with_id: bool) -> list[str]:
    """The names in an element's class and role, and in its id if wanted."""
    return [name for a in ATTRIBUTE.finditer(attributes) if with_id or a[1].lower() != "id"
            for name in (a[2] or a[3] or a[4] or "").split()]


class Prose:
    """How much of a page's text outside links each element holds, and which one is the article."""

    def __init__(self, html: str, tags: list[re.Match], ends: dict[int, int]):
        self.ends = ends
        self.before: list[int] = []
        self.total = position = links = 0
        for i, tag in enumerate(tags):
            if not links:
                self.total += len(html[position:tag.start()].strip())
            self.before.append(self.total)
            position = tag.end()
            if (tag[2] or "").lower() == "a":
                links = 0 if tag[1] else int(i in ends)
        self.total += len(html[position:].strip())
        marked = [i for i, tag in enumerate(tags) if not tag[1] and (tag[2] or "").lower() in ARTICLE]
        self.article = max(marked, key=self.inside, default=-1)
        if marked and self.inside(self.article) < CARD:
            self.article = -1

    def inside(self, i: int) -> int:
        return (self.before[self.ends[i]] if i in self.ends else self.total) - self.before[i]

    def needs(self, i: int, comments: bool) -> bool:
        """Whether the page would lose its article or most of its prose with element ``i``.

        A discussion may be longer than the article, so it is needed only if there is little else.
        """
        inside = self.inside(i)
        if comments:
            return self.total - inside < PROSE < inside
        return i < self.article < self.ends.get(i, -1) or inside > max(PROSE, self.total / 2)


def lines_of(html: str) -> list[Line]:
    """The page's blocks in order. Boilerplate elements leave an empty line each."""
    html = CUT_TAG.sub("", HIDDEN.sub("", html))
    tags = [t for t in TAG.finditer(html)]
    ends: dict[int, int] = {}  # the closing tag of each element that has one
    opened: dict[str, list[int]] = {}
    for i, tag in enumerate(tags):
        if name := (tag[2] or "").lower():
            if not tag[1]:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                ends[opened[name].pop()] = i

    prose = Prose(html, tags, ends)
    body = "article" if any((tag[2] or "").lower() == "article" for tag in tags) else "main"
    lines: list[Line] = []
    parts: list[str] = []
    weight = position = links = heading = 0
    articles: list[int] = []
    blocks: list[int] = []  # open block elements
    boxes = {-1: -1}
    loose = ""  # a block element that is never closed, up to the next one

    def box_in(i: int) -> int:
        return boxes[i] if i >= 0 and tags[i][2].lower() in PASSED else i

    def close_line() -> None:
        nonlocal weight, heading
        text = " ".join(unescape("".join(parts)).split())
        if text or (lines and lines[-1].text):
            block = blocks[-1] if blocks else -1
            element = loose or (tags[block][2].lower() if blocks else "")
            lines.append(Line(text, max(weight, PROSE * heading) if text else 0, bool(articles), element,
                              box_in(block) if loose else boxes[block]))
        parts.clear()
        weight = heading = 0

    def add(text: str) -> None:
        nonlocal weight
        parts.append(text)
        if not links:
            weight += len(text.strip())

    i = 0
    while i < len(tags):
        tag = tags[i]
        closing, name = tag[1], (tag[2] or "").lower()
        add(html[position:tag.start()])
        position = tag.end()
        unwanted = comments = False
        if name and not closing and name not in ARTICLE and name not in ("html", "body"):
            # The id of a heading, or of a section in the article, is a link target named after its subject.
            target = name in ANCHORED or (name == "section" and any(tags[a][2].lower() == body for a in articles))
            names = names_of(tag[3], not target) if tag[3] else []
            comments = any(marked(n, COMMENTS) for n in names)
            unwanted = (comments or name in BOILERPLATE or (name == "header" and not articles)
                        or any(marked(n, MARKS) or (not articles and SITE_HEADER.fullmatch(n)) for n in names))
        if unwanted and not (i in ends and prose.needs(i, comments)):
            close_line()
            close_line()
            if i in ends:  # an element that is never closed hides nothing
                i = ends[i]
                position = tags[i].end()
        elif name == "a":
            links = 0 if closing else int(i in ends)
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            close_line()
            if name in ARTICLE and closing:
                articles = articles[:-1]
            elif name in ARTICLE:
                articles.append(i)
            heading = int(name in HEADINGS and not closing)
            loose = ""
            while blocks and ends[blocks[-1]] <= i:
                blocks.pop()
            if not closing and i in ends:
                boxes[i] = box_in(blocks[-1] if blocks else -1)
                blocks.append(i)
            elif not closing:
                loose = name
        i += 1
    add(html[position:])
    close_line()
    return lines


def runs_of(weights: list[int]) -> Iterator[tuple[int, int]]:
    """Where lines surge to prose, up to the last line of prose before they dive."""
    around = [sum(weights[max(0, i - WINDOW + 1):i + WINDOW]) for i in range(len(weights))]
    start = None
    for i in range(len(weights) + 1):
        if start is None:
            if i < len(weights) and weights[i] >= PROSE:  # surge
                start = i
        elif i == len(weights) or around[i] < PROSE:  # dive
            yield start, max(j for j in range(start, i) if weights[j] >= PROSE) + 1
            start = None


def one_text(before: Line, between: list[Line], after: Line) -> bool:
    """Whether two runs are parts of one text: pieces in the same box, or parted by a table or a list only."""
    if before.element in PIECES and after.element in PIECES and before.box == after.box:
        return True
    return all(x.element in CELLS and x.weight for x in between if x.text)


def with_neighbours(lines: list[Line], start: int, end: int) -> tuple[int, int]:
    """The run with the short paragraphs right before and after it that lie in the same box."""
    def reach(edge: int, step: int) -> int:
        i = edge + step
        while 0 <= i < len(lines):
            x = lines[i]
            if x.text:
                if (x.element not in PIECES or x.box != lines[edge].box or 2 * x.weight < len(x.text)
                        or COPYRIGHT.match(x.text)):
                    break
                edge = i
            i += step
        return edge

    return reach(start, -1), reach(end - 1, 1) + 1


def main_text(html: str) -> str:
    """The article's blocks, joined by blank lines; empty if the page has none.

    Where the page marks its article, lines elsewhere weigh nothing and every
    line inside weighs as prose. Elsewhere the heaviest run of prose counts,
    with the tables, lists and short paragraphs that belong to it.
    """
    lines = lines_of(html)
    has_article = any(x.in_article and x.text for x in lines)
    weights = [(max(x.weight, PROSE) if x.in_article and x.text else 0) if has_article else x.weight for x in lines]
    joined: list[tuple[int, int]] = []
    for start, end in runs_of(weights):
        if joined and not has_article and one_text(lines[joined[-1][1] - 1], lines[joined[-1][1]:start], lines[start]):
            start = joined.pop()[0]
        joined.append((start, end))
    if not joined:
        return ""
    start, end = max(joined, key=lambda run: sum(weights[slice(*run)]))
    if not has_article:
        start, end = with_neighbours(lines, start, end)
    return "\n\n".join(x.text for x in lines[start:end] if x.text and (x.in_article or not has_article))


@F.arrow_udf(StringType())
def page_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The main text of each page; null pages count as empty."""
    for pages in batches:
        yield pa.array([main_text(p.as_py() or "") for p in pages], pa.string())


@corpus_job
def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
