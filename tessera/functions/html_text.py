"""Title, visible text and links of stored HTML pages.

Parsing runs inside tasks on Arrow batches (``mapInArrow``) with the
standard library's ``html.parser``: one page is one row, so memory per task
is bounded by the batch, and no page ever travels to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa

SKIP_TAGS = {"script", "style", "noscript", "template"}
BREAK_TAGS = {"p", "div", "br", "li", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "section", "article", "nav"}

PAGE_PARTS_SCHEMA = "page_id bigint, url string, title string, text string, links array<string>"


class _PageParser(HTMLParser):
    def __init__(self, base_url: str | None):
        super().__init__(convert_charrefs=True)
        self.base = base_url or ""
        self.title_parts: list[str] = []
        self.text_parts: list[str] = []
        self.links: list[str] = []
        self._skip = 0
        self._in_title = False

    def handle_starttag(self, tag, attrs):
        if tag in SKIP_TAGS:
            self._skip += 1
        if tag == "title":
            self._in_title = True
        if tag in BREAK_TAGS:
            self.text_parts.append(" ")
        if tag == "a":
            href = dict(attrs).get("href")
            if href and not href.startswith(("#", "javascript:", "mailto:")):
                try:
                    self.links.append(urljoin(self.base, href.strip()))
                except ValueError:  # a malformed address is no link; the page goes on
                    pass

    def handle_endtag(self, tag):
        if tag in SKIP_TAGS and self._skip:
            self._skip -= 1
        if tag == "title":
            self._in_title = False
        if tag in BREAK_TAGS:
            self.text_parts.append(" ")

    def handle_data(self, data):
        if self._in_title:
            self.title_parts.append(data)
        elif not self._skip:
            self.text_parts.append(data)


def _squash(s: str) -> str:
    return re.sub(r"\s+", " ", s).strip()


def page_parts(html: str | None, url: str | None) -> tuple[str | None, str | None, list[str]]:
    """(title, visible text, absolute links) of one page; null HTML gives nulls."""
    if html is None:
        return None, None, []
    p = _PageParser(url)
    try:
        p.feed(html)
        p.close()
    except AssertionError:  # the parser's answer to a broken declaration
        pass
    title = _squash("".join(p.title_parts)) or None
    return title, _squash("".join(p.text_parts)), p.links


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (page_id, url, html) batches to page parts."""
    for b in batches:
        ids, urls, htmls = b.column("page_id").to_pylist(), b.column("url").to_pylist(), b.column("html").to_pylist()
        titles, texts, links = [], [], []
        for u, h in zip(urls, htmls):
            t, x, ls = page_parts(h, u)
            titles.append(t)
            texts.append(x)
            links.append(ls)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(titles, pa.string()),
             pa.array(texts, pa.string()), pa.array(links, pa.list_(pa.string()))],
            names=["page_id", "url", "title", "text", "links"])
