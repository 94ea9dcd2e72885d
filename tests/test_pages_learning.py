"""HTML extraction against direct parsing, and held-out classifier accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from tessera.functions.html_text import page_parts
from tessera.plans import pages
from tessera.sources.tables import table_path


def test_page_parts_of_made_up_page():
    # A made-up page: title, a script to skip, relative and absolute links.
    html = ("<html><head><title> Hi &amp; bye </title><script>var x='<p>'</script></head>"
            "<body><p>One <b>two</b></p><a href='/a'>A</a><a href='https://other.test/b'>B</a>"
            "<a href='#top'>top</a></body></html>")
    title, text, links = page_parts(html, "http://site.test/x/y")
    assert title == "Hi & bye"
    assert text == "One two ABtop"
    assert links == ["http://site.test/a", "https://other.test/b"]


def test_page_link_extract_matches_direct_parse(spark, sf_dir):
    rows = pq.read_table(table_path(sf_dir, "pages")).to_pylist()
    got = {r["page_id"]: r for r in pages.page_link_extract(spark, sf_dir).collect()}
    assert len(got) == len(rows)
    for r in rows:
        title, text, links = page_parts(r["html"], r["url"])
        g = got[r["page_id"]]
        assert (g["title"], g["text"], list(g["links"])) == (title, text, links)


def test_broken_pages_keep_their_text_and_links():
    from tessera.functions.html_text import page_parts
    # Made-up pages: a head that never ends, and an address that cannot be parsed.
    assert page_parts("<head><title>T</title><body><p>Text</p>", "http://a.test/") == ("T", "Text", [])
    html = '<a href="http://[bad">x</a> <a href="/good">y</a> end'
    assert page_parts(html, "http://a.test/") == (None, "x y end", ["http://a.test/good"])
