import re

import pytest

from tessera.llm.main_text import main_text, page_text

PROSE = "This sentence is long enough to count as prose by itself, and so it does."


def page(body):
    return f"<html><head><title>No</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_marked_article():
    html = page(f"""<nav><a href=x>Home</a></nav><header>Site</header><script>var a = "<article>";</script>
      <div class="ad big">Buy this now, {PROSE}</div>
      <article><header><h1>A &amp; B</h1></header><p>{PROSE}<p>Of&nbsp;
      it.<br>Next<!-- hidden --></p><aside>{PROSE}</aside><p>End.</p></article>
      <section id="comments"><p>{PROSE}</p></section><footer>&copy; 2020</footer>""")
    assert main_text(html) == f"A & B\n\n{PROSE}\n\nOf it. Next\n\nEnd."


def test_surge_and_dive_without_marks():
    html = page(f"""<div><a href=1>News {PROSE}</a></div><div>Home</div><div>1</div><div>2</div><div>3</div>
      <h1>Title</h1><div>{PROSE}</div><div>Short.</div><div>{PROSE}</div>
      <div>a</div><div>b</div><div>c</div><div>d</div>""")
    assert main_text(html) == f"Title\n\n{PROSE}\n\nShort.\n\n{PROSE}"


def test_marks_never_take_the_article():
    article = f"<article><h1>Title</h1><p>{PROSE}</p></article>"
    for around in ('div class="layout has-sidebar"', 'div class="no-sidebar"', 'div id="sidebar"', "form action=x"):
        name = around.split()[0]
        for inside in (article, f"<h1>Title</h1><p>{PROSE}</p>"):
            html = page(f"<nav><a href=x>Home</a></nav><{around}>{inside}</{name}><footer>Imprint</footer>")
            assert main_text(html) == f"Title\n\n{PROSE}", around
    html = page(f"""<article><p>{PROSE}</p><p>{PROSE}</p><section id="related-work"><p>One.</p></section>
      <section id="related"><p>Two.</p></section><h2 id="search">Search</h2><p>Three.</p>
      <div class="related-posts">Four.</div></article><div class="site-footer">Five.</div>""")
    assert main_text(html) == f"{PROSE}\n\n{PROSE}\n\nOne.\n\nTwo.\n\nSearch\n\nThree."


def test_long_discussion_is_not_the_article():
    html = page(f"<div><h1>Title</h1><p>{PROSE}</p></div><div id=comments>" + f"<p>{PROSE}</p>" * 9 + "</div>")
    assert main_text(html) == f"Title\n\n{PROSE}"


@pytest.mark.parametrize("middle", [
    "<table>" + "<tr><td>a</td><td>1</td></tr>" * 3 + "</table>", "<ul>" + "<li>Item</li>" * 6 + "</ul>",
    "<p>Yes.</p>" * 6, "<dl>" + "<dt>A<dd>B" * 3 + "</dl>"])
def test_short_pieces_do_not_part_an_article(middle):
    pieces = [x for x in re.split(r"<[^>]*>", middle) if x]
    whole = "\n\n".join(["Short.", PROSE, *pieces, PROSE, "The end."])
    text = f"<p>Short.</p><p>{PROSE}</p>{middle}<p>{PROSE}</p><p>The end.</p>"
    menu = "<div>Home</div><div>News</div><ul><li><a href=x>About</a></li></ul>"
    assert main_text(page(f"{menu}<div>{text}</div><div>Imprint</div>")) == whole
    assert main_text(page(f"{menu}{text}<p>&copy; 2020 Somebody</p><div>Imprint</div>")) == whole


def test_a_table_between_two_boxes():
    html = page(f"<div><p>{PROSE}</p></div><table>{'<tr><td>1' * 7}</table><div><p>{PROSE}</p></div>")
    assert main_text(html) == "\n\n".join([PROSE, *"1111111", PROSE])


@pytest.mark.parametrize("name", [
    "cookie-notice", "cookie-consent", "gdpr-notice", "newsletter-signup", "social-share", "ad-label", "user-comments",
    "header", "site-header", "notice_cookies", "comments-section", "sidebar-left", "side-bar", "main-menu"])
def test_names_of_other_parts(name):
    part = f"<div class='{name}'><p>Not this. {PROSE}</p></div>"
    text = f"<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p>"
    assert main_text(page(f"{part}<div>{text}</div>{part}")) == f"Title\n\n{PROSE}\n\n{PROSE}"
    assert main_text(page(f"{part}<div class='entry-header post-content has-{name}'>{text}</div>")).startswith("Title")


def test_odd_pages():
    assert main_text("") == main_text("<p>") == main_text("<script>x") == ""
    assert main_text(f"<div class=ad><p>{PROSE}<a href='x") == PROSE
    assert main_text(f"<p>{PROSE} 1 < 2</p>") == f"{PROSE} 1 < 2"
    many = "<div class='ad'>" * 20_000 + "<p>" + "long " * 200_000
    assert len(main_text(many)) == 999_999


def test_column(spark):
    rows = [(1, f"<p>{PROSE}", "x"), (1, f"<p>{PROSE}", "x"), (2, None, None)]
    found = spark.createDataFrame(rows, "page_id long, html string, text string").select(page_text("html")).collect()
    assert [r[0] for r in found] == [PROSE, PROSE, ""]
