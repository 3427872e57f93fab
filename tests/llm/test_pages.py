"""Web archives are read back exactly; articles are told from their surroundings."""

import base64
import hashlib
import io
import math
import zipfile

import pyarrow as pa
import pytest

from wakeline.llm import html_text, web_archive


def test_archives_round_trip(spark):
    payloads = ["<p>é</p>", None, "", "same", "same", "same", "x" * 300_000, "a\r\n\r\nb"]
    pages = spark.createDataFrame([(n, f"http://e.org/{n} ü\n" if n else None, p, "clash")
                                   for n, p in enumerate(payloads)], "page_id long, url string, html string, payload string")
    archives = web_archive.write_archives(pages.repartition(3), "page_id", "url", "html")
    found = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert sorted(found) == list(range(len(payloads)))
    for n, payload in enumerate(payloads):
        data = (payload or "").encode()
        stored = max(m for m, other in enumerate(payloads) if (other or "") == (payload or ""))
        row = found[n]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if n == stored else ("revisit", stored))
        assert row.payload == (data.decode() if n == stored else None)


def test_empty_and_null_ids(spark):
    schema = "page_id long, url string, html string"
    none = web_archive.write_archives(spark.createDataFrame([], schema), "page_id", "url", "html")
    assert web_archive.read_archives(none).count() == 0
    odd = spark.createDataFrame([(None, None, None), (None, None, None), (4, "u", "z"), (4, "u", "z")], schema)
    found = web_archive.read_archives(web_archive.write_archives(odd, "page_id", "url", "html")).collect()
    assert sorted((r.page_id or 0, r.record_type) for r in found) == [(0, "response")] * 2 + [(4, "response")] * 2


@pytest.mark.parametrize("limit", [None, 10])
def test_zip_directory(monkeypatch, limit):
    """With a low limit the writer needs the 64-bit directory."""
    if limit:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.comment = b"PK\5\6 in a comment"
        for name in ("a", "dir/b"):
            archive.writestr(name, name * 50)
        archive.writestr("packed", "z" * 99, zipfile.ZIP_DEFLATED)
    data = out.getvalue()
    assert (b"PK\6\6" in data) == bool(limit)
    members = web_archive.zip_members(pa.BufferReader(data), len(data))
    assert {k: data[m.start:m.start + m.size].decode() for k, m in members.items()} == {"a": "a" * 50, "dir/b": "dir/b" * 50}


ARTICLE = "<h1>Big news</h1><p>First &amp; foremost, a long paragraph of prose.</p><p>Then <b>bold</b>er\n words.<br>End</p>"
TEXT = "Big news First & foremost, a long paragraph of prose. Then bolder words. End"
PAGES = {
    "plain": f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav>{ARTICLE}<footer>Legal</footer></body>",
    "sections": f"""<body><header><h1>Site</h1><ul><li><a href=a>A</a><li><a href=b>B</a></ul></header><main><div id=story>
        {ARTICLE}</div><aside>Read more</aside><section class="post-comments"><p>Nice one, thanks for writing this up!</p>
        </section></main><div class='cookie-notice'>We use cookies. Accept?</div><form><input name=q> Search</form></body>""",
    "links": f"<div><div><a href=1>One link</a> <a href=2>Another link</a> <a href=3>Third link</a></div><div>{ARTICLE}</div></div>",
    "broken": f"<body><script>var a='<p>no</p>';</script><article>{ARTICLE.replace('</p>', '')}<style>p{{}}</style></article",
}


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_article_is_found(page):
    assert html_text.main_text(page) == TEXT


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("just text", "just text"), ("<b" * 5000, "<b" * 4999),
    ("<div>" * 3000 + "deep" + "</div>" * 10, "deep"), ("a</p></div>b", "ab"), ("<!-- x", "")])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


LINKS = "<nav>" + "<a href=/>Elsewhere</a> " * 20 + "</nav>"


@pytest.mark.parametrize("around", ["", LINKS], ids=["bare", "menu"])
@pytest.mark.parametrize("sizes", [(10, 2, 2), (8, 4, 3), (1, 30, 1)])
def test_short_sections_stay_beside_long_ones(sizes, around):
    sections = [[f"{n}.{m} " + "prose " * 80 for m in range(size)] for n, size in enumerate(sizes)]
    body = "".join("<div>" + "".join(f"<p>{p}</p>" for p in s) + "<p><a href=x>Source</a></p></div>" for s in sections)
    page = f"<body>{around}<div><h1><a href=/1>Title</a></h1><p>A lead.</p>{body}</div><div><a href=/2>Next</a></div>"
    want = " ".join(["Title A lead."] + [" ".join([*s, "Source"]) for s in sections])
    assert html_text.main_text(page) == " ".join(want.split())


def test_text_between_blocks_stays():
    page = f"<div><a href=1>One</a> | <a href=2>Two</a><div>Loose lead<div>{ARTICLE * 5}</div>and an end</div></div>"
    assert html_text.main_text(page) == " ".join(["Loose lead", *[TEXT] * 5, "and an end"])


@pytest.mark.parametrize("wrapper", [
    "div class='content has-sidebar'", "div class=no-sidebar", "div id=sidebar-left", "form action=/page.aspx"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_wrappers_that_look_like_asides_keep_the_article(wrapper, inner):
    page = f"""<head><title>T</title><body><{wrapper}><div class=main-menu>Choose a page</div><{inner}>{ARTICLE}</{inner}>
        <div class=sidebar>Weather: rain</div></{wrapper.split()[0]}><footer>Legal</footer>"""
    assert html_text.main_text(page) == TEXT
    assert html_text.main_text(f"<{inner}><{wrapper}>{ARTICLE}</{wrapper.split()[0]}></{inner}>") == TEXT


@pytest.mark.parametrize("aside", ["div class=sidebar", "div id=comments", "form", "aside"])
def test_asides_longer_than_the_article_stay_out(aside):
    other = f"<{aside}><article>{'An opinion. ' * 50}</article></{aside.split()[0]}>" if "comments" in aside else (
        f"<{aside}>{'Small print. ' * 50}</{aside.split()[0]}>")
    assert html_text.main_text(f"<body><article>{ARTICLE}</article>{other}") == TEXT


PROSE = "".join(f"<p>{n}. {'A sentence of the story. ' * 12}</p>" for n in range(4))


@pytest.mark.parametrize("story", ["div", "div><div", "section"])
def test_loose_text_around_the_article_stays_out(story):
    """No name or tag tells what these parts are: only their density does."""
    ends = "</div></div>" if "><" in story else f"</{story}>"
    page = f"""<body><div>Welcome, <b>guest</b></div><div>Great shoes, half the price! <a href=/buy>Buy</a></div>
        <{story}><h1>Title</h1>{PROSE}{ends}<div>(c) 2020 The Paper, all rights reserved</div></body>"""
    want = "Title " + " ".join(f"{n}. {'A sentence of the story. ' * 12}".strip() for n in range(4))
    assert html_text.main_text(page) == want
    dense = page.replace("Welcome, ", "The first part of this story stands outside its other parts. " * 12)
    assert html_text.main_text(dense).startswith("The first part of this story") and want in html_text.main_text(dense)


def test_densities_equal_a_plain_count():
    """Composite text density as published, worked out anew for every element."""
    elements = html_text.in_order(html_text.parse(f"<body>{LINKS}<div>{ARTICLE}<p><a href=x>More</a> of it</p></div>{PROSE}"))
    html_text.weigh(elements)

    def below(node):
        return [e for c in node.children() for e in (c, *below(c))]

    def chars(nodes):
        return sum(len(p.strip()) for e in nodes for p in e.parts if isinstance(p, str))

    linked = chars([e for e in elements if e.linked]) / chars(elements)
    for node in elements:
        inner = [node, *below(node)]
        c, t = max(1, chars(inner)), max(1, len(inner) - 1)
        lc, lt = max(1, chars([e for e in inner if e.linked])), max(1, sum(e.tag == "a" for e in inner[1:]))
        unlinked = max(1, chars([e for e in inner if not e.linked]))
        base = math.log(c / unlinked * chars([e for e in inner if e.linked]) + linked * c + math.e)
        assert math.isclose(node.density, chars(inner) / t * max(0, math.log(c / lc * t / lt)) / base), node.tag


def test_time_grows_with_the_length_of_the_page():
    """Each of these took minutes when every tag climbed the whole tree."""
    for page in ("<div>" * 60_000 + "x" + "</section>" * 60_000, "<b>" * 60_000 + "<li>x" * 60_000):
        assert "x" in html_text.main_text(page)
