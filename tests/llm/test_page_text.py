"""Worked pages and a check that no visible word is lost."""

from __future__ import annotations

import random
import time

import pytest

from tradeshare.llm.page_text import extract_text, visible_text

PAGES = {
    "<p>One<p>Two <b>bold</b>\n text": "One\n\nTwo bold text",
    "<ul><li>a<li>b<ol><li>c<li>d</ol></ul>x": "- a\n- b\n  1. c\n  2. d\n\nx",
    "<table><tr><th>Name<th>Size<tr><td>Ale<td>500<tr><td>Stout</table>": "Name   Size\nAle    500\nStout",
    "a<br>b<br><br>c": "a\nb\n\nc",
    "<head><title>no</title><style>p{}</style></head><body>yes<script>'</p>'</script> &amp; more": "yes & more",
    "<div hidden>no</div><div style='color:red; display : none'>no<p>no</div><div>yes</div>": "yes",
    "<pre> a\n   b</pre>": " a\n   b",
    "a <!-- no > no --> b < c": "a b < c",
    "<p title='a > b'>x</p></div></p>y": "x\n\ny",
    "plain": "plain",
    "": "",
    "<dl><dt>t<dd>d<dt>u<dd>e</dl>": "t\nd\nu\ne",
    "<table><caption>Cap</caption><tr><td><table><tr><td>in<td>ner</table><td>out</table>": "Cap\nin  ner  out",
    "<div>" * 5000 + "deep": "deep",
    '<a title="The hidden valley">a</a> <b class="menu hidden wide">b</b> <i aria-hidden=true>c</i> <i data-x="style=display:none">d</i>': "a b c d",
    "<p>a<b class=x hidden>no</b><b HIDDEN=''>no</b><b style=display:none>no</b>": "a",
    "<svg><title>no</title><desc>no</desc><defs/><text x=1>a</text><text>b</text></svg><math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>": "a b x=1",
    "Size <select><option>S<option selected>M<option>L</select>, <select><option>one<option>two</select>": "Size M , one",
    "<select multiple><option>S<option>M</select>": "S M",
    "<head><meta charset=utf-8><title>no</title>\nplain <b>bold</b>": "plain bold",
    "<head><title>no</title><b>bold</b> plain": "bold plain",
    "<head><template><div>no</div></template></head>yes": "yes",
    "<meta charset=utf-8><title>no</title><p>body without tags": "body without tags",
    "<div>" * 250 + "<p hidden>secret</p>shown": "shown",
    "<div hidden>" + "<div>" * 250 + "secret" + "</div>" * 251 + "shown": "shown",
    "<table><tr><td colspan=2>Wide title<td>c<tr><td>a<td>b<td>d</table>": "Wide title  c\na  b        d",
    "<table><tr><th rowspan=2>Beer<td>can<td>1<tr><td>keg<td>20<tr><th>Soju<td>pet<td>3</table>": "Beer  can  1\n      keg  20\nSoju  pet  3",
    "<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</p>": "yes",
    "<p hidden style='display:block'>yes</p><p style='display:none'><b style='visibility:visible'>no</b>": "yes",
    "<form>Name <input value=Kim> <input type=submit value='Send it'> <input type=hidden value=no><input type=submit></form>": "Name Kim Send it Submit",
    "<ol start=3><li>c<li>d<li value=9>i<li>j</ol>": "3. c\n4. d\n9. i\n10. j",
    "<ol reversed><li>b<li>a</ol>": "2. b\n1. a",
    "<p title=don't>a</p> 1 <2 </ b": "a\n\n1 <2 </ b",
    "seen <a href='never closed>gone": "seen",
}


@pytest.mark.parametrize("html", PAGES)
def test_worked_pages(html):
    assert visible_text(html) == PAGES[html]


BROKEN = ["<a ", "<div>", "<ul><li>", "<table><tr><td>", "<b><table><i>", "</b>", "<p x='", "<tr><td rowspan=99>x", "<td colspan=999>x", "<!-", "<select><option>"]


@pytest.mark.parametrize("piece", BROKEN)
def test_long_broken_pages_take_seconds(piece):
    """A megabyte of one broken piece, made up for the test, in any place of a page."""
    start = time.process_time()
    text = visible_text("first " + piece * (1_000_000 // len(piece)) + "<i>" * 1000 + "</b>" * 50_000 + "last")
    assert text.startswith("first") and time.process_time() - start < 60


def test_no_visible_word_is_lost():
    rng = random.Random(6)
    tags = ["p", "div", "li", "ul", "ol", "table", "tr", "td", "th", "b", "h1", "br", "dl", "dd", "pre", "span", "a", "caption", "tbody", "body"]
    for _ in range(2000):
        words = [f"w{k}" for k in range(12)]
        html = "".join(f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> {w} " for w in words)
        assert sorted(w for w in visible_text(html).replace("-", " ").split() if w[0] == "w") == sorted(words), html


def test_table_of_pages(spark):
    rows = [(1, "u", "<p>a", "clash"), (1, "u", "<p>a", "clash"), (None, None, None, None), (2, "u", "x" * 300_000, "")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.text or "") for r in got) == [(0, ""), (1, "a"), (1, "a"), (2, "x" * 300_000)]
