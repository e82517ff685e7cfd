"""Page text on ordinary markup, and what inferred wrappers decide."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stocknet.llm import html_wrappers
from stocknet.llm.html_wrappers import extract_text


def texts(spark, pages):
    frame = spark.createDataFrame([(i, u, h, 1, "x", 2) for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, host int, template string, text int")
    rows = extract_text(frame).orderBy("page_id").collect()
    assert len(rows) == len(pages)
    return [r["text"] for r in rows]


MARKUP = [
    ("<p>a <svg class='i'/> b</p><p>c</p>", "a b\nc"),
    ("<p>a<svg><title>no</title><svg><text>no</text></svg>no</svg>b</p>", "ab"),
    ("<p>a<svg-icon></svg-icon> b</p><p><title-bar>c</title-bar></p>", "a b\nc"),
    ("<p class=\"a\"\">one</p>two", "one\ntwo"),
    ("<p data-x='>' title=a/b>one</p>", "one"),
    ("<section id='search-algorithms'><p>s</p></section><p class='social-history'>h</p><div class='share-price'>p</div>", "s\nh\np"),
    ("<div class='comment-list'>no</div><div id=comments>no</div><p class='x related posts'>no</p>yes", "yes"),
    ("<p>a<ruby>x<rt>y</rt></ruby><picture><source srcset=x><img></picture>b <x-y>c</x-y></p>", "axyb c"),
    ("a<!-->b<!-- no --!>c &lt; d < e<br>f<script>if(a</b)'<p>'</script>g", "abc < d < e fg"),
    ("<svg>never closed<p>kept", "never closed\nkept"),
    ("<p>" + "long &amp; " * 200_000 + "<p>end", "long & " * 199_999 + "long &\nend"),
]


def test_no_text_of_an_article_is_lost_and_no_markup_is_left(spark):
    pages = [("http://a.example/", f"<nav>menu</nav><article>{html}</article><p>other") for html, _ in MARKUP]
    assert texts(spark, pages) == [text for _, text in MARKUP]


def made_up_host(draw, name):
    """Pages without article elements: a fixed frame, optional notices, a heading, paragraphs and sometimes a list."""
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    frame = [word() for _ in range(4)]
    for i in range(12):
        heading = "Summary" if i % 4 else word()  # the same on most pages, but its place is a slot
        body = [f"{word()} {i}" for _ in range(draw.randint(1, 5))]
        items = [word() for _ in range(draw.choice([0, 0, 3]))]
        notice = f"<section>{frame[3]}</section>" if i % 5 else ""
        html = (f"<div><ul><li>{frame[0]}<li>{frame[1]}</ul></div>{notice}<div><h2>{heading}</h2><div>" + "".join(f"<p>{x}</p>" for x in body)
                + ("<ol>" + "".join(f"<li>{x}</li>" for x in items) + "</ol>" if items else "") + f"</div></div><div>{frame[2]}</div>")
        yield f"http://{name}.example/{i}", html, "\n".join([heading, *body, *items])


def test_wrappers_tell_slots_from_what_a_host_repeats(spark, monkeypatch):
    draw = random.Random(8)
    pages = [page for name in "abcde" for page in made_up_host(draw, name)]
    draw.shuffle(pages)
    want = [text for _, _, text in pages]
    assert texts(spark, [(u, h) for u, h, _ in pages]) == want
    # Without wrappers the headings that most pages share are taken for template.
    real = html_wrappers.infer_wrappers
    monkeypatch.setattr(html_wrappers, "infer_wrappers", lambda x: real(x).withColumn("wrappers", F.array().cast("array<string>")))
    alone = texts(spark, [(u, h) for u, h, _ in pages])
    assert [a == b for a, b in zip(alone, want)] == ["Summary" not in text for text in want]


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "url string, html string")).isEmpty()


@pytest.mark.parametrize("wrapper, page, found", [
    ("(<p>#)+<p>{a}", "<p>#<p>#<p>{a}", 2), ("<h1>*(<p>{b})?", "<h1>{a}", 1), ("(<p>#)+", "<p>#" * 50_000 + "<h1>#", None)])
def test_wrappers_match_in_one_pass(wrapper, page, found):
    match = html_wrappers.slot_pattern(wrapper).fullmatch(page)
    assert (len(match.captures("slot")) if match else None) == found
