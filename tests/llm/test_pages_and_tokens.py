"""Web archives, page text, URL lists, embeddings and tokens on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocknet.llm import embedding_dedup
from stocknet.llm.bpe import BytePairCodec, transcode
from stocknet.llm.embedding_dedup import embedding_groups
from stocknet.llm.html_wrappers import extract_text
from stocknet.llm.queries import vocabulary_path
from stocknet.llm.url_filters import filter_urls
from stocknet.llm.warc import read_archives, read_payloads, write_archives


@pytest.fixture(scope="module")
def codec():
    with open(vocabulary_path(), encoding="utf-8") as file:
        return BytePairCodec(file.read())


def test_encoding_equals_the_tokenizers_library(codec):
    """Made-up texts of vocabulary pieces, odd white space, very long words and special tokens."""
    library = Tokenizer.from_file(vocabulary_path())
    draw = random.Random(1)
    words = [library.decode([i]) for i in range(0, 50_000, 7)]
    texts = ["", " ", "\n\n x", "a" * 5_000, "ab" * 900, "it's <|endoftext|><|endoftext|> end", "\x1c\x85\xa0 ²٣ſ"]
    texts += ["".join(draw.choice([draw.choice(words), draw.choice(" \t\n\xa0'é中")]) for _ in range(40)) for _ in range(300)]
    texts.append("".join(w for w in draw.choices(words, k=800) if w.isalpha()))
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]
        assert codec.decode(ids) == text


def test_transcode_keeps_rows_and_takes_null_as_empty(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "one two", 8), (2, "one two", 8)], "doc_id long, text string, n_tokens int")
    rows = sorted(transcode(docs, vocabulary_path()).collect(), key=lambda r: r["doc_id"])
    assert [(r["n_tokens"], r["decoded_text"]) for r in rows] == [(0, ""), (2, "one two"), (2, "one two")]


def test_archives_survive_magic_inside_payloads(spark, tmp_path):
    """Made-up payloads that hold whole records, cut so that most records span several splits."""
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nHTTP/1.1 200 OK\r\n\r\nxyz\r\n\r\n"
    long = "é" * 120
    pages = [(1, long), (2, fake + long), (3, None), (4, ""), (5, long), (6, "short"), (7, "short"), (8, fake * 40), (9, "WARC/1.1\r\n"),
             (0, fake + long), (11, "x\r\n\r\n" * 500), (5, long)]
    frame = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in pages], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        write_archives(frame.coalesce(1), str(tmp_path / "warc"))
        records = read_archives(spark, str(tmp_path / "warc"))
        got = sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], -1 if r["refers_to"] is None else r["refers_to"])
                     for r in records.collect())
        whole = read_payloads(spark, str(tmp_path / "warc"), records.where("record_type = 'response'"))
        texts = {r["page_id"]: r["payload"] for r in whole.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for i, h in sorted(pages, key=lambda x: x[0]):
        if len((h or "").encode()) >= 100:
            first.setdefault(h, i)
    want = []
    for i, h in pages:
        data, origin = (h or "").encode(), first.get(h, i)
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if origin != i else "response", origin if origin != i else -1))
    assert got == sorted(want)
    assert all(texts[i] == (h or "") for i, h in pages if first.get(h, i) == i)
    assert os.listdir(tmp_path / "warc")


def test_article_text_is_told_from_its_surroundings(spark):
    page = lambda body, extra="": (f"<html><head><title>T</title><script>var a='<p>';</script></head><body><header><h1>Site</h1></header>"
                                   f"<nav><ul><li>A<li>B</ul></nav>{extra}{body}<div class='comments'><p>Nice!</p></div><footer>(c)</footer></body>")
    rows = [(1, "http://a.example/1", page("<article><h1>One &amp; all</h1><p>x  <b>y</b>\n z<p>second</article>")),
            (2, "http://a.example/2", page("<article><h1>Two</h1><p>only</p></article>", "<div class='cookie-notice'>We use cookies</div>")),
            (3, "http://b.example/", page("<div id='content'><h2>Three</h2><p>text</p><form><p>Mail</p></form></div>")),
            (4, None, None), (5, "", ""), (6, "http://a.example/6", "plain < text"), (6, "http://a.example/6", "plain < text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = sorted((r["page_id"], r["text"]) for r in extract_text(pages).collect())
    assert got == [(1, "One & all\nx y z\nsecond"), (2, "Two\nonly"), (3, "Three\ntext"), (4, ""), (5, ""), (6, "plain < text"),
                   (6, "plain < text")]


def test_elements_around_the_article_do_not_hide_it(spark):
    """Made-up pages whose frames are named after what else they hold."""
    around = "<nav><p>Menu</p></nav>{}<div class='comments'><article><p>Nice!</p></article></div><footer>(c)</footer>"
    article = "<article><h1>One</h1><p>some more text</p><figure><pre>x = 1</pre><figcaption>Code</figcaption></figure></article>"
    body = "<body class='single has-sidebar'>{}</body>"
    framed = "<body><div id='page' class='header-fixed'>{}</div></body>"
    teaser = "<div><h1>One</h1><p>some more text</p></div><div class='related'><article>Other</article></div>"
    wrapped = "<main><h1>One</h1><div class='sidebar-wrap'><article>some more text</article><aside>Ads</aside></div></main>"
    whole = "One\nsome more text\nx = 1\nCode"
    cases = [(body.format(around.format(article)), whole), (framed.format(around.format(article)), whole),
             (f"<form id='all'>{around.format(article)}</form>", whole), (body.format(teaser), "One\nsome more text"),
             (body.format(around.format(wrapped)), "One\nsome more text"),
             (framed.format("<nav>Menu</nav><div><p>some text</p></div>"), "some text"), ("<header><h1>Site</h1><nav>Menu</nav></header>", "")]
    pages = spark.createDataFrame([(i, f"http://{i}.example/", h) for i, (h, _) in enumerate(cases)], "page_id long, url string, html string")
    assert [r["text"] for r in extract_text(pages).orderBy("page_id").collect()] == [text for _, text in cases]


def test_texts_that_stay_the_same_on_a_host_are_left_out(spark):
    """Made-up pages without article elements, whose menus and notices stand in plain elements."""
    plain = ("<body><div><ul><li>Home<li>About us</ul></div>{}<div><h1>Title {}</h1><p>text {}</p><p>Summary</p></div>"
             "<div>All rights reserved</div></body>")
    kept = "<body><div>Home</div><article><h1>Title {}</h1><p>All rights reserved</p></article></body>"
    rows = [(i, "http://a.example/", plain.format("<p>Sale!</p>" * (i % 4 > 0), i, i).replace("Summary", f"Summary {i // 2}")) for i in range(8)]
    rows += [(8, "http://a.example/", kept.format(8)), (9, "http://b.example/", plain.format("", 9, 9)), (10, "http://b.example/", plain.format("", 9, 9)),
             (11, "http://b.example/", plain.format("", 9, 9))]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"Title {i}\ntext {i}\nSummary {i // 2}" for i in range(8)]
    assert got[8] == "Title 8\nAll rights reserved"
    # Copies of one page do not show what stays the same.
    assert {got[i] for i in (9, 10, 11)} == {"Home\nAbout us\nTitle 9\ntext 9\nSummary\nAll rights reserved"}


def test_vectors_of_every_length_are_compared(spark):
    """Made-up vectors of a common, a rarer and a single length; those of the last two are too few for the sample."""
    rows = [(i, [1.0, float(i % 5), 0.5]) for i in range(60)] + [(100, [1.0, 2.0]), (101, [1.0, 2.0]), (102, [2.0, 4.0]), (103, [-1.0, 0.0]), (104, [3.0])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, node string, cell int")
    sample = embedding_dedup.SAMPLE
    try:
        for embedding_dedup.SAMPLE in (sample, 2):
            got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_groups(vectors).collect()}
            assert [got[i] for i in range(100, 105)] == [(2, 100)] * 3 + [(0, 103), (0, 104)]
            assert got[0] == (11, 0) and got[6][0] >= 11
    finally:
        embedding_dedup.SAMPLE = sample
    assert embedding_groups(vectors.where("false")).isEmpty()


def test_urls_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = spark.createDataFrame([
        ("spam", "Bad.example.", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "bad.example", True, day(20)),
        ("adult", "a.example/x/", True, day(1)), ("adult", None, True, day(1))], "list string, pattern string, listed boolean, changed_at timestamp")
    asked = [("http://www.bad.example/p", 4, []), ("http://www.bad.example/p", 5, ["spam"]), ("http://bad.example", 9, ["spam"]),
             ("http://bad.example", 10, []), ("https://BAD.example:8080/?q", 25, ["spam"]), ("http://notbad.example/", 25, []),
             ("http://a.example/x/y?z", 2, ["adult"]), ("http://a.example/xy", 2, []), (None, 2, []), ("nonsense", 2, [])]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(asked)], "id int, url string, fetched_at timestamp")
    got = {r["id"]: r["lists"] for r in filter_urls(captures.union(captures), entries).collect()}
    assert [got[i] for i in range(len(asked))] == [x for _, _, x in asked]


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(40, 16))
    x = (centers[draw.integers(0, 40, 600)] + draw.normal(scale=0.25, size=(600, 16))).astype(np.float32)
    x[50:60] = x[50]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
                                    + [(None, x[50].tolist())], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in embedding_groups(vectors).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[i]["n_links"] for i in range(600)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.98 * near.sum()
    assert {got[i]["component_id"] for i in range(50, 60)} == {got[50]["component_id"]}
    assert all((got[1000 + i]["n_links"], got[1000 + i]["component_id"], got[1000 + i]["kept"]) == (0, 1000 + i, True) for i in range(7))
    assert got[None]["n_links"] == 0 and not got[None]["kept"]
