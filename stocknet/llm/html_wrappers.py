"""Main text of web pages through wrappers inferred from each host's pages.

A page is reduced to its shape: block tags and texts. Texts that stand on most
pages of a host are told apart, all others are alike. Repeated blocks are folded
into groups, then the shapes of one host are aligned one after another: where
tags differ, a block becomes optional or repeated, and where texts differ, the
place becomes a slot. The result is a regular expression without alternatives
that generates the host's pages. Matched against a page, it gives the texts in
slots; what it spells out is the host's template and is left out. Menus, forms,
comments and the like are known by their own elements. Pages that mark their
article give all of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

#: Elements whose content is no text: up to their end tag, or as a whole with elements of their own.
RAW = "script|style|textarea|title|iframe|noembed|noframes|xmp"
HIDDEN = frozenset("svg template noscript canvas".split())
#: Elements that begin and end a block; all others, unknown ones too, are part of the text around them.
BLOCK = frozenset("address article aside blockquote body button caption center col colgroup dd details dialog dir div dl dt fieldset "
                  "figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu "
                  "nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split())
#: Elements whose end tag may be missing, and those without content.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option html head body".split())
EMPTY = frozenset("col hr".split())
#: Elements that surround an article, and those that hold it.
AROUND = frozenset("nav header footer aside form button select dialog menu search".split())
ARTICLE = frozenset("article main".split())
#: A class, id or role surrounds an article if all of its words are among these, one of the first at least.
AROUND_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
PLACE_WORDS = frozenset("area bar block bottom box button buttons container form global inner item items left links list main page "
                        "posts primary right secondary section site slot thread top unit wrapper".split())
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>)))?+"""
#: Comments, elements of raw text (1), and tags: a slash (2), the name (3) and the attributes (4).
TOKEN = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<({RAW})(?=[\s/>])(?:[\s/]++|{_ATTRIBUTE})*+>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
                   rf"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)", re.S | re.I)
HINT = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: The longest repeated group, in blocks, and how alike shapes of one wrapper must be.
GROUP_BLOCKS, ALIKE = 12, 0.5
TEXT = r"(?:[#*]|\{[0-9a-f]+\})"
REPEATED = regex.compile(rf"((?:<[^<>]*>{TEXT}*){{1,{GROUP_BLOCKS}}}?)\1+")
ITEM = regex.compile(rf"\((?:[^()]|(?R))*\)[+?]|<[^<>]*>|{TEXT}")
#: A text is template if more than this share of a host's distinct pages hold it, and at least so many.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 3


def _tag(name: str, attributes: str) -> str:
    """A block tag with its part in the page: ``!`` surrounds, ``=`` holds an article.

    What html and body are called tells of the whole page.
    """
    if name in ("html", "body"):
        return f"<{name}>"
    hints = [re.findall(r"[a-z0-9]+", word) for m in HINT.finditer(attributes) for word in (m[2] or m[3] or m[4] or "").lower().split()]
    around = any(AROUND_WORDS.intersection(words) and AROUND_WORDS.union(PLACE_WORDS).issuperset(words) for words in hints)
    if name in AROUND or around and name not in ARTICLE:
        return f"<{name}!>"
    return f"<{name}=>" if name in ARTICLE or any(len(words) == 1 and words[0] in ARTICLE for words in hints) else f"<{name}>"


class _Element(NamedTuple):
    name: str
    around: bool
    article: bool
    at: int


def _follow(path: list[_Element], token: str, at: int = 0) -> None:
    """Brings the open elements up to date with a tag of a shape, the ``at``-th of its tokens."""
    if token.startswith("</"):
        names = [x.name for x in path]
        if token[2:-1] in names:
            del path[len(names) - 1 - names[::-1].index(token[2:-1]):]
        return
    name = token[1:-1].rstrip("!=")
    while path and path[-1].name in LOOSE and (path[-1].name == name or name not in LOOSE and path[-1].name == "p"):
        path.pop()
    inside = any(x.article for x in path)
    path.append(_Element(name, token[-2] == "!" and not (name == "header" and inside), token[-2] == "=", at))


def _place_texts(shape: list[str], blocks: list[str]) -> None:
    """Marks texts in articles as ``%`` and those in surroundings as ``@``; others stay ``#``.

    Elements that contain the page's article do not count as surroundings.

    The article is the element of that kind with most text, unless more text stands outside
    of articles and surroundings. Where all text is surrounded and there is no
    article element, elements with surroundings of their own are frames.
    """
    path: list[_Element] = []
    held, frames, frames_of, kinds = Counter(), set(), {}, {}
    sizes = map(len, blocks)
    for at, token in enumerate(shape):
        if token not in "#%@":
            _follow(path, token, at)
            if token[-2] == "=":
                frames_of[at] = [x.at for x in path if x.around]
            continue
        size, around = next(sizes), [k for k, x in enumerate(path) if x.around]
        kinds[at] = "@" if around else "%" if any(x.article for x in path) else "#"
        articles = [x.at for x in path[around[-1] + 1 if around else 0:] if x.article]
        for article in articles or ([] if around else [None]):
            held[article] += size
        if len(around) > 1 and path[around[0]].name not in AROUND - {"form"}:
            frames.add(path[around[0]].at)
    found = frames_of.get(max(held, key=held.get), []) if held else frames
    for at in found:
        shape[at] = shape[at].replace("!", "")
    if found:
        return _place_texts(shape, blocks)
    for at, kind in kinds.items():
        shape[at] = kind


def _end_of_hidden(html: str, name: str, at: int) -> int:
    """Where an element without text that began before ``at`` ends; at once if it has no end tag."""
    depth = 1
    for tag in re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>", re.I).finditer(html, at):
        depth += -1 if tag[1] else not tag[0].endswith("/>")
        if not depth:
            return tag.end()
    return at


def page_shape(html: str) -> tuple[str, list[str], str]:
    """The shape of a page with ``#`` for each text block, the blocks' texts, and where each stands.

    That is ``%`` in an article, ``@`` in surroundings and ``#`` outside of both.
    """
    marked, blocks, text, at = [], [], [], 0

    def close() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            marked.append("#")
            blocks.append(block)
        text.clear()

    for token in TOKEN.finditer(html):
        if token.start() < at:
            continue
        text.append(html[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            text.append(" ")
        if name in HIDDEN and not token[2] and not token[0].endswith("/>"):
            at = _end_of_hidden(html, name, at)
        if name not in BLOCK:
            continue
        close()
        if name in EMPTY:
            continue
        marked.append(f"</{name}>" if token[2] else _tag(name, token[4]))
    text.append(html[at:])
    close()
    _place_texts(marked, blocks)
    places = "".join(x for x in marked if x in "#%@")
    shape = ("#" if x in "#%@" else re.sub("[!=]>", ">", x) for x in marked if x[1:2] != "/" or x[2:-1] not in LOOSE)
    return "".join(shape), blocks, places


def text_keys(blocks: list[str]) -> list[int]:
    """Hashes by which the texts of a host's pages are compared."""
    return [int.from_bytes(blake2b(x.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True) for x in blocks]


def mark_template(shape: str, texts: Iterable[int], template: Collection[int]) -> str:
    """The shape with the texts that most of the host's pages hold spelled out by their hashes."""
    known = iter(texts)
    return re.sub("#", lambda m: f"{{{int(x) & 2**64 - 1:x}}}" if (x := next(known)) in template else "#", shape) if len(template) else shape


def fold(shape: str) -> list[str]:
    """Items of a shape or wrapper, repeated blocks folded into ``(...)+``."""
    return ITEM.findall(REPEATED.sub(lambda m: f"({m[1]})+", shape))


def _grouped(items: list[str], groups: list[list[str]]) -> list[str]:
    """``items`` with single occurrences of the other side's repeated or optional blocks as such."""
    for group in groups:
        body, at = ITEM.findall(group[0][1:-2]), 0
        while at <= len(items) - len(body):
            if items[at:at + len(body)] == body:
                items = [*items[:at], group[0], *items[at + len(body):]]
            at += 1
    return items


def align(wrapper: list[str], sample: list[str]) -> list[str]:
    """The wrapper that generates what ``wrapper`` and ``sample`` do.

    Texts that differ become a slot for any text (``*``), other mismatches become optional.
    """
    groups = lambda items: [[x] for x in dict.fromkeys(items) if x[0] == "("]
    wrapper, sample = _grouped(wrapper, groups(sample)), _grouped(sample, groups(wrapper))
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, sample, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += wrapper[a:b]
            continue
        both = wrapper[a:b] + sample[c:d]
        if b - a == d - c and all(x[0] in "#*{" for x in both):
            merged += ["*"] * (b - a)
            continue
        for part in (wrapper[a:b], sample[c:d]):
            if part:
                merged.append(part[0] if len(part) == 1 and part[0].endswith(")?") else f"({''.join(part)})?")
    return merged


def add_shape(wrappers: list[str], shape: str) -> list[str]:
    """A host's wrappers after one more shape; one that is like none of them starts another."""
    sample = fold(shape)
    for k, wrapper in enumerate(wrappers):
        if wrapper == "".join(sample):
            return wrappers
        items = ITEM.findall(wrapper)
        if SequenceMatcher(None, items, sample, autojunk=False).ratio() >= ALIKE:
            return [*wrappers[:k], "".join(align(items, sample)), *wrappers[k + 1:]]
    return [*wrappers, "".join(sample)]


def slot_pattern(wrapper: str) -> regex.Pattern:
    """The wrapper as a pattern whose group ``slot`` catches the texts that it does not spell out.

    Groups never give back what they matched, so that matching takes time in proportion to the page.
    """
    parts = {"(": "(?:", ")+": ")++", ")?": ")?+", "#": "(?P<slot>#)", "*": rf"(?P<slot>{TEXT})"}
    return regex.compile(re.sub(r"\(|\)[+?]|[#*]|\{[0-9a-f]+\}", lambda m: parts.get(m[0]) or re.escape(m[0]), wrapper))


class _Reader:
    """Article blocks of pages by their host's wrappers; remembers patterns and shapes."""

    def __init__(self) -> None:
        self.patterns: dict[str, regex.Pattern] = {}
        self.slots: dict[tuple, frozenset[int]] = {}

    def _match(self, wrapper: str, shape: str) -> regex.Match | None:
        if wrapper not in self.patterns:
            self.patterns[wrapper] = slot_pattern(wrapper)
        return self.patterns[wrapper].fullmatch(shape)

    def _slots(self, wrappers: tuple[str, ...], shape: str) -> frozenset[int]:
        """Numbers of the texts in slots; a page that no wrapper generates is its own wrapper."""
        if (wrappers, shape) not in self.slots:
            if len(self.slots) > 50_000:
                self.slots.clear()
                self.patterns.clear()
            match = next((m for w in wrappers if (m := self._match(w, shape))), None) or slot_pattern(shape).fullmatch(shape)
            starts = set(match.starts("slot")) if "slot" in match.re.groupindex else set()
            self.slots[wrappers, shape] = frozenset(k for k, m in enumerate(re.finditer(TEXT, shape)) if m.start() in starts)
        return self.slots[wrappers, shape]

    def text(self, html: str | None, wrappers: tuple[str, ...], template: frozenset[int]) -> str:
        shape, blocks, places = page_shape(html or "")
        if "%" in places:
            return "\n".join(block for block, place in zip(blocks, places) if place == "%")
        slots = self._slots(wrappers, mark_template(shape, text_keys(blocks) if template else (), template))
        return "\n".join(block for k, (block, place) in enumerate(zip(blocks, places)) if place == "#" and k in slots)


def host(url: Column) -> Column:
    """Host of a URL in lower case, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _shapes(pages: DataFrame) -> DataFrame:
    """Shape and text hashes of every page that has any, as (host, shape, texts)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, shape, text_keys(blocks)) for name, html in zip(batch["host"], batch["html"])
                     for shape, blocks, _ in [page_shape(html or "")] if shape]
            yield pd.DataFrame(found, columns=["host", "shape", "texts"], dtype=object)

    return pages.select(host(F.col("url")).alias("host"), "html").mapInPandas(read, "host string, shape string, texts array<long>")


def template_texts(shapes: DataFrame) -> DataFrame:
    """Hashes of the texts that most distinct pages of a host hold, as (host, template); copies of a page count once.

    More than half of the pages hold each, so a host has at most twice as many as a page has on average.
    """
    distinct = shapes.select("host", F.xxhash64("texts").alias("page"), F.array_distinct("texts").alias("texts"))
    distinct = distinct.dropDuplicates(["host", "page"])
    total = distinct.groupBy("host").agg(F.count("*").alias("pages"))
    held = (distinct.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n"))
            .where(F.col("n") >= TEMPLATE_PAGES))
    return (held.join(total, "host").where(F.col("n") > TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("text").alias("template")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Wrappers and template texts of every host of ``pages`` (url, html), as (host, wrappers, template).

    Every task aligns the pages it reads and hands on one short list per host;
    those are aligned in turn, so no host's pages ever meet in one place.
    """

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts: dict[str, list[str]] = {}
        seen: set[tuple[str, str]] = set()
        for batch in batches:
            for name, found in zip(batch["host"], batch["wrappers"]):
                for shape in found:
                    if (name, shape) not in seen:
                        seen.add((name, shape))
                        hosts[name] = add_shape(hosts.get(name, []), shape)
        yield pd.DataFrame({"host": list(hosts), "wrappers": list(hosts.values())}, dtype=object)

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return aligned(pd.DataFrame({"host": batch["host"], "wrappers": [
            [mark_template(shape, texts, set(template) if template is not None else ())]
            for shape, texts, template in zip(batch["shape"], batch["texts"], batch["template"])]}) for batch in batches)

    schema = "host string, wrappers array<string>"
    shapes = stored(_shapes(pages), "page-shapes")
    templates = stored(template_texts(shapes), "templates")
    parts = shapes.join(templates, "host", "left").select("host", "shape", "texts", "template").mapInPandas(marked, schema)
    wrappers = parts.repartition("host").sortWithinPartitions("host", "wrappers").mapInPandas(aligned, schema)
    return wrappers.join(templates, "host", "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text``: the article's blocks, one per line.

    Character references are decoded and white space inside a block is one
    space. A page without article element gives all text outside of menus,
    headers, notices and the like that stands in a slot of its host's wrapper:
    not what is the same on most pages (on three at least) wherever it stands.
    Repeated rows get equal results and count once. Null and empty pages, and pages without
    text, give an empty text; no pages give no rows. A page whose URL is null or has no host is read
    with the wrapper of all such pages. A column ``text`` is replaced.
    """
    wrappers = stored(infer_wrappers(pages), "wrappers").withColumnsRenamed({"host": "__host", "wrappers": "__wrappers", "template": "__template"})
    reader = _Reader()

    @F.pandas_udf("string")
    def article(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([reader.text(html, tuple(w) if w is not None else (), frozenset(t) if t is not None else frozenset())
                             for html, w, t in zip(*columns)], dtype=object)

    named = pages.drop("text").withColumn("__host", host(F.col("url")))
    return (named.join(wrappers, "__host", "left").withColumn("text", article("html", "__wrappers", "__template"))
            .drop("__host", "__wrappers", "__template"))
