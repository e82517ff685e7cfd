"""Quality rules: word statistics of each document and lines that recur across a host's documents.

Menus, notices and licence lines recur on a host; prose does not. Lines are
normalised and hashed, the distinct documents that hold each are counted per
host, and lines in more than a share of them are taken out of all documents but the first
that holds them. Documents with too little left are rejected. Only built-in
column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Share of a host's distinct documents that may hold the same line, and how many may on any host, however small.
MAX_TEXT_SHARE, MAX_TEXTS = 0.05, 5
#: Words that a document must have, before and after recurring lines are taken out.
MIN_WORDS = 50
#: Share of a document's words that repeated three-word windows, or recurring lines, may cover.
MAX_SHARE = 0.5
#: Columns of the results; the input's columns of these names are replaced.
ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_recurring_words",
         "kept"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def _doc_key(host: str) -> Column:
    """Equal for rows of one host that repeat doc_id and text, so that they count once and share their results."""
    return F.xxhash64(F.col(host), F.col("doc_id"), F.col("text"))


def _host_key(host: str) -> Column:
    return F.xxhash64(F.col(host))


def line_key(host: Column, line: Column) -> Column:
    """Hash of a host's line without regard to letter case, digits' values and white space."""
    plain = F.regexp_replace(F.lower(line), r"[0-9]+", "0")
    return F.xxhash64(host, F.trim(F.regexp_replace(plain, BLANKS, " ")))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more among ``words``.

    Window hashes are sorted with their positions in the low bits; equal
    neighbours may be repeated. Those few are sorted by their words, as the
    hashes of long texts are short. The positions give the words that they cover.
    """
    left, right = (lambda x, n, name=name: F.call_function(name, x, n) for name in ("shiftleft", "shiftrightunsigned"))
    bits = F.length(F.bin(F.size(words)))

    def covered(n: Column) -> Column:
        windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda word, i: left(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), n).bitwiseOR(i))
        same = lambda x, other: F.coalesce(right(x, n) == right(other, n), F.lit(False))
        repeated = lambda all_: F.filter(all_, lambda x, i: same(x, F.get(all_, i + 1)) | same(x, F.get(all_, i - 1)))
        likely = F.transform(_bound(F.sort_array(windows), repeated), lambda x: x.bitwiseAND(left(F.lit(1).cast("long"), n) - 1))
        spelled = F.transform(likely, lambda at: F.struct(
            F.slice(words, at.cast("int") + 1, F.lit(3)).alias("window"), at.alias("at")))
        equal = lambda x, other: F.coalesce(x["window"] == other["window"], F.lit(False))
        certain = lambda all_: F.filter(all_, lambda x, i: equal(x, F.get(all_, i + 1)) | equal(x, F.get(all_, i - 1)))
        places = F.sort_array(F.transform(_bound(F.sort_array(spelled), certain), lambda x: x["at"]))
        return _bound(places, lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return _bound(bits, covered)


def word_statistics(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to ``docs``.

    A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _bound(_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeat_words(words).alias("n_repeat_words")))
    return docs.withColumn("__words", of_words).select(
        *docs.columns, "__words.n_words", "__words.word_chars",
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        "__words.n_repeat_words")


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """Every line with a word, as (host_key, doc_key, doc_id, place, line, words)."""
    found = F.transform(F.split("text", "\n"), lambda line: F.struct(line_key(F.col(host), line).alias("line"),
                                                                     F.size(_words(line)).alias("words")))
    return (docs.where("text IS NOT NULL")
            .select(_host_key(host).alias("host_key"), _doc_key(host).alias("doc_key"), "doc_id",
                    F.posexplode(found).alias("place", "found"))
            .select("host_key", "doc_key", "doc_id", "place", "found.line", "found.words").where("words > 0"))


def recurring_lines(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS,
                    max_text_share: float = MAX_TEXT_SHARE) -> DataFrame:
    """Lines (hashed with their host) that recur: more distinct documents hold them than the host's limit.

    The limit is ``max_text_share`` of the host's distinct documents, but at least
    ``max_texts``, so that a larger table of the same kind is judged alike.
    Copies of a text under other doc_ids count too. ``keeper`` is the document
    that keeps the line: the one with the smallest doc_id.
    """
    holders = _lines(docs, host).groupBy("line", "doc_key").agg(F.min("doc_id").alias("doc_id"), F.min("host_key").alias("host_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key"))
    shared = (holders.groupBy("line").agg(F.count("*").alias("n_docs"), first.alias("first"), F.min("host_key").alias("host_key"))
              .where(F.col("n_docs") > max_texts))
    hosts = (docs.where("text IS NOT NULL").groupBy(_host_key(host).alias("host_key"))
             .agg(F.count_distinct(_doc_key(host)).alias("host_docs")))
    return (shared.join(hosts, "host_key").where(F.col("n_docs") > max_text_share * F.col("host_docs"))
            .select("host_key", "line", "n_docs", F.col("first.doc_key").alias("keeper")))


def _cut(host: str) -> Column:
    """A text without the lines ``__recurring`` of its host that other documents keep: ``rest`` and the ``words`` taken out."""
    taken = F.transform(F.filter("__recurring", lambda x: x["keeper"] != _doc_key(host)), lambda x: x["line"])

    def split(taken: Column) -> Column:
        lines = F.transform(F.split("text", "\n"), lambda line: F.struct(
            line.alias("line"), F.array_contains(taken, line_key(F.col(host), line)).alias("out")))
        return _bound(lines, lambda all_: F.struct(
            F.array_join(F.transform(F.filter(all_, lambda x: ~x["out"]), lambda x: x["line"]), "\n").alias("rest"),
            F.aggregate(F.filter(all_, lambda x: x["out"]), F.lit(0).cast("long"),
                        lambda total, x: total + F.size(_words(x["line"]))).alias("words")))

    return _bound(taken, split)


def quality_rules(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS, min_words: int = MIN_WORDS,
                  max_share: float = MAX_SHARE, max_text_share: float = MAX_TEXT_SHARE) -> DataFrame:
    """``docs`` with word statistics, ``base_failed``, ``n_recurring_words``, ``kept`` and ``clean_text``.

    ``docs`` needs doc_id, text and the ``host`` column; its columns of the same
    names as results are replaced. ``base_failed``: fewer than ``min_words``
    words, or repeated windows over more than ``max_share`` of them. ``kept`` is
    false for those, and where recurring lines leave fewer than ``min_words``
    words or cover more than ``max_share``; see ``recurring_lines`` for
    ``max_texts`` and ``max_text_share``. ``clean_text`` is the text without
    recurring lines. Null and empty texts fail; a null host is a host of its
    own; repeated rows get equal results; no rows give no rows.
    """
    docs = docs.drop(*ADDED, "clean_text")
    # One row for each host with such lines: lines in over a share of its documents are few, however many documents it has.
    hosts = stored(recurring_lines(docs, host, max_texts, max_text_share).groupBy(F.col("host_key").alias("__host"))
                   .agg(F.collect_list(F.struct("line", "keeper")).alias("__recurring")), "recurring-lines")
    marked = (word_statistics(docs).withColumn("__key", _host_key(host)).join(hosts, F.col("__key") == F.col("__host"), "left")
              .withColumn("__cut", F.when(F.col("__recurring").isNotNull(), _cut(host))))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_share * F.col("n_words"))
    judged = marked.withColumns({
        "base_failed": base_failed, "n_recurring_words": F.coalesce("__cut.words", F.lit(0).cast("long")),
        "clean_text": F.coalesce("__cut.rest", "text")})
    depleted = ((F.col("n_words") - F.col("n_recurring_words") < min_words)
                | (F.col("n_recurring_words") > max_share * F.col("n_words")))
    return judged.withColumn("kept", ~(F.col("base_failed") | depleted)).drop("__key", "__host", "__recurring", "__cut")
