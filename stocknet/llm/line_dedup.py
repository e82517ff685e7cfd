"""Removal of lines that many documents share.

Every line is exploded with its place and hashed by its plain form. Lines whose
hash stands in too many distinct documents go, wherever they stand; the others
are put together again by place. Texts take part in one join at most, all other
steps handle hashes and places only.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocknet.llm.storage import stored

#: Distinct documents from which on a line is common, and characters that its plain form has at least.
MIN_DOCS, MIN_CHARS = 10, 1
#: White space at the ends of lines that does not tell them apart.
BLANKS = " \t\n\x0b\x0c\r"
ADDED = ["n_lines", "n_dropped", "clean_text"]


def plain_line(line: Column) -> Column:
    """The line without white space at both ends, with A-Z in lower case and all other letters as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line that is long enough, as (doc_id, text_key, place, a, b) with two independent hashes of its plain form."""
    lines = docs.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    plain = lines.select("doc_id", "text_key", "place", plain_line(F.col("line")).alias("plain")).where(F.length("plain") >= min_chars)
    return plain.select("doc_id", "text_key", "place", F.xxhash64("plain").alias("a"), F.xxhash64(F.lit(1), "plain").alias("b"))


def common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Hashes (a, b) of the lines that ``min_docs`` distinct documents hold, and in how many they stand.

    Documents are told apart by doc_id, those without one by their text. A
    line that a third of all documents hold is counted in parts before its
    counts meet.
    """
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text_key")).alias("unnamed")
    return (_line_keys(docs, min_chars).select("a", "b", "doc_id", unnamed).distinct()
            .groupBy("a", "b").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs))


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_lines``, ``n_dropped`` and ``clean_text``.

    Lines whose plain form has at least ``min_chars`` characters and stands in
    at least ``min_docs`` documents are left out of every document. Null and
    empty texts are one empty line. Repeated rows count as one document and get
    equal results; no rows give no rows. Columns with the results' names are
    replaced, all others stay.
    """
    docs = docs.drop(*ADDED)
    common = stored(common_lines(docs, min_docs, min_chars).select("a", "b"), "common-lines")
    dropped = stored(_line_keys(docs, min_chars).join(common, ["a", "b"])
                     .groupBy(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__text_key"))
                     .agg(F.collect_set("place").alias("__places")), "dropped-lines")
    marked = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(docs["text"]) == F.col("__text_key")), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    # An array of one value binds it, so that the text is split once and not for each line.
    rest = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__places"), lambda place: F.get(lines, place)), "\n"))[0]
    return marked.withColumns({
        "n_lines": F.size(F.split(text, "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size("__places"), F.lit(0)).cast("long"),
        "clean_text": F.when(F.col("__places").isNull(), text).otherwise(rest),
    }).drop("__doc", "__text_key", "__places")
