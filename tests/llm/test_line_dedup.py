"""Removal of common lines against plain Python on made-up texts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from stocknet.llm.line_dedup import drop_common_lines

SCHEMA = "doc_id long, text string, n_lines string, a int, place int, __other int"
BLANKS = " \t\n\x0b\x0c\r"


def plain(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(docs, min_docs, min_chars):
    held = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(plain(line)) >= min_chars:
                held[plain(line)].add(doc_id if doc_id is not None else text)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[plain(x)]) < min_docs]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("min_docs, min_chars", [(3, 1), (3, 12), (4, 1)])
def test_lines_of_many_documents_go_from_all_of_them(spark, min_docs, min_chars):
    notice = ["Terms apply", "  terms APPLY\t", "TERMS apply\r"]
    texts = [f"own {i}\n{notice[i % 3]}\n\nÄpfel {'É' if i % 2 else 'é'}" for i in range(6)]
    texts += [None, "", "\n", " \t", "\n\n\nown 1\n", "terms apply " * 3, "\x1cTerms apply", "\n".join(f"line {i % 7}" for i in range(5_000))]
    docs = [*enumerate(texts), (5, texts[5]), (None, texts[0]), (None, "other\nown 0"), (None, "line 3\nown 0")]
    rows = drop_common_lines(spark.createDataFrame([(*d, "x", 1, 2, 3) for d in docs], SCHEMA), min_docs, min_chars)
    assert {"a", "place", "__other"} < set(rows.columns)
    key = lambda row: tuple(str(x) for x in row)
    got = [(r["doc_id"], r["n_lines"], r["n_dropped"], r["clean_text"]) for r in rows.collect()]
    assert sorted(got, key=key) == sorted(expected(docs, min_docs, min_chars), key=key)


def test_repeats_within_a_document_do_not_make_a_line_common(spark):
    docs = spark.createDataFrame([(1, "a\na\na\nb"), (1, "a\na\na\nb"), (2, "a")], "doc_id long, text string")
    assert {r["clean_text"] for r in drop_common_lines(docs, 3).collect()} == {"a\na\na\nb", "a"}


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
