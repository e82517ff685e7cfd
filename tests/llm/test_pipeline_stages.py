"""Quality verdicts against plain Python, and every stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from corpus_pipeline import keep_good_documents, keep_one_of_each_group, mix_to_weights, tokenize
from stocknet.llm.line_quality import quality_rules

# Two more columns than documents have, one of them named like a result.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, n_tokens int"


def made_up_documents(seed=3):
    """Two hosts and rows without one; some lines stand in many documents, others twice in one."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    notices = [" ".join(word() for _ in range(n)) for n in (4, 9, 30, 70)]
    rows = []
    for i in range(150):
        lines = [" ".join(word() for _ in range(draw.randint(1, 40))) for _ in range(draw.randint(0, 5))]
        lines += [n for k, n in enumerate(notices) if draw.random() < (0.5, 0.2, 0.15, 0.04)[k]] + [""]
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines + lines[:1]), "en", draw.choice(["a", "a", "b", None]), 0, "x", 1))
    return rows + [(900, None, None, "a", None, None, None), (901, "", "en", "b", 0, "x", 1), rows[7], rows[7]]


def expected_quality(rows):
    """(words left out, verdict, remaining text) of each document."""
    key = lambda line: " ".join(re.sub("[0-9]+", "0", line.lower()).split())
    holders, members = defaultdict(set), defaultdict(set)
    for i, text, _, source, *_ in rows:
        if text is not None:
            members[source].add(i)
            for line in filter(str.split, text.split("\n")):
                holders[source, key(line)].add(i)
    often = {k: min(x) for k, x in holders.items() if len(x) > max(5, 0.05 * len(members[k[0]]))}
    for i, text, _, source, *_ in rows:
        lines = (text or "").split("\n")
        out = [line for line in lines if often.get((source, key(line)), i) != i]
        words, cut = (text or "").split(), sum(len(line.split()) for line in out)
        windows = list(zip(words, words[1:], words[2:]))
        many = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)})
        kept = len(words) - cut >= 50 and 2 * repeated <= len(words) and 2 * cut <= len(words)
        yield i, cut, kept, text if text is None else "\n".join(x for x in lines if often.get((source, key(x)), i) == i)


def test_quality_verdicts_match_plain_python(spark):
    rows = made_up_documents()
    got = quality_rules(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_recurring_words", "kept", "clean_text").collect()
    want = list(expected_quality(rows))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert any(cut and kept for _, cut, kept, _ in want) and any(cut and not kept for _, cut, kept, _ in want)


def test_stages_handle_odd_rows_and_keep_the_columns(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    good = keep_good_documents(spark, docs, "")
    assert good.schema.names == docs.schema.names
    want = sorted((i, text, len(text)) for i, _, kept, text in expected_quality(rows) if kept)
    assert sorted((r["doc_id"], r["text"], r["n_chars"]) for r in good.collect()) == want

    single = keep_one_of_each_group(spark, docs, "")
    ids = [r["doc_id"] for r in single.select("doc_id").collect()]
    wordless = {i for i, text, *_ in rows if not (text or "").split()}
    assert single.columns == docs.columns and len(ids) == len(set(ids)) and 7 in ids and wordless & set(ids) == {min(wordless)}

    mixed = mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= {r[0] for r in rows}

    coded = tokenize(spark, docs, "").collect()
    assert len(coded) == len(rows) and all(r["restored"] and r["n_tokens"] == len(r["token_ids"]) // 4 for r in coded)
    assert {r["doc_id"] for r in coded if r["n_tokens"] == 0} >= {900, 901}


def test_stages_of_no_documents_give_none(spark):
    none = spark.createDataFrame([], SCHEMA)
    for stage in (keep_good_documents, keep_one_of_each_group, mix_to_weights, tokenize):
        assert stage(spark, none, "").isEmpty(), stage.__name__
