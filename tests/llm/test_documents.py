"""Quality rules, language profiles, SimHash groups, source mixing and toxicity against plain Python on made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from stocknet.llm import language_id
from stocknet.llm.components import connected_components
from stocknet.llm.language_id import identify_language, text_vectors, train_profiles
from stocknet.llm.line_quality import quality_rules
from stocknet.llm.mixing import mix_sources
from stocknet.llm.simhash_dedup import drop_near_duplicates, fingerprint, fingerprint_links, simhash_groups
from stocknet.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, count int"


def table(spark, texts, lang="en", source="a"):
    """Documents with extra columns whose names clash with those of results."""
    rows = [(i if not isinstance(i, str) else None, t, lang, source, len(t or ""), "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Made-up texts: null, empty, blank, repeated windows, very long, copies and broken lines."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    texts = [None, "", " \t\n\x0b", "one", "one two", "a b c a b c", "x " * 70, "\n\nsame line\nsame line\n \nSame line",
             " ".join(draw.choices(words, k=30_000)), "#*$ & <a> | %", "é ü 中文 \x1c   x"]
    texts += [" ".join(draw.choices(words, k=draw.randint(3, 200))) for _ in range(40)]
    return texts + texts[5:9]


def test_word_statistics_match_plain_counts(spark):
    texts = odd_texts()
    got = {r["doc_id"]: r for r in quality_rules(table(spark, enumerate(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(covered), len(words) < 50 or 2 * len(covered) > len(words))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
        assert tuple(got[i][n] for n in names) == want, (i, text and text[:50])


def test_windows_with_like_hashes_are_no_repeats(spark):
    """The hashes of the made-up text's first and last window differ in their highest bits only."""
    text = " ".join(["a6649581 b c", *(f"w{i}" for i in range(70_000)), "a11084872 b c"])
    assert quality_rules(table(spark, [(1, text)])).first()["n_repeat_words"] == 0


def test_recurring_lines_are_taken_out_of_all_but_the_first_text(spark):
    letter = lambda i: chr(ord("a") + i)
    own = lambda i, n: " ".join(f"{letter(i)}{letter(k % 26)}{letter(k // 26)}" for k in range(n))  # digits count alike
    notice = "Subscribe to our newsletter no. {} today " + own(25, 60)
    texts = [(i, f"{own(i, 80)}\n{notice.format(i)}") for i in range(12)] + [(20, f"{own(20, 10)}\n{notice.format(3)}"),
                                                                            (21, own(21, 90)), (21, own(21, 90))]
    rows = quality_rules(table(spark, texts), max_texts=10).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows if not r["kept"]] == [20]
    assert rows[0]["n_recurring_words"] == 0 and rows[0]["clean_text"] == texts[0][1]
    assert rows[5]["clean_text"] == own(5, 80) and rows[5]["n_recurring_words"] == 67
    assert quality_rules(table(spark, texts), max_texts=20).where("kept").count() == 15


def test_recurring_lines_are_judged_by_their_share_of_a_host(spark):
    """Made-up hosts of 48 and 240 texts; a notice stands in every eighth text, a saying in every thirtieth."""
    letters = lambda i: "".join(chr(ord("a") + int(x)) for x in str(i))
    own = lambda i: " ".join(f"{letters(i)}x{letters(k)}" for k in range(60))
    text = lambda i: "\n".join([own(i)] + ["All rights reserved"] * (i % 8 == 0) + ["Well begun is half done"] * (i % 30 == 0))
    small, large = table(spark, [(i, text(i)) for i in range(48)], source="s"), table(spark, [(i, text(i)) for i in range(240)], source="l")
    rows = quality_rules(small.withColumn("doc_id", F.col("doc_id") + 1000).union(large)).collect()
    assert len(rows) == 288 and all(r["kept"] for r in rows)
    for r in rows:
        i = r["doc_id"] % 1000
        assert r["n_recurring_words"] == (3 if i % 8 == 0 and i else 0), r["doc_id"]
        assert ("All rights reserved" in r["clean_text"]) == (i == 0) and ("Well begun" in r["clean_text"]) == (i % 30 == 0)


def test_copies_of_a_page_count_as_documents(spark):
    """Made-up host on which one page stands 20 times."""
    own = lambda name: " ".join(f"{name}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60))
    rows = quality_rules(table(spark, [(i, own("copy")) for i in range(20)] + [(30 + i, own("q" * (i + 1))) for i in range(20)])).collect()
    assert sorted(r["doc_id"] for r in rows if r["kept"]) == [0, *range(30, 50)]


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ver", "en"], "cc": ["слово", "мир", "да", "нет"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 -- 3", None), (92, "", "bb")], "doc_id long, text string, lang string")
    profiles = train_profiles(docs.where("doc_id < 45 OR doc_id >= 90"))
    got = {r["doc_id"]: r for r in identify_language(docs, profiles).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 < got[i]["lang_score"] <= 1 for i, _, lang in rows)
    assert all((got[i]["lang_pred"], got[i]["lang_score"]) == ("und", 0) for i in (90, 91, 92))
    assert identify_language(docs, train_profiles(docs.where("false"))).where("lang_pred != 'und'").isEmpty()


def test_long_texts_give_the_same_vector_in_bounded_memory(monkeypatch):
    """A made-up text of 3 million different-looking CJK letters."""
    draw = np.random.default_rng(1)
    text = draw.integers(0x4E00, 0x9FA5, 3_000_000).astype("<u4").tobytes().decode("utf-32-le")
    tracemalloc.start()
    vector = text_vectors([text, "one two"])
    assert tracemalloc.get_traced_memory()[1] < 1e9 and np.any(vector[0])
    tracemalloc.stop()
    want = text_vectors([text[:3_000], "one two"])
    monkeypatch.setattr(language_id, "_BLOCK_TRIGRAMS", 100)
    assert (text_vectors([text[:3_000], "one two"]) == want).all() and (vector[1] == want[1]).all()


def test_texts_stay_where_no_language_is_known(spark):
    docs = table(spark, [(1, "some words"), (2, "слово"), (3, "12 -- 3"), (4, ""), (5, None)], lang=None)
    rows = keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"]) for r in rows] == [(1, None), (2, None)]


def brute_groups(prints, max_bits=3):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("node_rows", [20_000, 4])
def test_trie_join_links_all_near_fingerprints(spark, node_rows):
    draw = random.Random(2)
    prints = {0, -1}
    for _ in range(12):
        center = draw.getrandbits(64) - 2**63
        for _ in range(12):
            value = center & (2**64 - 1)
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                value ^= 1 << bit
            prints.add(value - 2**64 if value >= 2**63 else value)
    prints = sorted(prints)
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(fingerprint_links(nodes, 3, node_rows)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == brute_groups(prints)


def test_near_duplicates_keep_one_of_each_group(spark):
    texts = odd_texts()
    docs = table(spark, [*enumerate(texts), (3, texts[3]), ("none", texts[3])])
    got = simhash_groups(docs)
    assert got.count() == len(texts) + 2
    groups = {r["doc_id"]: r for r in got.where("doc_id IS NOT NULL").collect()}
    prints = [fingerprint(t) for t in texts]
    label = brute_groups(prints)
    assert [groups[i]["component_id"] for i in range(len(texts))] == label
    assert groups[8]["fingerprint"] == f"{prints[8] & (2**64 - 1):016x}" and groups[0]["fingerprint"] == "0" * 16
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id IS NOT NULL").collect()) == sorted(set(label))


def test_mix_moves_shortages_to_siblings_first(spark):
    # Tokens by leaf: (web, en) 100, (web, de) 10, (books, en) 100; one token per row.
    leaves = [("web", "en", 100), ("web", "de", 10), ("books", "en", 100)]
    rows = [(i * 1000 + k, "word", d, lang) for i, (d, lang, n) in enumerate(leaves) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string")
    levels = {"domain": "domain", "lang": "lang"}
    tokens = lambda **k: {(r["domain"], r["lang"]): r["n"] for r in mix_sources(docs, levels, **k).groupBy("domain", "lang")
                          .agg(F.sum("copies").alias("n")).collect()}
    # German gives two epochs (20 of its 50 tokens); English web text, not books, makes up for it.
    assert tokens(target=200, max_epochs=2) == {("web", "en"): 80, ("web", "de"): 20, ("books", "en"): 100}
    assert tokens(target=120, max_epochs=1, weights={("books",): 2.0, ("web", "de"): 0.0}) == {("web", "en"): 40, ("books", "en"): 80}
    # What is left out adds nothing to its parent's capacity.
    assert tokens(target=100, max_epochs=1, weights={("web", "en"): 0.0}) == {("web", "de"): 10, ("books", "en"): 90}
    assert tokens(target=10_000, max_epochs=3) == {("web", "en"): 300, ("web", "de"): 30, ("books", "en"): 300}
    assert mix_sources(docs.where("false"), levels).isEmpty()


def test_toxicity_is_learnt_and_null_texts_are_clean(spark):
    """Made-up insults among made-up words."""
    draw = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnr"]
    text = lambda bad: " ".join(draw.choices(words, k=40) + ["grumbler" * bad] + draw.choices(words, k=draw.randint(0, 40)))
    rows = [(i, text(i % 4 == 0), "en" if i % 3 else None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    right = np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)])
    assert right >= 0.95 and got[900] < 0.5 and got[901] < 0.5
    empty = train_toxicity(docs, labels.where("false"))
    assert pd.Series(r["toxicity"] for r in score_toxicity(docs, empty).collect()).max() < 0.5
