"""Ranked search against scoring every document; the texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from spindex.llm import ranked
from spindex.llm.ranked import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def score_all(docs, queries, k):
    counts = {doc: Counter(terms(text)) for doc, text in docs if terms(text)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in asked.items():
        scores = []
        for doc, held in counts.items():
            length = 10 + 90 * held.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * held[w] // (1000 * held[w] + 8 * length))
                        for w in words if held[w])
            scores += [(-score, doc)] if score > 0 else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("segment, block", [(1 << 20, 1 << 20), (300, 40)])
def test_equals_scoring_every_document(spark, monkeypatch, segment, block):
    """With one segment and block of queries, and with many; with ties, copies, odd characters, null and empty texts."""
    monkeypatch.setattr(ranked, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranked, "BLOCK_TERMS", block)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["Été", "été", "ÀB", "don't", "x_y", "日本", "A-b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(600)]
    docs += [(1000 + i, docs[i][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .,! "), (2003, "w1 " * 20_000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(25)]
    queries += [queries[0], (3, "w2 other"), (None, "w3"), (90, None), (91, ""), (92, "unheard-of")]
    docs_table = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, term string, n int").repartition(5)
    got = [tuple(r) for r in ranked_search(docs_table, spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()]
    assert len(got) == len(set(got)) and set(got) == score_all(docs, queries, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.where("false"), items).collect() == []
    assert ranked_search(docs, items.where("false")).collect() == []
