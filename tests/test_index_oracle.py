"""End-to-end checks of the index and phrase-search jobs against a plain-Python analyzer.

The Python side re-implements the analysis from its written rules (Python ``re``
with the readable tokenizer rules, ``str.isalpha`` for letters, the test suite's
own Porter stemmer, stop words read with pandas) and builds the index and the
phrase matches by brute force over the smallest tables and over their small copy
with nulls, repeated rows and repeated keys. Nothing on that side
uses Spark or the library.
"""

import os

import pandas as pd
import pytest

from python_analyzer import py_index, py_phrase_hits, py_read_stops, py_terms
from spindex.plans import  search_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    """The smallest tables, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(folder):
    def read(name):
        return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    stops = py_read_stops(read("stop_words"))
    return {name: read(name) for name in ("text_files", "documents", "query_batches", "benchmark")}, stops


@pytest.fixture(scope="module")
def file_seqs(tables):
    t, stops = tables
    tf = t["text_files"].drop_duplicates("path")
    return py_index(zip(tf.path, tf.content), stops)


@pytest.fixture(scope="module")
def doc_seqs(tables):
    t, stops = tables
    d = t["documents"]
    return py_index(zip(d.doc_id.astype(int), d.text), stops)


@pytest.fixture(scope="module")
def query_phrases(tables):
    t, stops = tables
    qb = t["query_batches"].drop_duplicates(["batch_id", "line_no"])
    return [((int(b), int(n)), py_terms("" if line is None else line, stops))
            for b, n, line in zip(qb.batch_id, qb.line_no, qb.line)]


def test_query_phrase_terms_equal_python_analysis(spark, folder, query_phrases):
    want = {(*key, i, term) for key, terms in query_phrases for i, term in enumerate(terms)}
    got = [(r.batch_id, r.line_no, r.q_off, r.term) for r in search_jobs.query_phrase_terms(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_search_phrase_equals_python_sliding_window(spark, folder, file_seqs, query_phrases):
    want = py_phrase_hits(query_phrases, file_seqs)
    got = [(r.batch_id, r.line_no, r.doc_id, r.pos) for r in search_jobs.search_phrase(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_phrase_hit_counts_equal_python_counts(spark, folder, file_seqs, query_phrases):
    hits = py_phrase_hits(query_phrases, file_seqs)
    want = {}
    for key, terms in query_phrases:
        mine = [h for h in hits if h[:2] == key]
        want[key] = (len(terms), len(mine), len({h[2] for h in mine}))
    got = {(r.batch_id, r.line_no): (r.n_terms, r.n_hits, r.n_docs)
           for r in search_jobs.phrase_hit_counts(spark, folder).collect()}
    assert got == want


def test_document_searches_equal_python_sliding_window(spark, folder, tables, doc_seqs, query_phrases):
    want = py_phrase_hits(query_phrases, doc_seqs)
    got = [(r.batch_id, r.line_no, r.doc_id, r.pos)
           for r in search_jobs.search_phrase_documents(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    t, stops = tables
    bench = t["benchmark"].drop_duplicates(["item_id", "text"])
    passages = [((int(i),), py_terms(text, stops)) for i, text in zip(bench.item_id, bench.text)]
    want = py_phrase_hits(passages, doc_seqs)
    got = [(r.item_id, r.doc_id, r.pos) for r in search_jobs.search_benchmark_passages(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and want
