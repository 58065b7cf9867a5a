"""Legacy search, report, segment merge and request-log jobs against plain-Python versions.

Each check recomputes a job's answer from the raw tables with the plain-Python
analyzer (``python_analyzer``) and compares whole results, over the smallest
tables and over their small copy with nulls, repeated rows and repeated keys.
"""

import os
from collections import defaultdict

import pandas as pd
import pytest

from python_analyzer import (py_index, py_postings, py_query_words, py_read_stops, py_terms,
                             )
from spindex.plans import  search_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw(folder):
    names = ("text_files", "documents", "query_batches", "query_stream", "index_segments", "stop_words")
    t = {name: pd.read_parquet(os.path.join(folder, f"{name}.parquet")) for name in names}
    return t, py_read_stops(t["stop_words"])


@pytest.fixture(scope="module")
def file_seqs(raw):
    t, stops = raw
    tf = t["text_files"].drop_duplicates("path")
    return py_index(zip(tf.path, tf.content), stops)


@pytest.fixture(scope="module")
def lines(raw):
    t, _ = raw
    qb = t["query_batches"].drop_duplicates(["batch_id", "line_no"])
    return [((int(b), int(n)), line) for b, n, line in zip(qb.batch_id, qb.line_no, qb.line)]


@pytest.fixture(scope="module")
def literal(file_seqs, lines):
    """Per line: (raw line, distinct words, matched words, sorted hits) of the legacy search."""
    post = py_postings(file_seqs)
    locations = defaultdict(set)
    for (term, doc_id), positions in post.items():
        locations[term].update((doc_id, p) for p in positions)
    out = {}
    for key, line in lines:
        words = py_query_words(line)
        matched = [w for w in words if w in locations]
        hits = set.intersection(*(locations[w] for w in matched)) if matched else set()
        out[key] = (line, words, matched, sorted(hits))
    return out


def test_search_literal(spark, folder, literal):
    want = sorted((*key, d, p) for key, (_, _, _, hits) in literal.items() for d, p in hits)
    got = sorted((r.batch_id, r.line_no, r.doc_id, r.pos) for r in search_jobs.search_literal(spark, folder).collect())
    assert got == want and want


def test_query_status_and_all_terms_present(spark, folder, literal, raw):
    _, stops = raw
    status = {(r.batch_id, r.line_no): (r.n_terms, r.n_matched, r.not_found)
              for r in search_jobs.query_status(spark, folder).collect()}
    assert status == {k: (len(w), len(m), not m) for k, (_, w, m, _) in literal.items()}
    present = {(r.batch_id, r.line_no): r.all_present for r in search_jobs.all_terms_present(spark, folder).collect()}
    want = {}
    for key, (_, words, matched, _) in literal.items():
        kept = [w for w in words if w not in stops]
        want[key] = bool(kept) and all(w in matched for w in kept)
    assert present == want


def test_search_report(spark, folder, literal):
    want = []
    for key, (line, _, matched, hits) in literal.items():
        rows = [line or ""]
        if not matched:
            rows.append("Phrase NOT Found")
        else:
            rows += [f"{d} : {p}" for d, p in hits]
        want += [(*key, i, text) for i, text in enumerate(rows)]
    got = [(r.batch_id, r.line_no, r.out_no, r.text) for r in search_jobs.search_report(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def _requests(raw):
    """Distinct requests with their normalized query form (None when no term survives)."""
    t, stops = raw
    qs = t["query_stream"].drop_duplicates("request_id")
    out = []
    for rid, client, query, event_at in zip(qs["request_id"], qs["client"], qs["query"], qs["event_at"]):
        terms = py_terms(query, stops)
        out.append((int(rid), client, query, pd.Timestamp(event_at).date(), terms, " ".join(terms) or None))
    return out
