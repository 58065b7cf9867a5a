import pytest
from pyspark.sql import functions as F

from conftest import SAMPLE_DOCS
from spindex.operators import search as sr
from spindex.operators.analysis import AnalyzerSettings, term_arrays
from spindex.operators.index import build_postings, nested_index, term_statistics
from spindex.plans import search_jobs

QUERIES = ["copyright notice", "copyright", "project gutenberg", "gutenberg project", "copyright copyright",
           "confused", "confus", "all of which", "copyright zebra", '"Gutenberg!"', "etexts of copyright",
           "project-gutenberg", ""]
# query_id -> (n_matched, literal hits, phrase hits); a hit "f1:0" is (f1.txt, 0)
EXPECTED = {
    0: (1, "f1:0 f2:3 f2:4", "f1:0"), 1: (1, "f1:0 f2:3 f2:4", "f1:0 f2:3 f2:4"), 2: (2, "", "f2:0"),
    3: (2, "", ""), 4: (1, "f1:0 f2:3 f2:4", "f2:3"), 5: (0, "", "f0:0"), 6: (1, "f0:0", ""),
    7: (0, "", ""), 8: (1, "f1:0 f2:3 f2:4", ""), 9: (1, "f2:1", "f2:1"), 10: (1, "f1:0 f2:3 f2:4", "f2:2"),
    11: (2, "", ""), 12: (0, "", ""),
}


def hits(spec):
    return sorted((f"{h.split(':')[0]}.txt", int(h.split(":")[1])) for h in spec.split())


@pytest.fixture(scope="module")
def sample(spark):
    docs = spark.createDataFrame(SAMPLE_DOCS, "doc_id string, text string")
    post, _ = build_postings(docs, AnalyzerSettings())
    queries = spark.createDataFrame(list(enumerate(QUERIES)), "query_id long, line string")
    return post.cache(), queries


def test_golden_postings(sample):
    post, _ = sample
    got = sorted((r.term, r.doc_id, tuple(r.positions)) for r in post.collect())
    assert got == [("confus", "f0.txt", (0,)), ("copyright", "f1.txt", (0,)), ("copyright", "f2.txt", (3, 4)),
                   ("etext", "f2.txt", (2,)), ("gutenberg", "f2.txt", (1,)), ("notic", "f1.txt", (1,)),
                   ("project", "f2.txt", (0,))]


def test_literal_search_table(sample):
    post, q = sample
    got = sr.literal_search(sr.query_word_sets(q, ["query_id"]), post, ["query_id"]).collect()
    for qid, (_, literal, _) in EXPECTED.items():
        assert sorted((h.doc_id, h.pos) for h in got if h.query_id == qid) == hits(literal), qid


def test_phrase_search_table(sample):
    post, q = sample
    got = sr.phrase_search(term_arrays(q, AnalyzerSettings(), ["query_id"], "line"), post, ["query_id"]).collect()
    for qid, (_, _, phrase) in EXPECTED.items():
        assert sorted((h.doc_id, h.pos) for h in got if h.query_id == qid) == hits(phrase), qid


def test_query_status_table(sample):
    post, q = sample
    got = {r.query_id: r for r in sr.query_status(sr.query_word_sets(q, ["query_id"]), post, ["query_id"]).collect()}
    for qid, (n_matched, _, _) in EXPECTED.items():
        assert got[qid].n_matched == n_matched and got[qid].not_found == (n_matched == 0)


def test_intersect_locations_with_shared_positions(spark):
    # a hand-made index in which two terms share a location
    post = spark.createDataFrame([("x", "a", [0, 2]), ("y", "a", [2, 5]), ("y", "b", [0])],
                                 "term string, doc_id string, positions array<int>")
    lines = spark.createDataFrame([(1, "x y"), (2, "y"), (3, "x z")], "query_id long, line string")
    locs = sr.term_locations(sr.term_lookup(sr.query_terms(lines, ["query_id"]), post, ["query_id"]), ["query_id"])
    got = sorted((r.query_id, r.doc_id, r.pos) for r in sr.intersect_locations(locs, ["query_id"]).collect())
    assert got == [(1, "a", 2), (2, "a", 2), (2, "a", 5), (2, "b", 0), (3, "a", 0), (3, "a", 2)]
    lit = sr.literal_search(sr.query_word_sets(lines, ["query_id"]), post, ["query_id"]).collect()
    assert sorted((r.query_id, r.doc_id, r.pos) for r in lit) == got


def test_phrase_search_matches_brute_force(spark, sf0001):
    settings = search_jobs.analyzer(spark, sf0001)
    index = search_jobs._file_index(spark, sf0001)
    docs = {}
    for r in index.collect():
        for p in r.positions:
            docs.setdefault(r.doc_id, {})[p] = r.term
    seqs = {d: [m[i] for i in range(len(m))] for d, m in docs.items()}
    lines = search_jobs.query_lines(spark, sf0001)
    phrases = {(r.batch_id, r.line_no): r.terms for r in term_arrays(lines, settings, ["batch_id", "line_no"], "line").collect()}
    want = set()
    for key, terms in phrases.items():
        if not terms:
            continue
        for d, seq in seqs.items():
            for p in range(len(seq) - len(terms) + 1):
                if seq[p:p + len(terms)] == terms:
                    want.add((*key, d, p))
    got = {(r.batch_id, r.line_no, r.doc_id, r.pos) for r in search_jobs.search_phrase(spark, sf0001).collect()}
    assert got == want and len(want) > 0


def test_term_statistics_laws(sample):
    post, _ = sample
    stats = {r.term: (r.df, r.cf) for r in term_statistics(post).collect()}
    assert stats["copyright"] == (2, 3) and sum(cf for _, cf in stats.values()) == 8


def test_nested_flattens_back(sample):
    post, _ = sample
    nested = nested_index(post)
    flat = nested.select("term", F.explode("postings").alias("e")).select("term", "e.doc_id", "e.positions")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, post.select("term", "doc_id", "positions").collect()))


def test_plans_have_no_python_udf_or_cartesian(spark, sf0001):
    for df in [search_jobs.search_phrase(spark, sf0001), search_jobs.search_literal(spark, sf0001)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
