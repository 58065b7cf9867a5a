"""The paths taken when lookup tables outgrow their broadcast limits give the same results."""

from spindex.operators import analysis as an
from spindex.operators import search as sr
from spindex.operators.analysis import term_arrays
from spindex.operators.index import build_postings
from spindex.plans.common import analyzer, file_corpus, query_lines


def rows(df):
    return sorted(map(lambda r: tuple(tuple(v) if isinstance(v, list) else v for v in r), df.collect()))


def test_index_build_without_broadcast_or_inline_stops(spark, sf0001, monkeypatch):
    settings = analyzer(spark, sf0001)
    corpus = file_corpus(spark, sf0001)
    small, _ = build_postings(corpus, settings)
    want = rows(small)
    monkeypatch.setattr(an, "VOCABULARY_BROADCAST_ROWS", 0)
    monkeypatch.setattr(an, "STOP_TOKEN_INLINE_LIMIT", 0)
    big, vocab = build_postings(corpus, settings)
    assert vocab.stop_tokens is None
    assert rows(big) == want


def test_large_vocabulary_stems_tokens_without_shuffling_them(spark, sf0001, monkeypatch):
    settings = analyzer(spark, sf0001)
    arrays = an.doc_token_arrays(file_corpus(spark, sf0001), settings)
    want = rows(an.positioned_terms(arrays, an.build_vocabulary(arrays, settings), ["doc_id"]))
    monkeypatch.setattr(an, "VOCABULARY_BROADCAST_ROWS", 50)
    vocab = an.build_vocabulary(arrays, settings)
    assert vocab.n_rows > 50 and vocab.stop_tokens
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = an.positioned_terms(arrays, vocab, ["doc_id"])
        assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
        assert rows(placed) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_search_without_broadcast_or_pushdown(spark, sf0001, monkeypatch):
    settings = analyzer(spark, sf0001)
    post, _ = build_postings(file_corpus(spark, sf0001), settings)
    post = post.cache()
    keys = ["batch_id", "line_no"]
    lines = query_lines(spark, sf0001)
    phrases = term_arrays(lines, settings, keys, "line")
    sets = sr.query_word_sets(lines, keys)
    want_phrase = rows(sr.phrase_search(phrases, post, keys))
    want_literal = rows(sr.literal_search(sets, post, keys))
    monkeypatch.setattr(sr, "QUERY_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sr, "PUSHDOWN_TERMS", 0)
    assert rows(sr.phrase_search(phrases, post, keys)) == want_phrase
    assert rows(sr.literal_search(sets, post, keys)) == want_literal
