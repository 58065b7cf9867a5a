"""Batch search over a positional index.

There are two searches:

* **literal search** is the legacy search mode kept for compatibility: a query line is the
  set of its cleaned words, unknown words are ignored, and the answer is the
  intersection of the matched words' ``(doc_id, pos)`` locations with no offset;
* **phrase search** analyzes the line like a document and finds every start
  ``p`` where term ``i`` of the phrase occurs at ``p + i``.

Phrase search takes its candidates from the rarest term (smallest collection
frequency) and checks the other terms in each candidate document, so that
intermediate rows follow the rarest term instead of the sum of all postings.
Repeated query texts are searched once, under a number, and dealt to their
lines afterwards, with all hits of a document still in one row. There can be far
more hits than the texts have words, so they are written out last and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindex.functions.text import clean_query_words
from spindex.session import materialize

# Distinct query terms up to this many rows are broadcast; larger sets are joined by shuffle.
QUERY_BROADCAST_ROWS = 500_000


# Query lines up to this many rows are broadcast to their answers.
LINES_BROADCAST_ROWS = 2_000_000
# About so many answers are written out by one task.
ANSWERS_PER_TASK = 5_000_000


def _maybe_broadcast(df: DataFrame, limit: int = QUERY_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its measured row count is within ``limit``."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def deal_answers(found: DataFrame, lines: DataFrame, on: str, n_answers: Column | int = 1) -> DataFrame:
    """Every row of ``found`` (``on``, doc_id, ...) for each of the ``lines`` (keys..., ``on``) that ask for it.

    ``n_answers`` says how many answers a row holds, if they are written out afterwards. The rows of ``found`` are spread so that each
    task makes a like number of answers, as a few short rows can have very many lines.
    """
    lines = materialize(lines, "asking-lines")
    repeats = lines.groupBy(on).agg(F.count(F.lit(1)).alias("n_lines"))
    total = found.join(_maybe_broadcast(repeats), on).agg(F.sum(F.col("n_lines") * n_answers)).first()[0] or 0
    if total > ANSWERS_PER_TASK:
        found = found.repartition(max(found.sparkSession.sparkContext.defaultParallelism, math.ceil(total / ANSWERS_PER_TASK)), on, "doc_id")
    return found.join(_maybe_broadcast(lines, LINES_BROADCAST_ROWS), on)


# ---------------------------------------------------------------- literal side

def query_word_sets(lines: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """(keys..., words): the distinct cleaned words of each line (possibly empty)."""
    return lines.select(*keys, clean_query_words(F.col(line_col)).alias("words"))


def query_terms(lines: DataFrame, keys: list[str], line_col: str = "line") -> DataFrame:
    """(keys..., term): one row per distinct cleaned word of each line."""
    return query_word_sets(lines, keys, line_col).select(*keys, F.explode("words").alias("term")).distinct()


def term_lookup(qterms: DataFrame, postings: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., term, doc_id, positions) for every query word that is an index term."""
    found = restrict_to_terms(postings, qterms)
    return deal_answers(found, qterms, "term", F.size("positions")).select(*keys, "term", "doc_id", "positions")


def term_locations(lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Expand looked-up postings into (keys..., term, doc_id, pos, location)."""
    out = lookup.select(*keys, "term", "doc_id", F.explode("positions").alias("pos"))
    return out.withColumn("location", F.concat_ws(" : ", F.col("doc_id").cast("string"),
                                                  F.col("pos").cast("string")))


def intersect_locations(locations: DataFrame, keys: list[str], shared_positions: bool = True) -> DataFrame:
    """(keys..., doc_id, pos) present for every distinct matched term of the key.

    Terms may share a position in merged segments and hand-built indexes. In an index built from texts they do not, so that only keys
    with one matched term have an answer. ``shared_positions=False`` says so, and locations are then not shuffled to compare them.
    """
    n = locations.groupBy(*keys).agg(F.countDistinct("term").alias("__n"))
    if not shared_positions:
        single = materialize(n.where("__n = 1").select(*keys), "one-term-lines")
        return locations.join(_maybe_broadcast(single, LINES_BROADCAST_ROWS), keys, "left_semi").select(*keys, "doc_id", "pos")
    per = locations.groupBy(*keys, "doc_id", "pos").agg(F.countDistinct("term").alias("__k"))
    return per.join(n, keys).where(F.col("__k") == F.col("__n")).select(*keys, "doc_id", "pos")


# ---------------------------------------------------------------- index lookups

# Up to this many distinct query terms are also pushed into the index scan as a
# literal IN list, so term-sorted Parquet files skip row groups by their statistics.
PUSHDOWN_TERMS = 10_000


def restrict_to_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of the given terms: a scan-level IN filter when the set is small, plus a semi-join."""
    distinct = terms.select("term").distinct()
    few = distinct.limit(PUSHDOWN_TERMS + 1).collect()
    if len(few) <= PUSHDOWN_TERMS:
        return postings.where(F.col("term").isin([r.term for r in few]))
    return postings.join(_maybe_broadcast(distinct), "term", "left_semi")


def term_frequencies(postings: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings restricted to ``terms`` and their (term, cf) collection frequencies."""
    post = restrict_to_terms(postings, terms)
    cf = post.groupBy("term").agg(F.sum(F.size("positions")).cast("long").alias("cf"))
    return post, cf


def with_text_ids(texts: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Search each different, not empty word list of ``column`` once: (qid, column) of these, and ``texts`` with ``qid`` in its place.

    The texts are stored first, so that they are analyzed once.
    """
    texts = materialize(texts, "texts")
    distinct = texts.select(column).where(F.size(column) > 0).distinct()
    distinct = materialize(distinct.withColumn("qid", F.monotonically_increasing_id()), "query-texts")
    return distinct, texts.join(distinct, column).drop(column)


def terms_by_rarity(qt: DataFrame, cf: DataFrame) -> DataFrame:
    """``qt`` (qid, q_off, term) with ``n``, the query's number of terms, and ``rank``, 1 for its rarest; queries with an unknown term are left out.

    The table is stored, so that Spark broadcasts it by its size in bytes.
    """
    rarest_first = Window.partitionBy("qid").orderBy(F.col("cf").asc_nulls_first(), "q_off", "term")
    whole = Window.partitionBy("qid")
    ranked = qt.join(cf, "term", "left").select(
        "qid", "q_off", "term", F.row_number().over(rarest_first).alias("rank"),
        F.count(F.lit(1)).over(whole).alias("n"), F.count("cf").over(whole).alias("n_indexed"))
    return materialize(ranked.where("n = n_indexed").drop("n_indexed"), "phrase-terms")


def phrase_matches(qt: DataFrame, postings: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """(qid, doc_id, pos) of every start ``pos`` where each of a phrase's terms (qid, q_off, term) is at ``pos + q_off``.

    The rarest term gives the candidates, the second rarest is checked next, and the other terms only where both fit.
    Each check intersects the starts that two terms allow in a document, at a cost in proportion to their positions.
    Given ``candidates`` (qid, doc_id), only these are searched.
    """
    post, cf = term_frequencies(postings, qt)
    terms = terms_by_rarity(qt, cf)

    shifted = F.filter(F.transform("positions", lambda p: p - F.col("q_off")), lambda p: p >= 0)
    starts = terms.where("rank = 1").join(post, "term").select("qid", "n", "doc_id", shifted.alias("starts"))
    if candidates is not None:
        starts = starts.join(candidates, ["qid", "doc_id"], "left_semi")

    def fitting(candidates: DataFrame, checked: DataFrame) -> DataFrame:
        return (candidates.join(checked.select("qid", "q_off", "term"), "qid").join(post, ["term", "doc_id"])
                .select("qid", "n", "doc_id", F.array_intersect("starts", shifted).alias("starts")).where(F.size("starts") > 0))

    pairs = materialize(fitting(starts.where("n > 1"), terms.where("rank = 2")), "phrase-candidates")
    found = ("qid", "doc_id", F.explode("starts").alias("pos"))
    longer = (fitting(pairs.where("n > 2"), terms.where("rank > 2")).select("n", *found).groupBy("qid", "n", "doc_id", "pos")
              .agg(F.count(F.lit(1)).alias("k")).where("k = n - 2").select("qid", "doc_id", "pos"))
    return starts.where("n = 1").select(*found).unionByName(pairs.where("n = 2").select(*found)).unionByName(longer)


# Terms of a text that are looked up together, as one entry, where all phrases of a large set are counted.
RUN_LENGTH = 4


def run_postings(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """(term, doc_id, positions) of each of ``runs`` (term), up to ``RUN_LENGTH`` neighbouring terms joined by spaces.

    The index holds at most one term per position, as one built from texts does. Neighbours are found within each document.
    """
    wanted = materialize(runs.select("term").distinct(), "runs")
    several = wanted.where(F.contains("term", F.lit(" ")))
    places = restrict_to_terms(postings, several.select(F.explode(F.split("term", " ")).alias("term"))).select(
        "doc_id", F.explode("positions").alias("pos"), "term")
    in_order = Window.partitionBy("doc_id").orderBy("pos")
    ahead = [F.when(F.lead("pos", i).over(in_order) == F.col("pos") + i, F.lead("term", i).over(in_order)) for i in range(1, RUN_LENGTH)]
    near = places.select("doc_id", "pos", "term", *[t.alias(f"t{i}") for i, t in enumerate(ahead, 1)]).where("t1 IS NOT NULL")
    longer = [F.when(F.col(f"t{i}").isNotNull(), F.concat_ws(" ", "term", *[f"t{j}" for j in range(1, i + 1)])) for i in range(1, RUN_LENGTH)]
    found = near.select("doc_id", "pos", F.explode(F.array_compact(F.array(*longer))).alias("term")).join(several, "term", "left_semi")
    return postings.join(wanted, "term", "left_semi").select("term", "doc_id", "positions").unionByName(
        found.groupBy("term", "doc_id").agg(F.collect_list("pos").alias("positions")))


def phrase_starts(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """(qid, doc_id, starts): where each phrase (qid, terms) starts in each document of an index built from texts.

    Phrases must differ. Since a place in a text begins only one run of each length, looking up runs instead of terms keeps
    the rows in proportion to the texts, however many phrases there are. Longer phrases are chains of runs, the last one overlapping.
    """
    last = F.greatest(F.size("terms") - RUN_LENGTH, F.lit(0))
    offsets = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(RUN_LENGTH)), F.array(last)))
    runs = phrases.where(F.size("terms") > 0).select("qid", "terms", F.explode(offsets).alias("q_off")).select(
        "qid", "q_off", F.array_join(F.slice("terms", F.col("q_off") + 1, F.lit(RUN_LENGTH)), " ").alias("term"),
        (F.size("terms") <= RUN_LENGTH).alias("whole"))
    runs = materialize(runs, "phrase-runs")
    found = materialize(run_postings(postings, runs), "run-postings")
    short = runs.where("whole").join(found, "term").select("qid", "doc_id", F.col("positions").alias("starts"))
    return short.unionByName(starts_by_document(phrase_matches(runs.where("NOT whole").drop("whole"), found)))


def starts_by_document(hits: DataFrame) -> DataFrame:
    """(qid, doc_id, starts) of hits (qid, doc_id, pos)."""
    return hits.groupBy("qid", "doc_id").agg(F.collect_list(F.col("pos").cast("int")).alias("starts"))


def phrase_documents(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """(qid, doc_id, n_hits): how often each phrase (qid, terms) occurs in each document of an index built from texts."""
    return phrase_starts(phrases, postings).select("qid", "doc_id", F.size("starts").cast("long").alias("n_hits"))


def phrase_counts(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """(terms, n_hits, n_docs) of each different phrase of ``phrases`` (terms) that occurs in an index built from texts."""
    distinct = phrases.select("terms").where(F.size("terms") > 0).distinct()
    distinct = materialize(distinct.withColumn("qid", F.monotonically_increasing_id()), "query-texts")
    counts = phrase_documents(distinct, postings).groupBy("qid").agg(F.sum("n_hits").alias("n_hits"), F.count(F.lit(1)).alias("n_docs"))
    return materialize(distinct.join(counts, "qid").select("terms", "n_hits", "n_docs"), "phrase-counts")


def literal_search(word_sets: DataFrame, postings: DataFrame, keys: list[str], shared_positions: bool = True) -> DataFrame:
    """(keys..., doc_id, pos): the legacy search's answer for each line.

    Where no two terms of the index share a position, as in an index built from texts, only lines with one indexed
    word have an answer. ``shared_positions=False`` says so and leaves out the search for the others.
    """
    distinct, lines = with_text_ids(word_sets.select(*keys, F.array_sort("words").alias("words")), "words")
    qt = distinct.select("qid", F.explode("words").alias("term"))
    post = restrict_to_terms(postings, qt)
    matched = materialize(qt.join(post.select("term").distinct(), "term"), "query-words")
    counts = matched.groupBy("qid").agg(F.min("term").alias("term"), F.count(F.lit(1)).alias("n"))
    asking = lines.join(counts.where("n = 1"), "qid").select(*keys, "term")
    hits = deal_answers(post, asking, "term", F.size("positions")).select(*keys, "doc_id", F.explode("positions").alias("pos"))
    if shared_positions:
        several = matched.join(counts.where("n > 1").select("qid"), "qid", "left_semi")
        shared = starts_by_document(phrase_matches(several.select("qid", F.lit(0).alias("q_off"), "term"), post))
        answers = deal_answers(materialize(shared, "shared-locations"), lines, "qid", F.size("starts"))
        hits = hits.unionByName(answers.select(*keys, "doc_id", F.explode("starts").alias("pos")))
    return hits


def phrase_search(phrases: DataFrame, postings: DataFrame, keys: list[str],
                  terms_col: str = "terms", shared_positions: bool = True) -> DataFrame:
    """(keys..., doc_id, pos): every start of each analyzed phrase, overlaps included.

    ``shared_positions=False`` says that no two terms of the index share a position, as in an index built from texts. The work is then
    in proportion to the texts, however many phrases there are.
    """
    distinct, lines = with_text_ids(phrases.select(*keys, F.col(terms_col).alias("terms")), "terms")
    if shared_positions:
        found = starts_by_document(phrase_matches(distinct.select("qid", F.posexplode("terms").alias("q_off", "term")), postings))
    else:
        found = phrase_starts(distinct, postings)
    answers = deal_answers(materialize(found, "phrase-starts"), lines, "qid", F.size("starts"))
    return answers.select(*keys, "doc_id", F.explode("starts").alias("pos"))


def query_status(word_sets: DataFrame, index_terms: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., n_terms, n_matched, not_found) per line."""
    words = word_sets.select(*keys, F.explode("words").alias("term"))
    terms = _maybe_broadcast(words.select("term").distinct())
    matched = index_terms.select("term").distinct().join(terms, "term", "left_semi")
    m = words.join(matched.withColumn("__m", F.lit(1)), "term", "left")
    counts = m.groupBy(*keys).agg(F.count(F.col("__m")).alias("n_matched"))
    base = word_sets.select(*keys, F.size("words").cast("int").alias("n_terms"))
    out = base.join(counts, keys, "left").select(
        *keys, "n_terms", F.coalesce("n_matched", F.lit(0)).cast("int").alias("n_matched"))
    return out.withColumn("not_found", F.col("n_matched") == 0)
