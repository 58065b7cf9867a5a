"""Search jobs: batches of query lines against the file or documents index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.operators import search as sr
from spindex.operators.ranking import global_rank
from spindex.operators.analysis import term_arrays
from spindex.plans.common import analyzer, cached_index, query_lines
from spindex.session import materialize, scratch_path
from spindex.sources.tables import read_table

LINE_KEYS = ["batch_id", "line_no"]


def _file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return cached_index(spark, data_dir, "text_files", analyzer(spark, data_dir))


def query_phrase_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, line_no, q_off, term): each line analyzed like a document."""
    arrays = term_arrays(query_lines(spark, data_dir), analyzer(spark, data_dir), LINE_KEYS, "line")
    return arrays.select(*LINE_KEYS, F.posexplode("terms").alias("q_off", "term")) \
        .select(*LINE_KEYS, F.col("q_off").cast("int").alias("q_off"), "term")


def query_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, line_no, terms): each line's analyzed terms in order."""
    return term_arrays(query_lines(spark, data_dir), analyzer(spark, data_dir), LINE_KEYS, "line")


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start position of every query line's analyzed phrase in the file index."""
    return sr.phrase_search(query_phrases(spark, data_dir), _file_index(spark, data_dir), LINE_KEYS, shared_positions=False)


def search_phrase_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase search of every query line over the documents index."""
    index = cached_index(spark, data_dir, "documents", analyzer(spark, data_dir))
    return sr.phrase_search(query_phrases(spark, data_dir), index, LINE_KEYS, shared_positions=False)


def search_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of each benchmark passage, as a phrase, in the documents corpus."""
    settings = analyzer(spark, data_dir)
    passages = read_table(spark, data_dir, "benchmark").dropDuplicates(["item_id", "text"])
    phrases = term_arrays(passages, settings, ["item_id"], "text")
    index = cached_index(spark, data_dir, "documents", settings)
    return sr.phrase_search(phrases, index, ["item_id"], shared_positions=False)


def phrase_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query line: analyzed term count, phrase hits and matching documents."""
    phrases = materialize(query_phrases(spark, data_dir), "phrases")
    counts = sr.phrase_counts(phrases, _file_index(spark, data_dir))
    return phrases.join(counts, "terms", "left").select(
        *LINE_KEYS, F.size("terms").cast("int").alias("n_terms"), F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"))


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, line_no, term): distinct cleaned words of each line."""
    return sr.query_terms(query_lines(spark, data_dir), LINE_KEYS)


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index postings of every cleaned query word of every line."""
    qt = sr.query_terms(query_lines(spark, data_dir), LINE_KEYS)
    return sr.term_lookup(qt, _file_index(spark, data_dir), LINE_KEYS)


def term_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looked-up postings expanded into printable 'doc : pos' locations."""
    return sr.term_locations(term_lookup(spark, data_dir), LINE_KEYS)


def intersect_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations shared by every matched word of a line, with no offset."""
    return sr.intersect_locations(term_locations(spark, data_dir), LINE_KEYS, shared_positions=False)


def search_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy search's answer: intersected locations of the matched words."""
    sets = sr.query_word_sets(query_lines(spark, data_dir), LINE_KEYS)
    return sr.literal_search(sets, _file_index(spark, data_dir), LINE_KEYS, shared_positions=False)


def query_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: distinct words, how many are index terms, and the not-found flag."""
    sets = sr.query_word_sets(query_lines(spark, data_dir), LINE_KEYS)
    return sr.query_status(sets, _file_index(spark, data_dir), LINE_KEYS)


def all_terms_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: whether every cleaned word that is not a stop word is an index term."""
    settings = analyzer(spark, data_dir)
    sets = sr.query_word_sets(query_lines(spark, data_dir), LINE_KEYS)
    stops = list(settings.stop_words)
    kept = sets.select(*LINE_KEYS, F.filter("words", lambda w: ~w.isin(stops)).alias("words"))
    status = sr.query_status(kept, _file_index(spark, data_dir), LINE_KEYS)
    return status.select(*LINE_KEYS, ((F.col("n_terms") > 0) & (F.col("n_matched") == F.col("n_terms")))
                         .alias("all_present"))


NOT_FOUND = "Phrase NOT Found"


def report_rows(lines: DataFrame, index: DataFrame, shared_positions: bool, out_path: str | None = None) -> DataFrame:
    """(batch_id, line_no, out_no, text): the legacy search's printout for (batch_id, line_no, line).

    out_no numbers a line's rows: 0 is the raw line, then the not-found message
    or one 'doc : pos' row per literal hit ordered by doc_id and pos. Ranks come
    from one sorted write, so no line's hits are numbered inside a single task.
    The report is also written as text, to ``out_path`` or a folder under the checkpoint folder.
    """
    spark = lines.sparkSession
    sets = sr.query_word_sets(lines, LINE_KEYS)
    status = sr.query_status(sets, index, LINE_KEYS)
    hits = sr.literal_search(sets, index, LINE_KEYS, shared_positions)
    header = lines.select(*LINE_KEYS, F.lit(0).alias("kind"), F.lit(None).cast("string").alias("doc_id"),
                          F.lit(None).cast("int").alias("pos"), F.col("line").alias("text"))
    missing = status.where("not_found").select(*LINE_KEYS, F.lit(1).alias("kind"),
                                               F.lit(None).cast("string").alias("doc_id"),
                                               F.lit(None).cast("int").alias("pos"), F.lit(NOT_FOUND).alias("text"))
    found = hits.select(*LINE_KEYS, F.lit(2).alias("kind"), "doc_id", "pos",
                        F.concat_ws(" : ", "doc_id", F.col("pos").cast("string")).alias("text"))
    rows = header.unionByName(missing).unionByName(found)
    ranked = global_rank(rows, [*LINE_KEYS, "kind", "doc_id", "pos"], scratch_path(spark, "report"))
    first = ranked.groupBy(*LINE_KEYS).agg(F.min("seq").alias("__first"))
    report = ranked.join(first, LINE_KEYS).select(
        *LINE_KEYS, (F.col("seq") - F.col("__first")).cast("int").alias("out_no"), "text")
    report.orderBy(*LINE_KEYS, "out_no").select("text").write.text(out_path or scratch_path(spark, "report-text"))
    return report


def search_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The legacy search's printout over the file index: each line, then its locations or 'Phrase NOT Found'."""
    return report_rows(query_lines(spark, data_dir), _file_index(spark, data_dir), False, out_path)


# Reference SQL (DuckDB dialect): the legacy cleaning of query lines into word sets.
QUERY_TERMS_SQL = """
WITH w AS (
  SELECT DISTINCT batch_id, line_no,
         unnest(regexp_split_to_array(translate(lower(coalesce(line, '')), '-()#"?!,.'';:', '    '),
                '[\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')) AS term
  FROM query_batches
)
SELECT DISTINCT batch_id, line_no, term FROM w WHERE term <> ''
"""
