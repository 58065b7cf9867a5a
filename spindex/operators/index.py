"""Index construction: positioned terms to postings, nested view, statistics.

The stored form is flat: one ``(term, doc_id, positions)`` row per term and
document. A row's size is bounded by one document, however common the term.
The nested one-row-per-term view exists for export only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.operators.analysis import AnalyzerSettings, Vocabulary, build_vocabulary, doc_token_arrays, positioned_terms


def postings_from_occurrences(occ: DataFrame, term_col: str = "term", doc_col: str = "doc_id",
                              pos_col: str = "pos") -> DataFrame:
    """Group occurrences into (term, doc_id, positions ascending, no repeats).

    ``collect_set`` drops repeats during the map-side partial aggregation, so
    exact copies of a document collapse without a separate shuffle.
    """
    return (occ.groupBy(F.col(term_col).alias("term"), F.col(doc_col).alias("doc_id"))
            .agg(F.array_sort(F.collect_set(F.col(pos_col).cast("int"))).alias("positions")))


def combined_postings(postings: DataFrame) -> DataFrame:
    """One row per term and document from postings that may list them several times, each position once."""
    positions = F.array_sort(F.array_distinct(F.flatten(F.collect_list("positions"))))
    return postings.groupBy("term", "doc_id").agg(positions.alias("positions"))


def build_postings(docs: DataFrame, settings: AnalyzerSettings, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[DataFrame, Vocabulary]:
    """Analyze a corpus and build its postings; returns them with the vocabulary used."""
    arrays = doc_token_arrays(docs, settings, id_col, text_col)
    vocab = build_vocabulary(arrays, settings)
    occ = positioned_terms(arrays, vocab, ["doc_id"])
    return postings_from_occurrences(occ), vocab


def nested_index(postings: DataFrame) -> DataFrame:
    """One row per term: postings = array of (doc_id, positions), ordered by doc_id."""
    entry = F.struct(F.col("doc_id").alias("doc_id"), F.col("positions").alias("positions"))
    return postings.groupBy("term").agg(F.array_sort(F.collect_list(entry)).alias("postings"))


def flatten_nested(nested: DataFrame) -> DataFrame:
    e = F.explode("postings").alias("e")
    return nested.select("term", e).select("term", "e.doc_id", "e.positions")


def term_statistics(postings: DataFrame) -> DataFrame:
    """(term, df, cf): documents containing the term and its total occurrences."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                        F.sum(F.size("positions")).cast("long").alias("cf"))
