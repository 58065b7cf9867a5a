"""Terms that stand next to each other: counts of pairs, and postings of pairs of frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindex.operators.search import phrase_matches, with_text_ids
from spindex.session import materialize

PAIR_TERMS = ["first_term", "second_term"]


def neighbour_pairs(postings: DataFrame) -> DataFrame:
    """(doc_id, pos, first_term, second_term) for every term of an index with another one directly after it.

    The index holds at most one term per position, as one built from texts does. Postings are dealt by document before their
    positions are written out, and rows stay spread by document.
    """
    places = postings.repartition("doc_id").select("doc_id", F.explode("positions").alias("pos"), "term")
    after = F.lead(F.struct("pos", "term")).over(Window.partitionBy("doc_id").orderBy("pos"))
    return places.withColumn("next", after).where("next.pos = pos + 1").select(
        "doc_id", "pos", F.col("term").alias("first_term"), F.col("next.term").alias("second_term"))


def collocations(postings: DataFrame) -> DataFrame:
    """(first_term, second_term, n_pairs, n_docs, lift) of all neighbouring terms.

    lift says how much more often the two follow each other than if terms were put in pairs by chance.
    Pairs are counted within each document before they are shuffled, and what each term adds up to comes from the counted pairs.
    """
    in_docs = neighbour_pairs(postings).groupBy("doc_id", *PAIR_TERMS).count()
    pairs = materialize(in_docs.groupBy(*PAIR_TERMS).agg(F.sum("count").alias("n_pairs"), F.count(F.lit(1)).alias("n_docs")), "pairs")
    total = pairs.agg(F.sum("n_pairs")).first()[0] or 0
    sums = [pairs.groupBy(term).agg(F.sum("n_pairs").cast("double").alias(f"all_{term}")) for term in PAIR_TERMS]
    lift = F.col("n_pairs") * F.lit(float(total)) / (F.col("all_first_term") * F.col("all_second_term"))
    return pairs.join(sums[0], "first_term").join(sums[1], "second_term").select(*PAIR_TERMS, "n_pairs", "n_docs", lift.alias("lift"))


def frequent_terms(postings: DataFrame, one_in: int) -> DataFrame:
    """(term) of each term that at least one in ``one_in`` of the documents with any term contains."""
    n_docs = postings.select("doc_id").distinct().count()
    return postings.groupBy("term").count().where(F.col("count") * one_in >= n_docs).select("term")


def pair_postings(postings: DataFrame, frequent: DataFrame) -> DataFrame:
    """(first_term, second_term, doc_id, positions): where two terms of ``frequent`` stand next to each other."""
    pairs = neighbour_pairs(postings.join(frequent, "term", "left_semi"))
    return pairs.groupBy(*PAIR_TERMS, "doc_id").agg(F.array_sort(F.collect_list("pos")).alias("positions"))


def phrase_search_with_pairs(phrases: DataFrame, postings: DataFrame, pairs: DataFrame, frequent: DataFrame, keys: list[str]) -> DataFrame:
    """The hits of phrase search, (keys..., doc_id, pos), with phrases of frequent terms only looked up in ``pairs``.

    Such a phrase is the chain of its neighbouring pairs, each of which has far fewer positions than its terms.
    """
    distinct, lines = with_text_ids(phrases.select(*keys, "terms"), "terms")
    words = distinct.select("qid", F.posexplode("terms").alias("q_off", "term"))
    rare = words.join(frequent, "term", "left_anti").select("qid").distinct()
    by_pairs = materialize(distinct.where(F.size("terms") > 1).join(rare, "qid", "left_anti"), "frequent-phrases")
    chain = F.transform(F.slice("terms", F.lit(1), F.size("terms") - 1), lambda term, i: F.concat_ws(" ", term, F.get("terms", i + 1)))
    in_pairs = phrase_matches(by_pairs.select("qid", F.posexplode(chain).alias("q_off", "term")),
                              pairs.select(F.concat_ws(" ", *PAIR_TERMS).alias("term"), "doc_id", "positions"))
    others = phrase_matches(words.join(by_pairs, "qid", "left_anti").select("qid", "q_off", "term"), postings)
    return lines.join(in_pairs.unionByName(others), "qid").select(*keys, "doc_id", F.col("pos").cast("int").alias("pos"))
