"""What a corpus says about its words: abbreviations, and the terms that set its collections apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindex.functions.text import WHITESPACE_PATTERN
from spindex.operators.analysis import spread_small_input
from spindex.session import materialize

LETTER_OR_NUMBER = r"[\p{L}\p{N}]"


def _or_zero(factor: Column, product: Column) -> Column:
    """``product``, or 0 where its ``factor`` is 0."""
    return F.when(factor == 0, 0.0).otherwise(product)


def abbreviations(texts: DataFrame, text_col: str = "text", least_score: float = 0.3) -> DataFrame:
    """(abbreviation, n_stopped, n_other, score): words whose full stop belongs to them.

    A log-likelihood ratio compares how often a word stands before a full stop with how often any word does. It counts more for words
    with full stops inside, and less for long ones and for those that also stand without a full stop.
    """
    pieces = spread_small_input(texts.select(text_col)).select(F.explode(F.split(F.lower(text_col), WHITESPACE_PATTERN)).alias("piece"))
    word = F.regexp_extract("piece", rf"(?s){LETTER_OR_NUMBER}(?:.*{LETTER_OR_NUMBER})?", 0)
    stopped = F.col("piece").rlike(rf"{LETTER_OR_NUMBER}\.(?!\.)[^\p{{L}}\p{{N}}]*\z")
    words = pieces.where(F.col("piece").rlike(r"\p{L}")).select(word.alias("word"), stopped.alias("stopped"))
    counts = materialize(words.groupBy("word").agg(F.count_if("stopped").alias("c"), F.count_if(~F.col("stopped")).alias("o")), "word-counts")
    all_stopped, all_words = counts.agg(F.sum("c"), F.sum(F.col("c") + F.col("o"))).first()
    if not all_stopped:
        return counts.where("false").select(F.col("word").alias("abbreviation"), F.col("c").alias("n_stopped"), F.col("o").alias("n_other"), F.lit(0.0).alias("score"))
    share = F.lit(all_stopped / all_words)
    inner = F.length("word") - F.length(F.replace("word", F.lit("."), F.lit("")))
    other = (F.length("word") - inner).cast("double")
    likelihood = F.col("c") * F.log(0.99 / share) + _or_zero(F.col("o"), F.col("o") * F.log(F.try_divide(F.lit(0.01), 1 - share)))
    score = 2 * likelihood * (inner + 1) * F.exp(-other) * F.pow(other, -F.col("o"))
    return counts.where("c > 0").select(F.col("word").alias("abbreviation"), F.col("c").alias("n_stopped"), F.col("o").alias("n_other"),
                                        score.alias("score")).where(F.col("score") >= least_score)


def collection_keywords(counts: DataFrame, least_keyness: float = 10.83) -> DataFrame:
    """(collection, term, n_in, n_out, expected, keyness): terms that a collection uses far more often than the corpus.

    ``counts`` holds (collection, term, n), possibly in several rows. ``keyness`` is the log-likelihood ratio of the counts in and
    outside the collection against those expected from its size; 10.83 is passed by chance once in a thousand times.
    """
    counts = materialize(counts.groupBy("collection", "term").agg(F.sum("n").alias("n_in")), "collection-terms")
    terms = counts.groupBy("term").agg(F.sum("n_in").alias("n_all"))
    sizes = counts.groupBy("collection").agg(F.sum("n_in").alias("size"))
    total = counts.agg(F.sum("n_in")).first()[0] or 0
    n_out, expected = F.col("n_all") - F.col("n_in"), F.col("n_all") * F.col("size") / F.lit(float(total or 1))
    rows = counts.join(terms, "term").join(sizes, "collection").select("collection", "term", "n_in", n_out.alias("n_out"), expected.alias("expected"))
    elsewhere = F.col("n_in") + F.col("n_out") - F.col("expected")
    keyness = 2 * (F.col("n_in") * F.log(F.col("n_in") / F.col("expected")) + _or_zero(F.col("n_out"), F.col("n_out") * F.log(F.try_divide("n_out", elsewhere))))
    return rows.where("n_in > expected").withColumn("keyness", keyness).where(F.col("keyness") >= least_keyness)
