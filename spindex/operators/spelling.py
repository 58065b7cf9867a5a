"""Spelling suggestions: for each requested word that a corpus lacks, its word at the least edit distance.

Words are compared only if they share a key. Two words within distance d become equal when at most d letters are deleted from each,
so short words have a key for each way of deleting them. Long words would have too many of these: a long corpus word is cut into
three parts instead, of which at least one stands unchanged, and moved by two places at most, in any word within distance 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindex.functions.text import is_letters, token_array
from spindex.operators.analysis import AnalyzerSettings, doc_token_arrays, stem_table
from spindex.session import materialize

SHORT_WORD = 5  # up to this length one edit is allowed, beyond it two
MOST_EDITS = 2
LONG_WORD = 15  # from this length on, words are found by their parts


def _without_one_letter(word: Column) -> Column:
    places = F.sequence(F.lit(1), F.char_length(word))
    return F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))


def _deletion_keys(word: Column, two: Column) -> Column:
    """A key for the word, for each way of deleting one letter and, where ``two``, for each way of deleting two."""
    one_less = F.array_distinct(_without_one_letter(word))
    two_less = F.when(two, F.flatten(F.transform(one_less, _without_one_letter))).otherwise(F.array().cast("array<string>"))
    return F.transform(F.array_distinct(F.concat(F.array(word), one_less, two_less)), lambda w: F.xxhash64(w))


def _part_key(word: Column, length: Column, part: int, moved: int = 0) -> Column:
    """The key of one third of a word of ``length``, as it would stand in ``word`` if moved by so many places."""
    start, end = F.floor(length * part / 3).cast("int"), F.floor(length * (part + 1) / 3).cast("int")
    return F.xxhash64(length, F.lit(part), F.substr(word, F.greatest(start + 1 + moved, F.lit(1)), end - start))


def _known_keys(word: Column) -> Column:
    length, none = F.char_length(word), F.array().cast("array<bigint>")
    deletions = F.when(length < LONG_WORD + MOST_EDITS, _deletion_keys(word, length > SHORT_WORD - MOST_EDITS)).otherwise(none)
    parts = F.when(length >= LONG_WORD - MOST_EDITS, F.array(*[_part_key(word, length, part) for part in range(3)])).otherwise(none)
    return F.concat(deletions, parts)


def _unknown_keys(word: Column) -> Column:
    length, moves = F.char_length(word), range(-MOST_EDITS, MOST_EDITS + 1)
    parts = F.array(*[_part_key(word, length + longer, part, moved) for longer in moves for part in range(3) for moved in moves])
    return F.when(length < LONG_WORD, _deletion_keys(word, length > SHORT_WORD)).otherwise(F.array_distinct(parts))


def nearest_words(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(word, suggestion, distance) for each row of ``unknown`` (word) that has a word of ``known`` (word, n) near enough.

    Of equally near words the more frequent one is taken, then the first in code point order.
    """
    asked = unknown.select("word", F.explode(_unknown_keys(F.col("word"))).alias("key"))
    offered = known.select(F.col("word").alias("suggestion"), "n", F.explode(_known_keys(F.col("word"))).alias("key"))
    allowed = F.when(F.char_length("word") <= SHORT_WORD, 1).otherwise(MOST_EDITS)
    near = asked.join(offered, "key").withColumn("distance", F.levenshtein("word", "suggestion", MOST_EDITS)).where(
        (F.col("distance") >= 0) & (F.col("distance") <= allowed))
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("n")).alias("rarity"), "suggestion")).alias("best"))
    return best.select("word", "best.suggestion", "best.distance")


def suggest_corrections(requests: DataFrame, docs: DataFrame, settings: AnalyzerSettings) -> DataFrame:
    """(word, n_requests, suggestion, distance): every word of ``requests`` (one row each, with query) whose stem no text of ``docs`` has.

    Suggestion and distance are null where no word of ``docs`` is near enough. Stop words are left out on both sides.
    """
    letters = lambda words: words.where(is_letters(F.col("token"), settings.ascii_only))
    in_docs = letters(doc_token_arrays(docs, settings).select(F.explode_outer("toks").alias("token"))).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("n_requests"))
    queries = requests.groupBy("query").agg(F.count(F.lit(1)).alias("n_requests"))
    asked = letters(queries.select("n_requests", F.explode_outer(F.array_distinct(token_array(F.lower("query")))).alias("token")))
    counts = materialize(in_docs.unionByName(asked.select("token", F.lit(0).cast("long").alias("n"), "n_requests"))
                         .groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_requests").alias("n_requests")), "word-counts")
    stems = materialize(stem_table(counts, settings), "stems")  # stored before it is filtered, so that each word is stemmed once
    words = materialize(stems.where(~F.col("is_stop")).join(counts, "token").select(F.col("token").alias("word"), "stem", "n", "n_requests"), "words")
    known = words.where("n > 0")
    unknown = materialize(words.where("n = 0").join(known.select("stem").distinct(), "stem", "left_anti").select("word", "n_requests"), "unknown-words")
    return unknown.join(nearest_words(unknown, known), "word", "left").select("word", "n_requests", "suggestion", "distance")
