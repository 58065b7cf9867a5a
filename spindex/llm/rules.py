"""Quality rules: repetition counts, and how far a text's histograms lie from those of its language.

Everything is a DataFrame expression. Texts are described by two histograms, one
over character classes and one over a language's commonest words. The
references are the mean histograms of each language in the corpus itself. The
Jensen-Shannon distance to them is judged only for texts that are long enough
for their histograms to be stable. How far a text without any common word lies
from its reference depends on the language, so the limit is a share of that distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindex.session import materialize

WORD_GAPS = r"[\x20\x09-\x0D]+"
#: The eight commonest words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "a", "that"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "las"],
}
#: Character classes as regular expressions; white space and all other characters are two further classes. None holds a-z.
CHARACTER_CLASSES = {"capital": r"\p{Lu}+", "digit": r"\p{Nd}+", "stop": "[.,;:!?'\"()-]+", "symbol": "[#*$%&|<>]+"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and the controls 0x09 to 0x0D."""
    return F.array_remove(F.split(text, WORD_GAPS), "")


def repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a window of ``width`` words that the same text holds at least twice."""
    def joined(left: Column, right: Column, by: int) -> Column:
        """Hashes of the runs that consist of a run of ``left`` and the run of ``right`` that begins ``by`` words later."""
        later = F.slice(right, by + 1, F.greatest(F.size(right) - by, F.lit(0)))
        return let(later, lambda x: F.zip_with(F.slice(left, 1, F.size(x)), x, lambda a, b: F.xxhash64(a, b)))

    def runs(single: Column, length: int) -> Column:
        if length == 1:
            return single
        half = length // 2
        return let(runs(single, half), lambda x: joined(joined(x, x, half), single, 2 * half) if length % 2 else joined(x, x, half))

    windows = F.when(F.size(words) > width, let(F.transform(words, lambda w: F.xxhash64(w)), lambda single: runs(single, width)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(F.filter(
            F.sequence(F.lit(0), F.size(s) - 1),
            lambda j: (F.get(s, j)["h"] == F.get(s, j - 1)["h"]) | (F.get(s, j)["h"] == F.get(s, j + 1)["h"])),
            lambda j: F.get(s, j)["i"])))
        return let(starts, lambda s: F.aggregate(
            F.sequence(F.lit(1), F.size(s) - 1), F.lit(width),
            lambda total, k: total + F.least(F.lit(width), F.get(s, k) - F.get(s, k - 1))))

    return F.coalesce(let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)).cast("long")


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length whose bins sum to 1."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and histograms of every whole text; a null text counts as empty, an unknown language as ``other``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.when(F.col(lang_col).isin(*COMMON_WORDS), F.col(lang_col)).otherwise("other")
    rows = docs.select(F.col(id_col).alias("id"), known.alias("lang"), text.alias("text"), words_of(text).alias("words"),
                       F.regexp_replace(text, "[a-z ]+", "").alias("rest"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    within = lambda pattern: F.length("rest") - F.length(F.regexp_replace("rest", pattern, ""))
    lists = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    common = F.filter("words", lambda w: F.array_contains(F.coalesce(lists[F.col("lang")], lists["en"]), w))
    counts = rows.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").alias("n_chars"), within(CHARACTER_CLASSES["symbol"]).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*[within(pattern).cast("double") for pattern in CHARACTER_CLASSES.values()]).alias("classes"),
        let(common, lambda c: F.transform(F.coalesce(lists[F.col("lang")], lists["en"]),
                                          lambda w: (F.size(c) - F.size(F.array_remove(c, w))).cast("double"))).alias("common"))
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    shares = lambda bins, n: F.transform(bins, lambda x: x / F.greatest(n, F.lit(1)))
    gaps = (F.col("n_chars") - F.col("word_chars")).cast("double")
    return counts.select(
        "id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        shares(F.concat("classes", F.array(gaps, F.col("n_chars") - total(F.col("classes")) - gaps)), F.col("n_chars")).alias("character_shares"),
        shares(F.concat("common", F.array(F.col("n_words") - total(F.col("common")))), F.col("n_words")).alias("word_shares"))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least_words: int = 50,
                most_character_distance: float = 0.3, most_word_distance: float = 0.4, most_word_share: float = 0.95) -> DataFrame:
    """One row per document: its counts, both distances to its language, and whether it is kept.

    Columns: ``id_col``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 10 words, or over a
    fifth of the words in repeated windows), kept, character_distance and word_distance. Texts of fewer than ``least_words``
    words are judged by the base rules alone; their distances are null. The word distance may be at most ``most_word_distance``
    and, where the language's common words are known, ``most_word_share`` of the distance of a text that has none of them.
    """
    counts = materialize(measure(docs, id_col, text_col, lang_col), "rule-counts")
    means = lambda name, n: F.array(*[F.avg(F.col(name)[i]) for i in range(n)]).alias(f"mean_{name}")
    references = counts.where(F.col("n_words") >= least_words).groupBy("lang").agg(
        means("character_shares", len(CHARACTER_CLASSES) + 2), means("word_shares", len(COMMON_WORDS["en"]) + 1))
    without = distance(F.array(*[F.lit(0.0)] * len(COMMON_WORDS["en"]), F.lit(1.0)), F.col("mean_word_shares"))
    references = references.withColumn("word_limit", F.when(F.col("lang") == "other", most_word_distance).otherwise(
        F.least(F.lit(most_word_distance), most_word_share * without)))
    judged = F.col("n_words") >= least_words
    rows = counts.join(F.broadcast(references), "lang", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        F.when(judged, distance(F.col("character_shares"), F.col("mean_character_shares"))).alias("character_distance"),
        F.when(judged, distance(F.col("word_shares"), F.col("mean_word_shares"))).alias("word_distance"), "word_limit")
    near = (F.coalesce("character_distance", F.lit(0.0)) <= most_character_distance) & F.coalesce(F.col("word_distance") <= F.col("word_limit"), F.lit(True))
    return rows.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & near).alias("kept"), "character_distance", "word_distance")
