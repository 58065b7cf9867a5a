"""The alternative token normaliser and the vocabulary jobs behind it.

Steps, each a job from ``(doc_id, tok_idx, token)`` to the same shape: fold to
ASCII, lowercase, strip punctuation, spell out numbers, drop stop words; plus
two optional word mappers, Lancaster stemming and verb lemmatisation. The steps
change each token in place, so a text is tokenized once for all of them. The
word mappers run over the distinct tokens.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from spindex.functions.numbers import is_number_token, spell_number
from spindex.session import materialize

MAP_BROADCAST_ROWS = 1_000_000
PUNCTUATION = r"[^A-Za-z0-9_ \t\n\x0B\f\r]"


def _join_map(tokens: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace tokens found in ``mapping(token, new)``; others pass unchanged."""
    mapping = materialize(mapping)
    n = mapping.count()
    side = F.broadcast(mapping) if n <= MAP_BROADCAST_ROWS else mapping
    joined = tokens.join(side, "token", "left")
    return joined.select("doc_id", "tok_idx", F.coalesce("new", "token").alias("token"))


def _with_token(tokens: DataFrame, token: Column) -> DataFrame:
    """``tokens`` with ``token`` in place. As a generated column it is computed once, not again in each later filter."""
    return tokens.select("doc_id", "tok_idx", F.explode_outer(F.array(token)).alias("token"))


def fold_to_ascii(text: str) -> str:
    """NFKD form of ``text`` with every code point above 127 deleted."""
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def _folded(tokens: Column) -> Column:
    """ASCII forms of ``tokens``; null stays null."""

    @F.arrow_udf("string")
    def fold(column: pa.Array) -> pa.Array:
        texts = column.drop_null().to_pylist()
        found = pa.array([unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode("ascii") for t in texts], column.type)
        return pc.replace_with_mask(column, column.is_valid(), found)

    return fold(tokens)


def ascii_fold(tokens: DataFrame) -> DataFrame:
    """NFKD-decompose each token and delete the code points above 127; empty tokens stay.

    Only tokens with such code points are handed to Python.
    """
    token = F.col("token")
    folded = _folded(F.when(token.rlike(r"[^\x00-\x7F]"), token))
    return tokens.select("doc_id", "tok_idx", F.coalesce(folded, token).alias("token"))


def token_lowercase(tokens: DataFrame) -> DataFrame:
    return tokens.select("doc_id", "tok_idx", F.lower("token").alias("token"))


def strip_punctuation(tokens: DataFrame) -> DataFrame:
    """Delete all but ASCII letters, digits, underscore and white space; drop emptied tokens."""
    out = _with_token(tokens, F.regexp_replace("token", PUNCTUATION, ""))
    return out.where(F.col("token") != "")


def numbers_to_words(tokens: DataFrame) -> DataFrame:
    """Spell out all-digit tokens of at most 36 digits; others are unchanged."""
    token = F.col("token")
    return _with_token(tokens, F.when(is_number_token(token), spell_number(token)).otherwise(token))


def drop_stop_words(tokens: DataFrame, stop_words: tuple[str, ...]) -> DataFrame:
    return tokens.where(~F.col("token").isin(list(stop_words))) if stop_words else tokens


def normalize_tokens(tokens: DataFrame, stop_words: tuple[str, ...]) -> DataFrame:
    """ascii_fold, token_lowercase, strip_punctuation, numbers_to_words, stop words; in that order."""
    out = strip_punctuation(token_lowercase(ascii_fold(tokens)))
    return drop_stop_words(numbers_to_words(out), stop_words)


# ---------------------------------------------------------------- Lancaster

def lancaster_stemmer(rules: list[tuple[str, bool, int, str, str]]):
    """A word stemmer applying Paice/Husk rules (ending, intact_only, remove, append, action).

    The first rule (in table order) whose ending ends the current word, that is
    not intact-only unless the word is still unchanged, and whose result is
    acceptable is applied; this repeats until a rule says stop, no rule is
    acceptable, or the word returns to a form it already had (a rule that
    changes nothing, or a cycle).
    """
    def stem(word: str) -> str:
        current, seen = word, {word}
        while True:
            for ending, intact_only, remove, append, action in rules:
                if not current.endswith(ending) or (intact_only and current != word):
                    continue
                result = current[:max(len(current) - remove, 0)] + append
                if current[:1] and current[0] in "aeiou":
                    ok = len(result) >= 2
                else:
                    ok = len(result) >= 3 and any(c in "aeiouy" for c in result)
                if ok:
                    break
            else:
                return current
            if action == "stop" or result in seen:
                return result
            seen.add(result)
            current = result
    return stem


def stem_lancaster(words: DataFrame, rules: DataFrame) -> DataFrame:
    """(token, stem) for each distinct word, by the rule table ``rules``."""
    rows = rules.orderBy("rule_id").collect()
    table = [(r.ending, bool(r.intact_only), int(r.remove_count), r.append or "", (r.action or "").strip().lower())
             for r in rows if r.ending]

    stemmer = lancaster_stemmer(table)

    def stem(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: None if t is None else stemmer(t))

    udf = pandas_udf(stem, T.StringType())
    return words.select("token").distinct().select("token", udf("token").alias("stem"))


# ---------------------------------------------------------------- verb lemmas

VERB_ENDINGS: tuple[tuple[str, str], ...] = (
    ("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", ""))


def verb_lemmas(words: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(token, lemma): the shortest candidate found in the lexicon, ties alphabetical."""
    words = materialize(words.select("token").distinct(), "words")
    exc = exceptions.select(F.col("form").alias("token"), F.col("lemma").alias("cand")).distinct()
    listed = words.join(exc, "token")
    ruled_words = words.join(exc.select("token").distinct(), "token", "left_anti")
    t = F.col("token")
    cands = F.array(*[F.when(t.endswith(e) & (F.length(t) >= len(e)),
                             F.concat(F.substring(t, F.lit(1), F.length(t) - len(e)), F.lit(r)))
                      for e, r in VERB_ENDINGS])
    ruled = ruled_words.select("token", F.explode(cands).alias("cand")).where(F.col("cand").isNotNull())
    all_cands = listed.unionByName(ruled).unionByName(words.select("token", F.col("token").alias("cand")))
    lex = lexicon.select(F.col("lemma").alias("cand")).distinct()
    known = all_cands.join(F.broadcast(lex) if lex.count() <= MAP_BROADCAST_ROWS else lex, "cand", "left_semi")
    best = known.groupBy("token").agg(F.min(F.struct(F.length("cand").alias("n"), "cand")).alias("b"))
    return words.join(best, "token", "left").select("token", F.coalesce("b.cand", "token").alias("lemma"))


def lemmatize_verbs(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Tokens replaced by their verb lemma. Only words that change are joined back, and the lexicon bounds their number."""
    lemmas = verb_lemmas(tokens.select("token"), lexicon, exceptions).where("lemma <> token")
    return _join_map(tokens, lemmas.select("token", F.col("lemma").alias("new")))
