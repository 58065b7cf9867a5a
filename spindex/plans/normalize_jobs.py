"""Normalisation jobs over the raw (not lowercased) tokens of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindex.operators import normalize as nz
from spindex.operators.analysis import raw_tokens, spread_small_input
from spindex.plans.analysis_jobs import _TOKENS_CTE
from spindex.plans.common import analyzer, document_corpus
from spindex.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_tokens(spread_small_input(document_corpus(spark, data_dir)), lowercase=False)


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens folded to ASCII by compatibility decomposition."""
    return nz.ascii_fold(_raw(spark, data_dir))


def token_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens lowercased."""
    return nz.token_lowercase(_raw(spark, data_dir))


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens with punctuation deleted; emptied tokens dropped."""
    return nz.strip_punctuation(_raw(spark, data_dir))


def numbers_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens with all-digit tokens spelled out in English."""
    return nz.numbers_to_words(_raw(spark, data_dir))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative normaliser: fold, lowercase, strip, spell numbers, drop stop words."""
    return nz.normalize_tokens(_raw(spark, data_dir), analyzer(spark, data_dir).stop_words)


def stem_lancaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lancaster (Paice/Husk) stem of every distinct normalised token."""
    words = normalize_tokens(spark, data_dir).select("token")
    return nz.stem_lancaster(words, read_table(spark, data_dir, "stem_rules"))


def lemmatize_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tokens replaced by their verb lemma from the lexicon tables."""
    return nz.lemmatize_verbs(normalize_tokens(spark, data_dir), read_table(spark, data_dir, "verb_lexicon"),
                              read_table(spark, data_dir, "verb_exceptions"))


# Reference SQL (DuckDB dialect) for the expression-only steps over raw tokens.

RAW_TOKENS_SQL = _TOKENS_CTE.format(text="text")

TOKEN_LOWERCASE_SQL = "SELECT doc_id, tok_idx, lower(token) AS token FROM (" + RAW_TOKENS_SQL + ")"

STRIP_PUNCTUATION_SQL = """
SELECT doc_id, tok_idx, token FROM (
  SELECT doc_id, tok_idx, regexp_replace(token, '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g') AS token
  FROM (""" + RAW_TOKENS_SQL + """)
) WHERE token <> ''
"""
