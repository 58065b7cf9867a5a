"""The document analyzer and the vocabulary job behind it.

Analysis runs in this order: lowercase, tokenize, keep letter tokens, stem,
drop stop words, and only then number the surviving terms from 0. Because the
stop-word test applies to stems, ``this`` and ``was`` survive as ``thi`` and
``wa``.

Stemming is a vocabulary job: the distinct tokens are stemmed once, the
``(token, stem, is_stop)`` table is checkpointed, and occurrences are joined to
it. The vocabulary grows much more slowly than the corpus, so the expensive
per-word work stays small. It is broadcast when its row count, measured after
materialisation, is under a limit. Of a larger one only the commonest tokens are
broadcast, and the few occurrences of the others are stemmed in place, so that
occurrences are not shuffled to find their stems.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindex.session import materialize

from spindex.functions.porter import porter_stem, stem_porter_chain
from spindex.functions.text import DEFAULT_STOP_WORDS, is_letters, token_array

# Up to about this many rows of a vocabulary are broadcast to the occurrence side, the commonest tokens first.
VOCABULARY_BROADCAST_ROWS = 1_000_000
# Tokens whose stem is a stop word are removed inside each task when there are
# at most this many of them; beyond it, occurrences are filtered after the join.
STOP_TOKEN_INLINE_LIMIT = 50_000


@dataclass(frozen=True)
class AnalyzerSettings:
    """How text is turned into index terms; stored beside every index."""

    ascii_only: bool = False
    stemmer: str = "porter"
    stop_words: tuple[str, ...] = field(default=DEFAULT_STOP_WORDS)

    def __post_init__(self) -> None:
        object.__setattr__(self, "stop_words", tuple(sorted(set(self.stop_words))))

    def to_json(self) -> str:
        d = asdict(self)
        d["stop_words"] = sorted(set(self.stop_words))
        return json.dumps(d, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "AnalyzerSettings":
        d = json.loads(text)
        return AnalyzerSettings(ascii_only=bool(d["ascii_only"]), stemmer=str(d["stemmer"]),
                                stop_words=tuple(d["stop_words"]))


def load_stop_words(stop_words: DataFrame) -> DataFrame:
    """Clean a (word, list_name) table: trim, lowercase, drop empty or null, dedupe."""
    w = F.lower(F.regexp_replace(F.col("word"), r"(?U)^\s+|\s+$", ""))
    return (stop_words.select("list_name", w.alias("word"))
            .where(F.col("word").isNotNull() & (F.col("word") != "") & F.col("list_name").isNotNull())
            .distinct())


def stop_word_list(stop_words: DataFrame, list_name: str = "default") -> tuple[str, ...]:
    """The cleaned words of one list, fetched once for use as a literal set."""
    rows = (load_stop_words(stop_words).where(F.col("list_name") == list_name)
            .select("word").collect())
    return tuple(sorted(r.word for r in rows))


def settings_from_table(stop_words: DataFrame, list_name: str = "default", **kw) -> AnalyzerSettings:
    return AnalyzerSettings(stop_words=stop_word_list(stop_words, list_name), **kw)


# ---------------------------------------------------------------- tokens

# Inputs below this size are spread over all task slots before they are tokenized.
SMALL_INPUT_BYTES = 1 << 30
REPEATED_KEY_BROADCAST_ROWS = 1_000_000


def drop_exact_copies(df: DataFrame, key: str) -> DataFrame:
    """``df`` with rows that are exact copies counted once, without shuffling whole rows.

    Only the key column is shuffled to find keys that occur more than once (the
    set is size-checked and broadcast); rows with a unique key pass through in
    place, and only rows of repeated keys are de-duplicated.
    """
    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(key)
    n = repeated.limit(REPEATED_KEY_BROADCAST_ROWS + 1).count()
    if n == 0:
        return df
    side = F.broadcast(repeated) if n <= REPEATED_KEY_BROADCAST_ROWS else repeated
    unique = df.join(side, key, "left_anti")
    copies = df.join(side, key, "left_semi").dropDuplicates()
    return unique.unionByName(copies)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Deal an input that Spark estimates at under ``SMALL_INPUT_BYTES`` out to all task slots.

    A small table stored in one or two row groups would otherwise run on one or two cores. Larger inputs
    arrive as many file splits and are left alone. The estimate comes from the plan and starts no job.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    small = int(str(size)) < SMALL_INPUT_BYTES
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if small else df


def doc_token_arrays(docs: DataFrame, settings: AnalyzerSettings, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, toks): every token of each lowercased text, in order (tok_idx = array index)."""
    docs = spread_small_input(docs)
    return docs.select(F.col(id_col).alias("doc_id"), token_array(F.lower(F.col(text_col))).alias("toks"))


def raw_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               lowercase: bool = True) -> DataFrame:
    """(doc_id, tok_idx, token): every token of each text, numbered from 0."""
    text = F.lower(F.col(text_col)) if lowercase else F.col(text_col)
    exploded = docs.select(F.col(id_col).alias("doc_id"),
                           F.posexplode_outer(token_array(text)).alias("tok_idx", "token"))
    return exploded.where(F.col("token").isNotNull())


# ---------------------------------------------------------------- vocabulary

@dataclass
class Vocabulary:
    """Materialised (token, stem, is_stop, n) map with its measured size; ``n`` is how often the token occurs.

    Where the map is too large to be broadcast whole, tokens that occur more than ``common_above`` times are.
    """

    table: DataFrame
    n_rows: int
    stop_tokens: tuple[str, ...] | None
    settings: AnalyzerSettings
    common_above: float = 0

    @property
    def ascii_only(self) -> bool:
        return self.settings.ascii_only

    def with_stems(self, occurrences: DataFrame) -> DataFrame:
        """``occurrences`` of letter tokens (..., token) with ``stem`` and ``is_stop``."""
        side = self.table.select("token", "stem", "is_stop")
        if self.n_rows <= VOCABULARY_BROADCAST_ROWS:
            return occurrences.join(F.broadcast(side), "token")
        if self.stop_tokens is None:
            return occurrences.join(side, "token")
        common = self.table.where(F.col("n") > self.common_above).select("token", "stem")
        stem = F.coalesce("stem", stem_of(F.col("token"), self.settings))
        return occurrences.join(F.broadcast(common), "token", "left").select(
            *occurrences.columns, stem.alias("stem"), F.col("token").isin(list(self.stop_tokens)).alias("is_stop"))


def stem_of(token: Column, settings: AnalyzerSettings) -> Column:
    """The stem of one token, as :func:`stem_table` finds it for a table of them."""
    return porter_stem(token) if settings.stemmer == "porter" else token


def stem_table(words: DataFrame, settings: AnalyzerSettings, kept: tuple[str, ...] = ()) -> DataFrame:
    """(token, stem, is_stop, ``kept`` columns...) for a table of distinct tokens."""
    if settings.stemmer == "porter":
        stems = stem_porter_chain(words.select("token", *kept), "token", "stem")
    elif settings.stemmer == "none":
        stems = words.select("token", *kept, F.col("token").alias("stem"))
    else:
        raise ValueError(f"unknown stemmer {settings.stemmer!r}")
    stop = list(settings.stop_words)
    is_stop = F.col("stem").isin(stop) if stop else F.lit(False)
    return stems.select("token", "stem", is_stop.alias("is_stop"), *kept)


def vocabulary_table(token_arrays: DataFrame, settings: AnalyzerSettings, col: str = "toks") -> DataFrame:
    """(token, stem, is_stop, n) for every distinct letter token of ``token_arrays[col]`` (not materialised)."""
    # explode_outer: an inner explode makes the optimizer infer size(toks) > 0 and
    # push it into the scan, which would evaluate the whole tokenizer twice.
    words = (token_arrays.select(F.explode_outer(col).alias("token"))
             .where(is_letters(F.col("token"), settings.ascii_only)).groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return stem_table(words, settings, ("n",))


def build_vocabulary(token_arrays: DataFrame, settings: AnalyzerSettings,
                     col: str = "toks") -> Vocabulary:
    """Stem every distinct letter token of ``token_arrays[col]`` once and checkpoint the map."""
    return measured_vocabulary(materialize(vocabulary_table(token_arrays, settings, col), "vocabulary"), settings)


def measured_vocabulary(table: DataFrame, settings: AnalyzerSettings) -> Vocabulary:
    """Wrap a stored (token, stem, is_stop, n) table with its row count and small stop-token set."""
    n_rows = table.count()
    stop_df = table.where("is_stop").select("token")
    stop_rows = stop_df.limit(STOP_TOKEN_INLINE_LIMIT + 1).collect()
    stop_tokens = None if len(stop_rows) > STOP_TOKEN_INLINE_LIMIT else tuple(r.token for r in stop_rows)
    if n_rows <= VOCABULARY_BROADCAST_ROWS:
        return Vocabulary(table, n_rows, stop_tokens, settings)
    common_above = table.approxQuantile("n", [1 - VOCABULARY_BROADCAST_ROWS / n_rows], 0.001)[0]
    return Vocabulary(table, n_rows, stop_tokens, settings, common_above)


# ---------------------------------------------------------------- analysis

def analyze_arrays(token_arrays: DataFrame, vocab: Vocabulary, keys: list[str]) -> DataFrame:
    """(keys..., tok_idx, term): surviving terms with their index among all tokens."""
    occ = token_arrays.select(*keys, F.posexplode_outer("toks").alias("tok_idx", "token"))
    letters = occ.where(is_letters(F.col("token"), vocab.ascii_only))
    joined = vocab.with_stems(letters)
    return joined.where(~F.col("is_stop")).select(*keys, "tok_idx", F.col("stem").alias("term"))


def positioned_terms(token_arrays: DataFrame, vocab: Vocabulary, keys: list[str],
                     pos_col: str = "pos") -> DataFrame:
    """(keys..., pos, term): surviving terms numbered 0, 1, ... per key.

    When the tokens that stem to a stop word form a small set, each token array
    is filtered in place (letters only, no such token) by one array lambda and
    ``posexplode`` numbers the survivors in the same task, so no window and no
    shuffle by document is needed. Otherwise the occurrences are joined first
    and numbered with ``dense_rank``, which gives exact copies of a text the same positions.
    """
    if vocab.stop_tokens is not None:
        stops = list(vocab.stop_tokens)
        ascii_only = vocab.ascii_only

        def keep(t: Column) -> Column:
            return is_letters(t, ascii_only) & ~t.isin(stops) if stops else is_letters(t, ascii_only)
        occ = token_arrays.select(*keys, F.posexplode_outer(F.filter("toks", keep)).alias(pos_col, "token"))
        joined = vocab.with_stems(occ.where(F.col("token").isNotNull()))
        return joined.select(*keys, pos_col, F.col("stem").alias("term"))
    analyzed = analyze_arrays(token_arrays, vocab, keys)
    order = Window.partitionBy(*keys).orderBy("tok_idx")
    return analyzed.select(*keys, (F.dense_rank().over(order) - 1).cast("int").alias(pos_col), "term")


def kept_token_indexes(token_arrays: DataFrame, vocab: Vocabulary, keys: list[str]) -> DataFrame:
    """``token_arrays`` with ``kept``: for each index position of a text, the index of its token in ``toks``."""
    if vocab.stop_tokens is not None:
        dropped = list(vocab.stop_tokens)
        kept = lambda i: is_letters(F.get("toks", i), vocab.ascii_only) & ~F.get("toks", i).isin(dropped)
        indexes = F.when(F.size("toks") > 0, F.sequence(F.lit(0), F.size("toks") - 1)).otherwise(F.array().cast("array<int>"))
        return token_arrays.withColumn("kept", F.filter(indexes, kept))
    indexes = analyze_arrays(token_arrays, vocab, keys).groupBy(*keys).agg(F.array_sort(F.collect_set("tok_idx")).alias("kept"))
    return token_arrays.join(indexes, keys)


def analyze_texts(texts: DataFrame, settings: AnalyzerSettings, keys: list[str],
                  text_col: str) -> tuple[DataFrame, Vocabulary]:
    """Token arrays and vocabulary for a table of texts (documents or queries)."""
    arrays = spread_small_input(texts).select(*keys, token_array(F.lower(F.col(text_col))).alias("toks"))
    return arrays, build_vocabulary(arrays, settings)


def term_arrays(texts: DataFrame, settings: AnalyzerSettings, keys: list[str], text_col: str,
                out_col: str = "terms") -> DataFrame:
    """(keys..., terms): the ordered analyzed terms of each text (query side).

    Texts without surviving terms get an empty array. One group per text, whose
    size is bounded by the length of that text.
    """
    arrays, vocab = analyze_texts(texts, settings, keys, text_col)
    pt = positioned_terms(arrays, vocab, keys)
    grouped = pt.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("__pt"))
    arr = grouped.select(*keys, F.transform("__pt", lambda s: s["term"]).alias(out_col))
    return (texts.select(*keys).join(arr, keys, "left")
            .select(*keys, F.coalesce(F.col(out_col), F.array().cast("array<string>")).alias(out_col)))
