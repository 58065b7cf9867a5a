"""Corpus change feed: applying it to the corpus and to the positional index.

A store is a folder of updates, each published as a whole: the document versions it brings, their
postings, the ids of the changes it took in and those with an unknown op. The first update holds the
base corpus. Readers leave out what a later update replaced or deleted, so an update writes only
what changed; after ``MOST_UPDATES`` they are merged into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.operators import changes as ch
from spindex.operators.analysis import AnalyzerSettings, doc_token_arrays, measured_vocabulary, positioned_terms, vocabulary_table
from spindex.operators.index import build_postings, postings_from_occurrences
from spindex.plans.common import analyzer
from spindex.session import materialize, scratch_path
from spindex.sources.index_store import read_settings, write_settings
from spindex.sources.published import publish, published
from spindex.sources.tables import SCHEMAS, read_table

N_BUCKETS = 16
MOST_UPDATES = 32
INDEX_SORT = ["term", "doc_id"]
INDEX_SCHEMA = "term string, doc_id string, positions array<int>"


def base_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = read_table(spark, data_dir, "text_files")
    return tf.dropDuplicates(["path"]).select("path", "content", "modified_at",
                                              F.lit(None).cast("long").alias("last_change_id"),
                                              F.lit(False).alias("deleted"))


def _updates(spark: SparkSession, root: str) -> list[str]:
    """The folders that make up the store, from its last merged one on."""
    found = published(spark, root)
    merged = max((i for i, (step, _) in enumerate(found) if step == "whole"), default=0)
    return [path for _, path in found[merged:]]


def _stored(spark: SparkSession, updates: list[str], table: str) -> DataFrame:
    """``table`` of all updates, with each row's place in the list as column ``update``."""
    tables = [spark.read.parquet(f"{path}/{table}").withColumn("update", F.lit(i)) for i, path in enumerate(updates)]
    return reduce(DataFrame.unionByName, tables)


def _current(spark: SparkSession, root: str, table: str, key: str) -> DataFrame:
    """Rows of ``table`` whose document no later update replaced."""
    updates = _updates(spark, root)
    rows = _stored(spark, updates, table)
    if len(updates) > 1:
        changed = _stored(spark, updates, "corpus").where("update > 0")
        latest = changed.groupBy(F.col("path").alias(key)).agg(F.max("update").alias("latest"))
        rows = rows.join(latest, key, "left").where(F.col("latest").isNull() | (F.col("update") == F.col("latest"))).drop("latest")
    return rows.drop("update")


def live_corpus(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "corpus", "path").where(~F.col("deleted")).select("path", "content", "modified_at")


def live_index(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "index", "doc_id").select("term", "doc_id", "positions")


def applied_changes(spark: SparkSession, root: str) -> DataFrame:
    """(change_id, applied_at) of every change taken in."""
    return _stored(spark, _updates(spark, root), "applied").drop("update")


def quarantined_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes left out because their op is unknown."""
    return _stored(spark, _updates(spark, root), "quarantine").drop("update")


def _publish_update(spark: SparkSession, root: str, step: str, corpus: DataFrame, applied: DataFrame, quarantine: DataFrame,
                    settings: AnalyzerSettings | None, postings: DataFrame | None = None) -> None:
    def write(folder: str) -> None:
        corpus.write.parquet(f"{folder}/corpus")
        applied.write.parquet(f"{folder}/applied")
        quarantine.write.parquet(f"{folder}/quarantine")
        if settings is not None:
            rows = postings
            if rows is None:
                live = spark.read.parquet(f"{folder}/corpus").where(~F.col("deleted"))
                rows, _ = build_postings(live.select(F.col("path").alias("doc_id"), F.col("content").alias("text")), settings)
            rows.sortWithinPartitions(*INDEX_SORT).write.parquet(f"{folder}/index")
            write_settings(spark, f"{folder}/index", settings)

    publish(spark, root, step, write)


def open_store(spark: SparkSession, data_dir: str, root: str, settings: AnalyzerSettings | None = None) -> None:
    """Start a store with the base corpus and, given ``settings``, its index; an existing one goes on as it is."""
    updates = _updates(spark, root)
    if not updates:
        _publish_update(spark, root, "whole", base_corpus(spark, data_dir),
                        spark.createDataFrame([], "change_id long, applied_at timestamp"),
                        spark.createDataFrame([], SCHEMAS["doc_changes"]), settings)
    elif settings is not None and read_settings(spark, f"{updates[0]}/index") != settings:
        raise ValueError(f"the index at {root} is missing or was built with different analyzer settings")


def apply_changes(spark: SparkSession, changes: DataFrame, root: str, settings: AnalyzerSettings | None = None) -> None:
    """Take in the changes that the store has not seen, as one update; without new ones nothing is written."""
    seen = applied_changes(spark, root).select("change_id")
    fresh = materialize(changes.select(*SCHEMAS["doc_changes"].fieldNames()).join(seen, "change_id", "left_anti")
                        .dropDuplicates(["change_id"]), "fresh-changes")
    if fresh.isEmpty():
        return
    good, bad = ch.clean_changes(fresh)
    versions = ch.versions_from_changes(ch.winning_changes(good, _current(spark, root, "corpus", "path")))
    _publish_update(spark, root, "changes", versions, fresh.select("change_id", F.current_timestamp().alias("applied_at")), bad, settings)
    if len(_updates(spark, root)) > MOST_UPDATES:
        merge_updates(spark, root, settings)


def merge_updates(spark: SparkSession, root: str, settings: AnalyzerSettings | None = None) -> None:
    """Publish the store's current rows as one update that stands for all before it."""
    _publish_update(spark, root, "whole", _current(spark, root, "corpus", "path"), applied_changes(spark, root),
                    quarantined_changes(spark, root), settings, None if settings is None else live_index(spark, root))


def apply_doc_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current content of every live path after the change feed.

    ``root`` keeps the store; called again with it, only changes that it has not seen count.
    """
    root = root or scratch_path(spark, "corpus")
    open_store(spark, data_dir, root)
    apply_changes(spark, read_table(spark, data_dir, "doc_changes"), root)
    return live_corpus(spark, root)


def update_index_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The file index brought up to date with the change feed, indexing only changed documents.

    ``root`` keeps corpus, index and applied change ids. A run that stopped at any point can be
    repeated: what it had not published has no effect.
    """
    root = root or scratch_path(spark, "incremental")
    settings = analyzer(spark, data_dir)
    open_store(spark, data_dir, root, settings)
    apply_changes(spark, read_table(spark, data_dir, "doc_changes"), root, settings)
    return live_index(spark, root)


def resume_index_build(spark: SparkSession, data_dir: str, root: str | None = None,
                       n_buckets: int = N_BUCKETS, max_chunks: int | None = None) -> DataFrame:
    """Build (or finish building) the file index in restartable chunks, one per bucket of paths.

    Corpus, vocabulary and each bucket's postings are published under ``root`` when complete. Calling
    it again with the same ``root`` does only what is missing. ``max_chunks`` ends a run after so many buckets.
    """
    root = root or scratch_path(spark, "resumable")
    settings = analyzer(spark, data_dir)
    done = dict(published(spark, root))

    def finish(step: str, table: DataFrame) -> str:
        if step not in done:
            done[step] = publish(spark, root, step, lambda folder: table.write.parquet(folder))
        return done[step]

    bucketed = base_corpus(spark, data_dir).withColumn("bucket", ch.bucket_of(F.col("path"), n_buckets))
    corpus = spark.read.parquet(finish(f"corpus in {n_buckets} buckets", bucketed.repartition("bucket", "path").sortWithinPartitions("bucket")))
    docs = corpus.select(F.col("path").alias("doc_id"), F.col("content").alias("text"), "bucket")
    steps = [f"bucket {b} of {n_buckets}" for b in range(n_buckets)]
    pending = [b for b, step in enumerate(steps) if step not in done][:max_chunks]
    if pending:
        words = vocabulary_table(doc_token_arrays(docs.drop("bucket"), settings), settings)
        vocab = measured_vocabulary(spark.read.parquet(finish("counted vocabulary", words)), settings)
    for b in pending:
        arrays = doc_token_arrays(docs.where(F.col("bucket") == b).drop("bucket"), settings)
        finish(steps[b], postings_from_occurrences(positioned_terms(arrays, vocab, ["doc_id"])).sortWithinPartitions(*INDEX_SORT))
    built = [done[step] for step in steps if step in done]
    return spark.read.parquet(*built) if built else spark.createDataFrame([], INDEX_SCHEMA)
