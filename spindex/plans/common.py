"""Shared inputs of the end-to-end jobs: corpora, analyzer settings, stored indexes.

Every job takes ``data_dir``, a folder holding the input tables as
``<name>.parquet``. Indexes are stored under the session's checkpoint folder;
within one process an index built for a corpus and analyzer is reused by later
searches instead of being rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindex.operators.analysis import AnalyzerSettings, settings_from_table
from spindex.operators.index import build_postings
from spindex.session import if_stored, scratch_path
from spindex.sources.index_store import read_index, write_index
from spindex.sources.tables import read_table

FILE_INDEX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])
DOCUMENT_INDEX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])
INDEX_SCHEMAS = {"text_files": FILE_INDEX_SCHEMA, "documents": DOCUMENT_INDEX_SCHEMA}

_STORED: dict[tuple[str, str, str, str], str] = {}
_SETTINGS: dict[tuple[str, str, str], AnalyzerSettings] = {}


def _version(spark: SparkSession, data_dir: str, table: str) -> str:
    """Names, sizes and times of a table's files, so that a replaced table is never answered from an old index."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return str(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def analyzer(spark: SparkSession, data_dir: str, list_name: str = "default") -> AnalyzerSettings:
    """Default analyzer settings, with the stop words of list ``list_name`` (read once per process)."""
    key = (data_dir, list_name, _version(spark, data_dir, "stop_words"))
    if key not in _SETTINGS:
        _SETTINGS[key] = settings_from_table(read_table(spark, data_dir, "stop_words"), list_name)
    return _SETTINGS[key]


def file_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) of the file corpus: doc_id is the stored path, case kept."""
    tf = read_table(spark, data_dir, "text_files")
    return tf.select(F.col("path").alias("doc_id"), F.col("content").alias("text"))


def document_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) of the shared documents table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def store_index(spark: SparkSession, corpus: DataFrame, settings: AnalyzerSettings, name: str,
                schema: T.StructType, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Build postings for ``corpus``, write them, and return the stored table."""
    postings, _ = build_postings(corpus, settings)
    path = path or scratch_path(spark, name)
    write_index(postings.select([F.col(f.name).cast(f.dataType) for f in schema.fields]),
                path, settings, mode=mode)
    return read_index(spark, path, schema, settings), path


def cached_index_path(spark: SparkSession, data_dir: str, table: str, settings: AnalyzerSettings) -> str:
    """Where the index of corpus ``table`` is stored; it is built on first use in this process."""
    key = (data_dir, table, settings.to_json(), _version(spark, data_dir, table))
    path = _STORED.get(key)
    if path is None or if_stored(lambda: spark.read.parquet(path)) is None:
        corpus = file_corpus(spark, data_dir) if table == "text_files" else document_corpus(spark, data_dir)
        _, _STORED[key] = store_index(spark, corpus, settings, f"index-{table}", INDEX_SCHEMAS[table])
    return _STORED[key]


def cached_index(spark: SparkSession, data_dir: str, table: str, settings: AnalyzerSettings) -> DataFrame:
    """The stored index of corpus ``table``."""
    return read_index(spark, cached_index_path(spark, data_dir, table, settings), INDEX_SCHEMAS[table], settings)


def remember_index(data_dir: str, table: str, settings: AnalyzerSettings, path: str) -> None:
    version = _version(SparkSession.getActiveSession(), data_dir, table)
    _STORED[(data_dir, table, settings.to_json(), version)] = path


def query_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, line_no, line) of all query batches; a null line reads as empty."""
    qb = read_table(spark, data_dir, "query_batches")
    return qb.select("batch_id", "line_no", F.coalesce("line", F.lit("")).alias("line")) \
        .dropDuplicates(["batch_id", "line_no"])
