"""Input tables with their declared schemas.

Every table is read with an explicit schema so that a file with drifted types
fails at the scan instead of being silently coerced downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "text_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
    "query_batches": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "query_stream": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("query", T.StringType()),
    ]),
    "index_segments": T.StructType([
        T.StructField("segment_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
    ]),
    "saved_index_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "doc_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
    "index_update_log": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]),
    "verb_lexicon": T.StructType([T.StructField("lemma", T.StringType())]),
    "verb_exceptions": T.StructType([
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
    "stem_rules": T.StructType([
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("ending", T.StringType()),
        T.StructField("intact_only", T.BooleanType()),
        T.StructField("remove_count", T.IntegerType()),
        T.StructField("append", T.StringType()),
        T.StructField("action", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "benchmark": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
