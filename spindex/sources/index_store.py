"""Parquet index storage with the analyzer settings saved beside the data.

Layout of an index folder::

    <path>/part-*.parquet     postings, range-partitioned and sorted by term, doc_id
    <path>/_analyzer/         one text line: the AnalyzerSettings as JSON
    <path>/_<name>/           further tables made from the postings when first needed

Folders whose names start with ``_`` are ignored by Parquet readers, so the
settings never mix with the postings. Writing fails when the folder exists
unless a mode says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindex.operators.analysis import AnalyzerSettings
from spindex.session import if_stored
from spindex.sources.published import publish, published

SETTINGS_DIR = "_analyzer"


def write_settings(spark: SparkSession, path: str, settings: AnalyzerSettings) -> None:
    (spark.range(1).select(F.lit(settings.to_json()).alias("value"))
     .write.mode("overwrite").text(f"{path}/{SETTINGS_DIR}"))


def read_settings(spark: SparkSession, path: str) -> AnalyzerSettings | None:
    stored = if_stored(lambda: spark.read.text(f"{path}/{SETTINGS_DIR}"))
    return AnalyzerSettings.from_json(stored.first().value) if stored else None


def write_index(postings: DataFrame, path: str, settings: AnalyzerSettings | None = None,
                mode: str = "errorifexists", sort_cols: tuple[str, ...] = ("term", "doc_id")) -> None:
    """Store postings as Parquet ordered by ``sort_cols``; fails if ``path`` exists in the default mode."""
    ordered = postings.orderBy(*sort_cols) if sort_cols else postings
    ordered.write.mode(mode).parquet(path)
    if settings is not None:
        write_settings(postings.sparkSession, path, settings)


def read_index(spark: SparkSession, path: str, schema: T.StructType | None = None,
               settings: AnalyzerSettings | None = None) -> DataFrame:
    """Load every file of a stored index; reject a different schema or analyzer."""
    df = spark.read.parquet(path)
    if schema is not None:
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in schema.fields]
        if got != want:
            raise ValueError(f"index at {path} has schema {got}, expected {want}")
        df = spark.read.schema(schema).parquet(path)
    if settings is not None:
        stored = read_settings(spark, path)
        if stored is None:
            raise ValueError(f"index at {path} has no saved analyzer settings")
        if stored != settings:
            raise ValueError(f"index at {path} was built with different analyzer settings")
    return df


def beside_index(spark: SparkSession, path: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` kept beside the index at ``path``: made and published on first use, and read from then on."""
    root = f"{path}/_{name}"
    found = published(spark, root)
    return spark.read.parquet(found[-1][1] if found else publish(spark, root, name, lambda folder: make().write.parquet(folder)))
