"""Global 0-based ranks without a single-partition window.

The rows are written once, range-partitioned and sorted, so that the
concatenation of the part files in part-number order is sorted. Reading the
table back, each row's rank is the number of rows in earlier files plus its
row index inside its file. Only the per-file row counts (one row per file) pass
through a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def write_sorted(df: DataFrame, order: list[Column | str], path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet files whose concatenation in file order is sorted."""
    df.orderBy(*order).write.mode(mode).parquet(path)


def read_ranked(df_path: str, spark, rank_col: str = "seq") -> DataFrame:
    """Read a table written by :func:`write_sorted` and add its global rank."""
    t = spark.read.parquet(df_path)
    cols = t.columns
    meta = t.select(*cols, F.col("_metadata.file_name").alias("__file"),
                    F.col("_metadata.row_index").alias("__row"))
    part = F.regexp_extract("__file", r"^part-(\d+)", 1).cast("long")
    chunk = F.regexp_extract("__file", r"-c(\d+)\.", 1).cast("long")
    counts = meta.groupBy("__file").agg(F.count(F.lit(1)).alias("__n")) \
        .select("__file", part.alias("__part"), F.coalesce(chunk, F.lit(0)).alias("__chunk"), "__n")
    w = Window.orderBy("__part", "__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__file", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    ranked = meta.join(F.broadcast(offsets), "__file")
    return ranked.select((F.col("__off") + F.col("__row")).cast("long").alias(rank_col), *cols)


def global_rank(df: DataFrame, order: list[Column | str], path: str, rank_col: str = "seq") -> DataFrame:
    """``df`` with ``rank_col`` = 0-based rank in ``order``; stores the sorted rows at ``path``."""
    write_sorted(df, order, path)
    return read_ranked(path, df.sparkSession, rank_col)
