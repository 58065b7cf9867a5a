"""Telling rows that may join a table from those that cannot, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def mark_members(rows: DataFrame, key: Column, members: DataFrame, member: str, flag: str) -> DataFrame:
    """``rows`` with column ``flag``, true where ``key`` is among ``members[member]`` and, by chance, for a few others.

    The members are kept as a bitmap of hashes with a fixed size, at most 2 MB in 262,144 rows, which is broadcast.
    Rows that fail the test need not be shuffled for a join with ``members``; the more members there are, the fewer rows it spares.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    bits = members.select(place(F.col(member)).alias("at")).groupBy(F.shiftright("at", 6).alias("__word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("__bits"))
    placed = rows.withColumn("__at", place(key)).join(F.broadcast(bits), F.shiftright("__at", 6) == F.col("__word"), "left")
    marked = F.coalesce(F.expr("getbit(__bits, CAST(__at & 63 AS INT)) = 1"), F.lit(False))
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], marked.alias(flag))
