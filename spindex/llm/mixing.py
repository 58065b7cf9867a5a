"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight at evenly spaced times of the training run, linear in between. The
integral of its schedule is its share of all words that the run reads; a source too small for its share is read
a few times at most, and the others take over the rest. The documents of a source follow each other in
an order given by a hash of their ids, again and again until its target is met. The point where a
document begins in that sequence is a demand for words; the time at which the schedule's cumulative demand
reaches it is the document's position in the run. Sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindex.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 2000


def source_targets(sizes: DataFrame, schedules: DataFrame, most_repeats: int = 3, budget: float = 1.0) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words to read, and ``schedule``, the pieces of its weight curve.

    Sources share ``budget`` times the sum of all sizes by weight; none gets more than ``most_repeats`` times its size, and
    the excess goes to the others by weight. Sources without a schedule get nothing. The table has one row per source.
    """
    curve = F.when(F.size("weights") == 1, F.concat("weights", "weights")).otherwise(F.col("weights"))
    weighted = schedules.select(F.col("source").alias("__source"), curve.alias("w"))
    # before: what the pieces up to this one ask for; each piece is one time step long
    piece = lambda i: F.struct((F.aggregate(F.slice("w", 1, i + 1), F.lit(0.0), lambda a, x: a + x) - (F.get("w", F.lit(0)) + F.get("w", i)) / 2).alias("before"),
                               F.get("w", i).alias("rate"), (F.get("w", i + 1) - F.get("w", i)).alias("slope"), i.alias("step"))
    steps = F.size("w") - 1
    area = F.aggregate("w", F.lit(0.0), lambda a, x: a + x) - (F.get("w", F.lit(0)) + F.element_at("w", -1)) / 2
    shares = sizes.join(weighted, F.col("source").eqNullSafe(F.col("__source")), "left").select(
        "source", "source_size", F.coalesce(area / steps, F.lit(0.0)).alias("weight"), area.alias("area"),
        F.transform(F.sequence(F.lit(0), steps - 1), piece).alias("schedule"))
    # In order of size by weight, the sources that reach their limit come first. The level, words per unit of weight,
    # rises as long as sources are limited and falls after that, so its maximum is the one that holds.
    limit = F.col("source_size") * float(most_repeats)
    order = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    earlier, rest, everyone = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everyone) * float(budget) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = shares.withColumn("level", F.try_divide(left, F.sum("weight").over(rest)))
    return level.withColumn("target", F.least(limit, F.coalesce(F.max("level").over(everyone) * F.col("weight"), F.lit(0.0)))) \
        .select("source", "source_size", "target", "area", "schedule")


def _time_of(share: Column) -> Column:
    """The time, from 0 to 1, at which a schedule has asked for this share of its words."""
    demand = share * F.col("area")
    piece = F.element_at(F.filter("schedule", lambda s: s["before"] <= demand), -1)
    more = demand - piece["before"]
    within = F.when(more <= 0, 0.0).otherwise(2 * more / (piece["rate"] + F.sqrt(F.greatest(piece["rate"] ** 2 + 2 * piece["slope"] * more, F.lit(0.0)))))
    return (piece["step"] + within) / F.size("schedule")


def mix_sources(docs: DataFrame, schedules: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most_repeats: int = 3, budget: float = 1.0) -> DataFrame:
    """(``id_col``, size, source_size, target, taken, readings): how the mix reads each document, sorted by first position.

    ``schedules`` holds (source, weights array<double>), not negative. ``size`` counts words, ``taken`` those that the mix
    reads, repeats included; ``readings`` lists (position, repeat, words), in order. The last reading of a source ends where its target
    is met, so it may cover only the first words of a document. Ids are unique; a null source is a source of its own.
    Null and empty texts have no words and no readings. The result does not depend on row order or partitions.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(F.col(id_col)).alias("order"),
                                   F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    # A source may hold most rows: they are numbered in buckets, and only the buckets' sums are added up by source.
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(max(1, rows.count() // BUCKET_ROWS))))
    buckets = materialize(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, most_repeats, budget)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start")) \
        .join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    starts = materialize(starts.withColumnsRenamed({"source": "__source", "bucket": "__bucket"}), "starts")
    within = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("__source")) & (F.col("bucket") == F.col("__bucket")))

    begin = lambda repeat: F.col("bucket_start") + F.col("start") + repeat * F.col("source_size")
    words = lambda repeat: F.least("size", F.round("target").cast("long") - begin(repeat))
    repeats = F.filter(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda r: words(r) > 0)
    readings = F.transform(repeats, lambda r: F.struct(_time_of(begin(r) / F.col("target")).alias("position"), r.alias("repeat"), words(r).alias("words")))
    taken = F.aggregate(repeats, F.lit(0).cast("long"), lambda total, r: total + words(r))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), readings.alias("readings")) \
        .orderBy(F.get("readings", F.lit(0))["position"].asc_nulls_last(), id_col)


def training_order(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of ``docs`` per reading in the result ``mix`` of :func:`mix_sources`, sorted by position, with the reading as column ``reading``."""
    readings = mix.select(F.col(id_col).alias("__id"), F.explode("readings").alias("__reading"))
    kept = [c for c in docs.columns if c != "reading"]
    return docs.join(readings, docs[id_col] == F.col("__id")).select(*kept, F.col("__reading").alias("reading")).orderBy("reading.position", id_col)
