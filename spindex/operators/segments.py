"""Index segments: merging and compaction.

An index may be built incrementally as segments ``(segment_id, term, doc_id,
positions)``, later segments having larger ids. Merging concatenates all
segments' postings per term (duplicates kept, as legacy search expects);
compaction keeps, for each document, only the rows of its latest segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_postings(segments: DataFrame) -> DataFrame:
    """One row per term: every (doc_id, positions) pair of all segments, duplicates kept.

    Pairs are ordered by doc_id, then positions element-wise, then segment_id.
    """
    entry = F.struct("doc_id", "positions", F.col("segment_id").alias("__seg"))
    merged = segments.groupBy("term").agg(F.array_sort(F.collect_list(entry)).alias("__e"))
    return merged.select("term", F.transform("__e", lambda e: F.struct(
        e["doc_id"].alias("doc_id"), e["positions"].alias("positions"))).alias("postings"))


def compact_segments(segments: DataFrame) -> DataFrame:
    """Rows of each document's latest segment only, one per (term, doc_id)."""
    latest = segments.groupBy("doc_id").agg(F.max("segment_id").alias("segment_id"))
    return (segments.join(latest, ["doc_id", "segment_id"], "left_semi")
            .dropDuplicates(["term", "doc_id"])
            .select("term", "doc_id", "segment_id", "positions"))
