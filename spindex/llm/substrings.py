"""Removal of long passages that an earlier document already holds.

The corpus is read as a sparse De Bruijn graph: word k-mers are its edges, chosen
so that every window of ``width`` words holds one. Joins find the edges that
several texts share, and neighbouring shared edges of a text are compacted into
one path. Only the stretches of text around such paths can hold a repeated window;
there, every window is compared, by source coordinates, with the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.llm.membership import mark_members
from spindex.llm.words import U64, hash_words, mix, rolling_windows, slices, text_bytes
from spindex.session import materialize

EDGE_WORDS = 10


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _chosen(edges: np.ndarray, run: int) -> np.ndarray:
    """Places of the edges that are the least of some ``run`` neighbouring ones."""
    least = _sliding(edges, run, np.minimum)
    edge = np.zeros(run - 1, U64)
    return np.flatnonzero(edges == _sliding(np.concatenate([edge, least, edge]), run, np.maximum))


def _edges(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch["text"]):
                words, _, at = hash_words(*text_bytes(part))
                places, hashes, same = [], [], []
                for a, b in zip(at[:-1], at[1:], strict=True):
                    own = words[a:b]
                    edges = rolling_windows(own, EDGE_WORDS) if len(own) >= width else own[:0]
                    place = _chosen(edges, width - EDGE_WORDS + 1) if len(own) >= width else np.zeros(0, np.int64)
                    places.append(place.astype(np.int32))
                    hashes.append(edges[place].view(np.int64))
                    same.append(rolling_windows(own, len(own))[0].astype(np.int64) if len(own) else 0)
                yield pa.record_batch({"id": batch["id"].slice(begin, len(part)), "n": pa.array(np.diff(at), pa.int64()), "same": pa.array(same, pa.int64()),
                                       "place": pa.array(places, pa.list_(pa.int32())), "edge": pa.array(hashes, pa.list_(pa.int64()))})
    return read


def _windows(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch["text"], 2 << 20):
                words, _, at = hash_words(*text_bytes(part))
                for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    own = words[a:b]
                    edges = np.array(batch["places"][begin + i].as_py())
                    path = np.zeros(len(own) + 1, np.int64)
                    np.add.at(path, np.maximum(edges + EDGE_WORDS - width, 0), 1)
                    np.add.at(path, edges + 1, -1)
                    place = np.flatnonzero(np.cumsum(path[:max(0, len(own) - width + 1)]) > 0)
                    if len(place):
                        check = rolling_windows(mix(own ^ U64(width)), width)[place] >> U64(32)
                        yield pa.record_batch({"id": pa.repeat(batch["id"][begin + i], len(place)), "place": pa.array(place.astype(np.int32)),
                                               "window": pa.array(rolling_windows(own, width)[place].view(np.int64)),
                                               "check": pa.array(check.astype(np.uint32).view(np.int32))})
    return read


def _cut(width: int):
    """Texts without the words that the windows at ``starts`` cover (all words if ``whole``), and how many these are."""
    def cut(column: pa.Array, starts: pa.Array, whole: pa.Array) -> pa.Array:
        out = []
        for begin, part in slices(column):
            data, offsets = text_bytes(part)
            _, byte, at = hash_words(data, offsets)
            for i in range(len(part)):
                own, text = byte[at[i]:at[i + 1]], part[i].as_py()
                places, removed = starts[begin + i].as_py(), 0
                if whole[begin + i].as_py():
                    text, removed = "", len(own)
                elif places:
                    change = np.zeros(len(own) + width + 1, np.int64)
                    np.add.at(change, np.array(places), 1)
                    np.add.at(change, np.array(places) + width, -1)
                    gone = np.cumsum(change)[:len(own)] > 0
                    removed = int(gone.sum())
                    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                    ends = np.append(own, offsets[i + 1])
                    text = b"".join(data[ends[a]:ends[b]].tobytes() for a, b in zip(turns[::2], turns[1::2], strict=True)).decode()
                out.append({"text": text, "n_words": len(own), "n_removed": removed})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``docs`` without the words that lie in a window of ``width`` words which also starts in a document with a smaller id.

    Ids are unique integers. The result has the columns of ``docs``, with ``text_col`` cut (kept words keep the white space
    after them), and one column ``repeats``: a struct of n_words and n_removed. Windows are judged on the input. Null texts stay null and
    have no words; texts of fewer than ``width`` words stay as they are.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = materialize(texts.mapInArrow(_edges(width), "id long, n long, same long, place array<int>, edge array<long>"), "edges").where(F.col("n") >= width)
    firsts = found.groupBy("n", "same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    edges = found.join(firsts.select("id"), "id", "left_semi").select("id", F.explode(F.arrays_zip("place", "edge")).alias("e")).select("id", "e.*")
    shared = edges.groupBy("edge").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("edge")
    paths = materialize(edges.join(shared, "edge").groupBy("id").agg(F.collect_list("place").alias("places")), "paths")
    on_paths = mark_members(texts, F.col("id"), paths, "id", "able").where("able").drop("able")
    windows = materialize(on_paths.join(paths, "id").mapInArrow(_windows(width), "id long, place int, window long, check int"), "windows")
    sources = windows.groupBy("window", "check").agg(F.min("id").alias("source"), F.max("id").alias("last")).where("source < last").select("window", "check", "source")
    later = windows.join(sources, ["window", "check"]).where("id > source").groupBy("id").agg(F.collect_list("place").alias("starts"))
    copies = found.join(firsts.where("copies > 1").select("n", "same", F.col("id").alias("first")), ["n", "same"]).where("id > first").select("id", F.lit(True).alias("whole"))
    marks = later.select("id", "starts", F.lit(False).alias("whole")).unionByName(copies.select("id", F.lit(None).cast("array<int>").alias("starts"), "whole"))
    marks = materialize(marks.select(F.col("id").alias("__id"), F.col("starts").alias("__starts"), F.col("whole").alias("__whole")), "repeats")
    # Marked so that a filter on the result does not run it again.
    cut = F.arrow_udf(_cut(width), "struct<text: string, n_words: bigint, n_removed: bigint>").asNondeterministic()
    # Only texts that may lose words are shuffled.
    able = mark_members(docs, F.col(id_col).cast("long"), marks, "__id", "__able")
    marked = able.where("__able").join(marks.hint("merge"), F.col(id_col) == F.col("__id"), "left")
    out = marked.unionByName(able.where(~F.col("__able")), allowMissingColumns=True).withColumn("__cut", cut(F.col(text_col), "__starts", "__whole"))
    return out.select(*[F.col("__cut.text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "repeats"],
                      F.struct("__cut.n_words", "__cut.n_removed").alias("repeats"))
