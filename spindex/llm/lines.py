"""Removal of repeated and nearly repeated lines: an exact set-similarity join.

A line is the set of its words, A-Z read as a-z. Words are ordered from rare to common by a
table of hashed counts, so that two similar lines share one of their first words (prefix
filter). Lines that share one are compared if their lengths and the places of the shared
word still allow the similarity and bitmaps of their words differ little enough, and then
on their full sets. Equal sets are compared once. Short lines can match only equal sets,
as one word more or less already makes them too different; they need no prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.llm.blocks import partners, place_in_blocks, whole_groups
from spindex.llm.membership import mark_members
from spindex.llm.words import U64, hash_words, mix, slices, text_bytes
from spindex.session import materialize

COUNTERS, PART = 1 << 20, 1 << 12
BLOCK_ROWS = 256
BITMAP_WORDS = 2
SLICE_BYTES = 2 << 20


def _word_sets(texts: pa.Array, rarity: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The word sets of all lines that have words; lines end at ``\\n``.

    Returns each line's text, its number there, where its words begin and how many there are, and the words of all lines,
    in each line by hash or, given ``rarity``, from rare to common.
    """
    data, offsets = text_bytes(texts)
    words, byte, at = hash_words(data, offsets, fold_case=True)
    breaks = np.flatnonzero(data == 10)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    line = np.searchsorted(breaks, byte) + text
    rare_first = line if rarity is None else line << 40 | np.minimum(rarity[(words % U64(COUNTERS)).astype(np.int64)], (1 << 40) - 1)
    order = np.lexsort((words, rare_first))
    words, line, text = words[order], line[order], text[order]
    new_line = np.diff(line, prepend=-1) > 0
    distinct = new_line.copy()
    distinct[1:] |= words[1:] != words[:-1]
    words, line, text, new_line = words[distinct], line[distinct], text[distinct], new_line[distinct]
    first = np.flatnonzero(new_line)
    text = text[first]
    number = line[first] - text - np.searchsorted(breaks, offsets[text])
    return text, number, first, np.diff(np.append(first, len(words))), words


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, part in slices(batch["text"], SLICE_BYTES):
            words, *_ = hash_words(*text_bytes(part), fold_case=True)
            counts += np.bincount((words % U64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    rows = counts.reshape(-1, PART)
    yield pa.record_batch({"part": pa.array(np.arange(len(rows))), "counts": pa.array(list(rows), pa.list_(pa.int64()))})


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros(PART, np.int64)
    for row in table["counts"]:
        total += row.values.to_numpy()
    return pa.table({"part": table["part"][:1], "counts": pa.array([total], pa.list_(pa.int64()))})


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often words occur, by their hash modulo ``COUNTERS``: 8 MB, whatever the corpus holds."""
    kind = "part long, counts array<bigint>"
    rows = texts.select("text").mapInArrow(_count_words, kind).groupBy("part").applyInArrow(_add, kind).toArrow()
    out = np.zeros((COUNTERS // PART, PART), np.int64)
    for part, counts in zip(rows["part"].to_pylist(), rows["counts"], strict=True):
        out[part] = counts.values.to_numpy()
    return out.reshape(-1)


def _prefixes(rarity: np.ndarray, similarity: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch["text"], SLICE_BYTES):
                text, line, first, n, words = _word_sets(part, rarity)
                if not len(first):
                    continue
                bit = words >> U64(56)
                bitmap = [np.bitwise_xor.reduceat(np.where(bit >> U64(6) == U64(k), U64(1) << (bit & U64(63)), U64(0)), first) for k in range(BITMAP_WORDS)]
                same = np.add.reduceat(mix(words), first)
                long = n >= similarity * (n + 1) - 1e-9  # similar to a set with one word more
                length = np.where(long, n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1, 0)
                in_prefix = np.arange(len(words)) - np.repeat(first, n) < np.repeat(length, n)
                in_prefix &= rarity[(words % U64(COUNTERS)).astype(np.int64)] > 1  # no other line has a word that occurs once
                ids = batch["id"].slice(begin, len(part)).take(pa.array(text))
                yield pa.record_batch({"id": ids, "line": pa.array(line.astype(np.int32)), "n": pa.array(n.astype(np.int32)),
                                       "same": pa.array(same.view(np.int64)),
                                       "bitmap": _lists(np.stack(bitmap, axis=1)[long].reshape(-1).view(np.int64), np.where(long, BITMAP_WORDS, 0)),
                                       "prefix": _lists(words[in_prefix].view(np.int64), np.add.reduceat(in_prefix, first, dtype=np.int64))})
    return read


def _chosen_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, part in slices(batch["text"], SLICE_BYTES):
            text, line, _, n, words = _word_sets(part)
            wanted = batch["lines"].slice(begin, len(part))
            owner = np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy())
            chosen = np.isin(text << 32 | line, owner << 32 | wanted.flatten().to_numpy())
            yield pa.record_batch({"id": batch["id"].slice(begin, len(part)).take(pa.array(text[chosen])), "line": pa.array(line[chosen].astype(np.int32)),
                                   "words": _lists(words[np.repeat(chosen, n)].view(np.int64), n[chosen])})


def _able(rows: pa.RecordBatch, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of an earlier and a later line (row numbers) that may match by length and place, and the overlap that each needs."""
    keys, side, ids, line, n, place = (rows[name].to_numpy() for name in ("key", "side", "id", "line", "n", "place"))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    two_sides = np.repeat(np.minimum.reduceat(side, first) < np.maximum.reduceat(side, first), np.diff(np.append(first, len(keys))))
    for a, b in partners(keys):
        overlap = similarity / (1 + similarity) * (n[a] + n[b]) - 1e-9
        able = np.minimum(n[a] - place[a], n[b] - place[b]) >= overlap  # words from the shared one on
        able &= (~two_sides[a] | (side[a] != side[b])) & ((ids[a] != ids[b]) | (line[a] != line[b]))
        a, b = a[able], b[able]
        ordered = (ids[a] < ids[b]) | (ids[a] == ids[b]) & (line[a] < line[b])
        yield np.where(ordered, a, b), np.where(ordered, b, a), overlap[able]


def _likely(similarity: float):
    """Rows of each key with a partner whose bitmap allows the similarity: each word that only one line has changes one bit."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            n, found = rows["n"].to_numpy(), np.zeros(len(rows), bool)
            bitmap = rows["bitmap"].flatten().to_numpy().view(U64).reshape(-1, BITMAP_WORDS)
            for a, b, overlap in _able(rows, similarity):
                close = np.bitwise_count(bitmap[a] ^ bitmap[b]).sum(axis=1, dtype=np.int64) <= n[a] + n[b] - 2 * overlap
                found[a[close]] = found[b[close]] = True
            if found.any():
                yield rows.filter(pa.array(found)).drop_columns(["bitmap"])
    return read


def _later_matches(similarity: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            n, found = rows["n"].to_numpy().astype(np.int64), np.zeros(len(rows), bool)
            first = np.cumsum(n) - n
            values, words = np.unique(rows["words"].flatten().to_numpy().view(U64), return_inverse=True)
            held = np.repeat(np.arange(len(n)), n) * len(values) + words  # sorted, as the words of each line are
            for a, b, overlap in _able(rows, similarity):
                a, b, overlap = a[~found[b]], b[~found[b]], overlap[~found[b]]
                if len(a):
                    ends = np.cumsum(n[a])
                    own = words[np.arange(ends[-1]) + np.repeat(first[a] - ends + n[a], n[a])] + np.repeat(b, n[a]) * len(values)
                    both = held[np.minimum(np.searchsorted(held, own), len(held) - 1)] == own
                    found[b[np.add.reduceat(both, ends - n[a], dtype=np.int64) >= overlap]] = True
            if found.any():
                yield pa.record_batch({"id": rows["id"].filter(pa.array(found)), "line": rows["line"].filter(pa.array(found))})
    return read


def _without_lines(column: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(column, removed, strict=True):
        text, gone = text.as_py(), set(gone.as_py() or ())
        out.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone) if gone else text)
    return pa.array(out, pa.string())


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.9) -> DataFrame:
    """``docs`` without the lines whose word set has a Jaccard similarity of at least ``similarity`` to an earlier line's.

    Ids are unique integers; lines are ordered by id and place. The result has the columns of ``docs`` and ``removed_lines``,
    the count. Lines without words stay, as do null and empty texts. A text may lose all its lines and is then empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = materialize(texts.mapInArrow(_prefixes(word_counts(texts), similarity),
                                         "id long, line int, n int, same long, bitmap array<long>, prefix array<long>"), "lines")
    firsts = materialize(found.groupBy("same", "n").agg(F.min(F.struct("id", "line", "bitmap", "prefix")).alias("first")).select("same", "n", "first.*"), "lines")
    words = firsts.select("id", "line", "n", "bitmap", F.posexplode("prefix").alias("place", "word"))
    shared = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shared-words")
    by_key = lambda rows: rows.repartition("key").sortWithinPartitions("key")
    # Few words have more lines than a block, so the rows are shuffled once, to the blocks.
    met = mark_members(words, F.col("word"), shared, "word", "shared").where("shared").join(shared.where(F.col("members") > BLOCK_ROWS), "word", "left")
    placed = place_in_blocks(met.withColumn("members", F.coalesce("members", F.lit(1))), "word", "members", F.struct("id", "line"), BLOCK_ROWS)
    likely = materialize(by_key(placed.select("key", "side", "id", "line", "n", "place", "bitmap")).mapInArrow(
        _likely(similarity), "key long, side int, id long, line int, n int, place int"), "likely")
    compared = mark_members(texts, F.col("id"), likely, "id", "able").where("able").join(likely.groupBy("id").agg(F.collect_set("line").alias("lines")), "id")
    sets = compared.mapInArrow(_chosen_sets, "id long, line int, words array<long>")
    matches = by_key(likely.join(sets, ["id", "line"]).select("key", "side", "id", "line", "n", "place", "words")) \
        .mapInArrow(_later_matches(similarity), "id long, line int").distinct().withColumn("matched", F.lit(True))
    judged = firsts.join(matches, ["id", "line"], "left").select("same", "n", F.col("id").alias("first"), F.col("line").alias("first_line"), "matched")
    copy = (F.col("id") != F.col("first")) | (F.col("line") != F.col("first_line")) | F.col("matched")
    removed = materialize(found.join(judged, ["same", "n"]).where(copy).groupBy(F.col("id").alias("__id")).agg(F.collect_list("line").alias("__lines")), "removed-lines")
    cut = F.arrow_udf(_without_lines, "string").asNondeterministic()  # so that a filter on the result does not run it again
    kept = [c for c in docs.columns if c != "removed_lines"]
    # Only texts that may lose lines are shuffled. Lists of lines take far more memory than their files do, so they are never broadcast.
    able = mark_members(docs, F.col(id_col).cast("long"), removed, "__id", "__able")
    shorter = able.where("__able").join(removed.hint("merge"), F.col(id_col) == F.col("__id"), "left").select(
        *[cut(F.col(c), "__lines").alias(c) if c == text_col else F.col(c) for c in kept],
        F.coalesce(F.array_size("__lines"), F.lit(0)).alias("removed_lines"))
    return able.where(~F.col("__able")).select(*kept, F.lit(0).alias("removed_lines")).unionByName(shorter)
