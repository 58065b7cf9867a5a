"""Best-fit packing of documents into training sequences of several permitted lengths.

Each task packs its own rows in blocks of bounded size, so that texts are never shuffled
and a lost task is simply packed again. Within a block, the longest documents come first. Each goes to the
open sequence that it fills best; if none has room, the length with the lowest cost for each
token that the rest of the block can bring is opened. At the end each sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.llm.words import hash_words, slices, text_bytes

CAPACITIES = (512, 1024, 2048, 4096)
BLOCK_DOCS, BLOCK_BYTES = 4096, 32 << 20


def sequence_cost(capacity: int) -> float:
    """Relative cost of a training sequence: linear layers, attention, and a fixed part that speaks against many short ones."""
    return 64 + capacity + capacity ** 2 / 32768


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """Sequences as (capacity, numbers of the items inside). No item is longer than the largest capacity."""
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    left, rooms, bins = sum(lengths), [], []
    for i in order:
        at = bisect_left(rooms, (lengths[i], -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            size = min((s for s in sizes if s >= lengths[i]), key=lambda s: (sequence_cost(s) / max(1, min(s, left)), s))
            room, number = size, len(bins)
            bins.append([])
        bins[number].append(i)
        left -= lengths[i]
        if room > lengths[i]:
            insort(rooms, (room - lengths[i], number))
    return [(next(s for s in sizes if s >= sum(lengths[i] for i in own)), own) for own in bins]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """One row per training sequence: capacity, n_tokens, and its pieces in order.

    Tokens are words (runs without white space), and one more ends each document. A piece is (doc_id, first_word, n_words, text);
    documents longer than the largest capacity are cut into several pieces. Every word is in exactly one piece.
    Documents without words (null, empty or blank) are in no sequence.
    """
    longest = max(capacities)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, int, int, str]] = []  # id, first word, words, tokens, text
        held = 0

        def sequences() -> pa.RecordBatch:
            bins = pack([piece[3] for piece in waiting], capacities)
            rows = [{"capacity": size, "n_tokens": sum(waiting[i][3] for i in own),
                     "pieces": [dict(zip(("doc_id", "first_word", "n_words", "text"), (*waiting[i][:3], waiting[i][4]), strict=True)) for i in own]} for size, own in bins]
            waiting.clear()
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for begin, part in slices(batch["text"]):
                data, offsets = text_bytes(part)
                _, byte, at = hash_words(data, offsets)
                for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    starts = np.append(byte[a:b], offsets[i + 1])
                    for first in range(0, b - a, longest):
                        end = min(first + longest, b - a)
                        if end - first == longest and end == b - a:  # the token that ends the document needs room
                            end -= 1
                        pieces = [(first, end)] if end == b - a or end - first == longest else [(first, end), (end, b - a)]
                        for x, y in pieces:
                            waiting.append((batch["id"][begin + i].as_py(), x, int(y - x), int(y - x + (y == b - a)), data[starts[x]:starts[y]].tobytes().decode()))
                            held += int(starts[y] - starts[x])
                    if len(waiting) >= BLOCK_DOCS or held >= BLOCK_BYTES:
                        yield sequences()
                        held = 0
        if waiting:
            yield sequences()

    piece = pa.struct([("doc_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("text", pa.string())])
    schema = pa.schema([("capacity", pa.int64()), ("n_tokens", pa.int64()), ("pieces", pa.list_(piece))])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        read, "capacity long, n_tokens long, pieces array<struct<doc_id: bigint, first_word: bigint, n_words: bigint, text: string>>")
