"""SentencePiece (BPE) encoding and decoding of text columns by suffix-array matching.

The different words of a batch are joined into one text, whose suffixes are sorted as far as
the longest piece reaches. A binary search for every piece gives the range of its occurrences; these
are edges from one place of the text to another. Sorted by word, score and position, the edges are then relaxed for
all words at once: in each round every word takes its best edge that spans exactly two current
symbols, until none is left, which is the merge order of the model.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spindex.llm.words import slices

SPACE = "▁"
LONG_WORD = 256
SLICE_BYTES = 1 << 20
KNOWN_IDS = 2 << 20


@dataclass
class Pieces:
    """A model's pieces: ``text`` and ``score`` by id, ``usable`` for those that text can match, ``byte_ids`` of the 256 bytes."""

    text: list[str]
    score: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self) -> None:
        ids = [i for i in range(len(self.text)) if self.usable[i]]
        letters = sorted({c for i in ids for c in self.text[i]})
        if len(letters) >= 0xFFFF:
            raise ValueError("the pieces hold too many different characters")
        self.letters = {c: k + 1 for k, c in enumerate(letters)}
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.full(len(letters) + 1, -1, np.int64)
        for i in ids:
            if len(self.text[i]) == 1:
                self.single[self.letters[self.text[i]]] = i
        self.longer = np.array([i for i in ids if len(self.text[i]) > 1], np.int64)
        self.depth = -(-max([4, *(len(self.text[i]) for i in ids)]) // 4) * 4
        self.lengths = np.array([len(self.text[i]) for i in self.longer], np.int64)
        key = np.zeros((len(self.longer), self.depth), ">u2")
        for row, i in zip(key, self.longer, strict=True):
            row[:len(self.text[i])] = [self.letters[c] for c in self.text[i]]
        last = np.where(np.arange(self.depth) < self.lengths[:, None], key, 0xFFFF).astype(">u2")
        self.low, self.high = (np.ascontiguousarray(x).view(f"S{2 * self.depth}").ravel() for x in (key, last))
        byte = {int(i): bytes([k]) for k, i in enumerate(self.byte_ids)}
        raw = [byte.get(i) or (x.replace(SPACE, " ").encode() if self.usable[i] else b"") for i, x in enumerate(self.text)]
        self.raw, self.raw_at = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        self.rank = np.unique(-self.score, return_inverse=True)[1]
        cut = "" if "\n" in self.letters else "\n"  # no piece goes over a character that is in none
        self.word = re.compile(f"{SPACE}+[^{SPACE}{cut}]*|[^{SPACE}{cut}]+" + (cut and f"|{cut}+"))


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback, whose text is otherwise left as it is."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    usable = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in ids])
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if not all(model.is_byte(int(i)) for i in byte_ids):
        raise ValueError(f"{model_file}: the model has no pieces for single bytes")
    return Pieces([model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids]), usable, byte_ids)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's rank among the different ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.zeros(len(keys), np.uint64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return order, ranks


def _edges(codes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, piece id) of every occurrence of a piece of two or more characters in the coded text, which ends in 0.

    Suffixes are sorted by their first four characters, then by twice as many each time, until the longest piece is covered.
    """
    padded = np.concatenate([codes, np.zeros(pieces.depth, np.uint16)])
    wide = padded.astype(np.uint64)
    n, width = len(codes), 4
    order, ranks = _ranks(wide[:n] << 48 | wide[1:n + 1] << 32 | wide[2:n + 2] << 16 | wide[3:n + 3])
    while width < pieces.depth:
        ranks <<= 32
        ranks[:-width] |= ranks[width:] >> 32
        order, ranks = _ranks(ranks)
        width *= 2
    suffixes = np.lib.stride_tricks.sliding_window_view(padded.astype(">u2"), pieces.depth)
    ordered = suffixes[order].view(f"S{2 * pieces.depth}").ravel()
    low, high = np.searchsorted(ordered, pieces.low, "left"), np.searchsorted(ordered, pieces.high, "right")
    count = high - low
    number = np.repeat(np.arange(len(low)), count)
    start = order[np.arange(len(number)) - np.repeat(np.cumsum(count) - count, count) + low[number]]
    return start, start + pieces.lengths[number], pieces.longer[number]


def _relax(start: np.ndarray, end: np.ndarray, piece: np.ndarray, word: np.ndarray, after: np.ndarray, ids: np.ndarray) -> None:
    """Merge symbols along the edges (sorted by word, then best first). ``after``: each symbol's end, 0 inside symbols; ``ids``: its piece."""
    while len(start):
        able = (after[start] > 0) & (after[start] < end)
        start, end, piece, word = start[able], end[able], piece[able], word[able]
        ready = np.flatnonzero(after[after[start]] == end)
        best = ready[np.diff(word[ready], prepend=-1) != 0]
        if not len(best):
            return
        begin = start[best]
        after[after[begin]] = 0
        after[begin], ids[begin] = end[best], piece[best]


def _relax_long(start: np.ndarray, end: np.ndarray, piece: np.ndarray, first: int, last: int, after: np.ndarray, ids: np.ndarray) -> None:
    """The same for one long word, with a queue of the edges that are ready (``start`` .. ``piece`` best first)."""
    edge = {(int(a), int(b)): k for k, (a, b) in enumerate(zip(start, end, strict=True))}
    before = {b: b - 1 for b in range(first + 1, last)}
    queue = [k for a in range(first, last - 1) if (k := edge.get((a, a + 2))) is not None]
    heapq.heapify(queue)
    while queue:
        k = heapq.heappop(queue)
        a, b = int(start[k]), int(end[k])
        middle = int(after[a])
        if not middle or middle >= b or after[middle] != b:
            continue
        after[middle], after[a], ids[a] = 0, b, piece[k]
        before[b] = a
        for x, y in ((before.get(a), b), (a, int(after[b]) if b < last else None)):
            if x is not None and y is not None and (k := edge.get((x, y))) is not None:
                heapq.heappush(queue, k)


def encode_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and the n + 1 offsets of the words in them."""
    text = "\0".join(words) + "\0"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(lengths + 1) - lengths - 1
    codes = pieces.codes[points]
    codes[first + lengths] = 0
    word = np.repeat(np.arange(len(words)), lengths + 1)
    start, end, piece = _edges(codes, pieces)
    order = np.argsort(start)
    start, end, piece = start[order], end[order], piece[order]
    order = np.argsort(word[start] * len(pieces.text) + pieces.rank[piece], kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    own, after = word[start], np.arange(1, len(points) + 2)
    ids = pieces.single[codes]
    long = lengths > LONG_WORD
    after[first + lengths] = len(points)  # no edge goes on behind a word
    short = ~long[own]
    _relax(start[short], end[short], piece[short], own[short], after, ids)
    for k in np.flatnonzero(long):
        a, b = np.searchsorted(own, [k, k + 1])
        _relax_long(start[a:b], end[a:b], piece[a:b], int(first[k]), int(first[k] + lengths[k]), after, ids)
    kept = after[:-1] > 0
    kept[first + lengths] = False
    places = np.flatnonzero(kept)
    ids, own = ids[places], word[places]
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelled = [text[places[k]].encode("utf-8", "surrogatepass") for k in unknown]
        times = np.ones(len(ids), np.int64)
        times[unknown] = [len(x) for x in spelled]
        own, ids = np.repeat(own, times), np.repeat(ids, times)
        ids[ids < 0] = pieces.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids, np.searchsorted(own, np.arange(len(words) + 1))


class _Encoder:
    """Encodes texts slice by slice and keeps the ids of the words it has met, up to ``KNOWN_IDS`` ids."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self.ids) > KNOWN_IDS:
            self.forget()
        number, known = self.number, len(self.number)
        rows, ends = [np.zeros(0, np.int64)], [0]
        for value in texts.to_pylist():
            found = self.pieces.word.findall(SPACE + value.replace(" ", SPACE)) if value else []
            rows.append(np.array([number.setdefault(w, len(number)) for w in found], np.int64))
            ends.append(ends[-1] + len(found))
        if len(number) > known:
            ids, at = encode_words(list(number)[known:], self.pieces)
            self.at = np.concatenate([self.at, at[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        words = np.concatenate(rows)
        count = self.at[words + 1] - self.at[words]
        total = np.concatenate([[0], np.cumsum(count)])
        values = self.ids[np.arange(total[-1]) - np.repeat(total[:-1] - self.at[words], count)]
        mask = texts.is_null() if texts.null_count else None
        return pa.ListArray.from_arrays(pa.array(total[ends], pa.int32()), pa.array(values), mask=mask)


def encode(text: Column | str, pieces: Pieces) -> Column:
    """Piece ids of each whole text, as an array of int; null stays null and an empty text gives an empty array."""

    @F.arrow_udf("array<int>")
    def ids_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(pieces)
        for column in columns:
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(encoder.encode(part) for _, part in slices(column, SLICE_BYTES))])

    return ids_of(text)


def decode_ids(rows: pa.Array, pieces: Pieces) -> pa.Array:
    """The texts of lists of piece ids; a text that is not valid UTF-8 gets replacement characters."""
    ids = rows.flatten().to_numpy(zero_copy_only=False)
    size = pieces.raw_at[ids + 1] - pieces.raw_at[ids]
    ends = np.concatenate([[0], np.cumsum(size)])
    data = pieces.raw[np.arange(ends[-1]) - np.repeat(ends[:-1] - pieces.raw_at[ids], size)]
    length = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
    at = ends[np.concatenate([[0], np.cumsum(length)])]
    begin = at[:-1][at[1:] > at[:-1]]
    kept = np.ones(len(data), bool)
    kept[begin] = data[begin] != ord(" ")  # the space that encoding puts before a text
    at = np.concatenate([[0], np.cumsum(kept)])[at]
    raw = data[kept].tobytes()
    try:
        raw.decode()
        whole = not any(raw[i] & 0xC0 == 0x80 for i in at if i < len(raw))
    except UnicodeDecodeError:
        whole = False
    valid = rows.is_valid()
    if not whole:
        return pa.array([raw[a:b].decode("utf-8", "replace") if v else None for a, b, v in zip(at[:-1], at[1:], valid.to_pylist(), strict=True)], pa.string())
    texts = pa.StringArray.from_buffers(len(rows), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw))
    return pc.if_else(valid, texts, pa.scalar(None, pa.string()))


def decode(ids: Column | str, pieces: Pieces) -> Column:
    """The text of each array of piece ids; null stays null. Equals the encoded text, unless that held U+2581, which reads as a space."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0)).tolist()
        parts = [column.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(column)], strict=True)]
        return pa.concat_arrays([decode_ids(part, pieces) for part in parts])

    return text_of(ids)


def encode_checked(text: Column | str, pieces: Pieces) -> Column:
    """A struct of ``tokens``, as :func:`encode` gives them, and ``round_trip``: whether these decode to the text."""

    @F.arrow_udf("tokens array<int>, round_trip boolean")
    def checked(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(pieces)
        names = ["tokens", "round_trip"]
        none = pa.StructArray.from_arrays([pa.array([], pa.list_(pa.int32())), pa.array([], pa.bool_())], names)
        for column in columns:
            parts = [none]
            for _, part in slices(column, SLICE_BYTES):
                ids = encoder.encode(part)
                same = pc.fill_null(pc.equal(decode_ids(ids, pieces), part.cast(pa.string())), True)
                parts.append(pa.StructArray.from_arrays([ids, same], names))
            yield pa.concat_arrays(parts)

    return checked(text)
