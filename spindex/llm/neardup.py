"""Near-duplicate documents: MinHash bands propose, odd sketches estimate, full shingle sets decide.

A document's MinHash samples give its band keys and, folded into a bitmap by
parity, its odd sketch. Documents that share a band key are compared in blocks of
bounded size by the population count of their sketches' XOR. Only the best partner of
each document outside its own group is tested on full sets at first; when groups hardly
grow that way any more, all remaining pairs that may be similar are tested. Copies count as one document,
and large groups are never expanded into all their pairs.

A pair at the threshold itself shares no band with a probability of about 1 in a million,
and its sketches hide it with one of about 1 in 10,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.llm.blocks import groups, place_in_blocks
from spindex.llm.graph import components
from spindex.llm.words import U64, hash_windows, hash_words, mix, slices, text_bytes
from spindex.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 51, 5
SAMPLES, SKETCH_WORDS = 512, 32
BLOCK_ROWS = 512

_rng = np.random.default_rng(77)
_FACTORS = _rng.integers(1, 1 << 63, SAMPLES, dtype=U64) | U64(1)
_MASKS = _rng.integers(1, 1 << 63, SAMPLES, dtype=U64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct 5-word shingles, A-Z read as a-z; fewer words make one shingle, none make none."""
    for _, part in slices(column):
        words, _, at = hash_words(*text_bytes(part), fold_case=True)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield np.unique(hash_windows(words[a:b], min(SHINGLE_WORDS, b - a))) if b > a else words[:0]


def _samples(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SAMPLES, np.iinfo(U64).max, U64)
    for begin in range(0, len(shingles), 256):
        part = shingles[begin:begin + 256]
        np.minimum(least, ((part[:, None] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    return least


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, part in slices(batch["text"], 2 << 20):
            sizes, sames, bands, sketches = [], [], [], []
            for shingles in shingle_sets(part):
                samples = mix(_samples(shingles) + np.arange(SAMPLES, dtype=U64))
                bits = np.bincount((samples >> U64(53)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                sizes.append(len(shingles))
                sames.append(int(np.bitwise_xor.reduce(mix(shingles + U64(9)), initial=U64(0)).astype(np.int64)))
                keys = hash_windows(samples[:BANDS * BAND_ROWS], BAND_ROWS)[::BAND_ROWS]
                bands.append(mix(keys + np.arange(BANDS, dtype=U64)).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            yield pa.record_batch({"id": batch["id"].slice(begin, len(part)), "n": pa.array(sizes, pa.int64()), "same": pa.array(sames, pa.int64()),
                                   "bands": pa.array(bands, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.list_(pa.int64()))})


def most_different_bits(similarity: float) -> float:
    """The expected population count of the XOR of two odd sketches at this similarity."""
    bits = 64 * SKETCH_WORDS
    return bits / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / bits))


def _likely_pairs(similarity: float, most_bits: float, every: bool):
    """From blocks of documents that share a band: pairs of different groups whose sketches are close; each document's closest, or all."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[list[np.ndarray]] = [[], [], []]

        def batch() -> pa.RecordBatch:
            a, b, bits = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in out)
            for x in out:
                x.clear()
            return pa.record_batch({"a": pa.array(a), "b": pa.array(b), "bits": pa.array(bits)})

        waiting = 0
        for rows in groups(batches):
            side, ids, component, n = (rows[name].to_numpy() for name in ("side", "id", "component", "n"))
            if (component == component[0]).all():
                continue
            sketch = rows["sketch"].flatten().to_numpy().view(U64).reshape(-1, SKETCH_WORDS)
            marks, number = rows["marks"].flatten().to_numpy().reshape(-1, BANDS), rows["number"][0].as_py()
            crossing = (side != side[0]).any()
            for begin in range(0, len(ids), 64):
                mine = slice(begin, begin + 64)
                bits = np.bitwise_count(sketch[mine, None] ^ sketch[None]).sum(axis=2, dtype=np.int64)
                bits[component[mine, None] == component[None]] = 1 << 20
                bits[np.minimum(n[mine, None], n) < similarity * np.maximum(n[mine, None], n)] = 1 << 20
                if crossing:
                    bits[side[mine, None] == side[None]] = 1 << 20
                if every:
                    i, j = np.nonzero((bits <= most_bits) & (ids[mine, None] < ids[None]))
                else:
                    j = bits.argmin(axis=1)
                    i = np.flatnonzero(bits[np.arange(len(j)), j] <= most_bits)
                    j = j[i]
                first = (marks[mine][i] == marks[j]).argmax(axis=1) == number  # other bands propose the pair no second time
                i, j = i[first], j[first]
                for x, values in zip(out, (ids[mine][i], ids[j], bits[i, j]), strict=True):
                    x.append(values)
                waiting += len(i)
            if waiting > 50_000:
                waiting = 0
                yield batch()
        yield batch()
    return read


def _list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, part in slices(batch["text"]):
            sets = [x.view(np.int64) for x in shingle_sets(part)]
            yield pa.record_batch({"id": batch["id"].slice(begin, len(part)), "shingles": pa.array(sets, pa.list_(pa.int64()))})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75, slack: float = 0.08) -> DataFrame:
    """(``id_col``, n_shingles, component_id, kept): groups of documents linked by a Jaccard similarity of at least ``similarity``.

    Ids are unique integers; component_id is the smallest id that links lead to, and kept marks that document. Documents
    without words (null, empty or blank) are linked with nothing. ``slack`` is how far below the threshold an
    estimate may lie for the pair to be tested. The band layout suits thresholds from 0.75.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = materialize(texts.mapInArrow(_describe, "id long, n long, same long, bands array<long>, sketch array<long>"), "sketches")
    firsts = described.where("n > 0").groupBy("n", "same").agg(F.min("id").alias("first"))
    single = described.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    keys = single.select("id", F.posexplode("bands").alias("number", "band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = materialize(keys.join(shared, "band"), "bands")
    placed = place_in_blocks(members, "band", "members", F.col("id"), BLOCK_ROWS).select("id", "number", "side", "key")
    sketches = materialize(single.join(members.select("id").distinct(), "id", "left_semi").select(
        "id", "n", "sketch", F.transform("bands", lambda band: F.shiftright(band, 32).cast("int")).alias("marks")), "sketches")
    empty = docs.sparkSession.createDataFrame([], "a long, b long")
    links, labels, sets = empty, empty.select(F.col("a").alias("id"), F.col("b").alias("component_id")), None
    every, linked = False, 0
    while True:
        rows = placed.join(sketches.join(labels, "id", "left").withColumn("component", F.coalesce("component_id", "id")), "id")
        pairs = rows.select("key", "number", "side", "id", "component", "n", "sketch", "marks").repartition("key").sortWithinPartitions("key") \
            .mapInArrow(_likely_pairs(similarity, most_different_bits(similarity - slack), every), "a long, b long, bits long")
        if not every:
            pairs = pairs.groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b"))
        pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        if sets is None:
            wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id")
            sets = materialize(texts.join(wanted, "id").mapInArrow(_list_sets, "id long, shingles array<long>"), "shingles")
        side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
        both = F.size(F.array_intersect("a_set", "b_set"))
        tested = pairs.join(side("a"), "a").join(side("b"), "b").where(both >= similarity * (F.size("a_set") + F.size("b_set") - both))
        links = materialize(links.union(tested.select("a", "b")), "links")
        labels = components(links)
        if every:
            break
        before, linked = linked, links.count()
        every = linked <= 1.02 * before
    out = described.join(firsts, ["n", "same"], "left").select("id", "n", F.coalesce("first", "id").alias("first"))
    out = out.join(labels.select(F.col("id").alias("first"), "component_id"), "first", "left")
    component = F.coalesce("component_id", "first")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
