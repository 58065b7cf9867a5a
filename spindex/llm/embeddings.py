"""Near-duplicate embeddings by sorted projection passes.

In each pass, vectors are sorted by a key of concatenated random hashes (the signs of
their projections), and each is compared with its neighbours in that order. Ranks are
global, so blocks of bounded size cover all windows. The passes find the components. As a large one
exceeds every window, links are then counted among all pairs of each component, in pairs of blocks,
so time grows with the square of a component's size. Equal vectors are compared once, whatever their number.

With the default passes and window, a pair at cosine 0.98 among ten million evenly spread vectors of
one label is missed with a probability of about 1 in 1,000, unless other links join the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.llm.blocks import groups, place_in_blocks
from spindex.llm.graph import components
from spindex.operators.ranking import global_rank
from spindex.session import materialize, scratch_path

PASSES, HASHES = 16, 48
WINDOW, BLOCK_ROWS = 512, 1024
COUNT_ROWS = 256


def _unit(column: pa.Array) -> list[np.ndarray]:
    rows = [np.asarray(x.as_py(), np.float64) for x in column]
    return [x / np.abs(x).max() / np.linalg.norm(x / np.abs(x).max()) for x in rows]


def _keys(column: pa.Array) -> pa.Array:
    planes: dict[int, np.ndarray] = {}
    powers, out = 1 << np.arange(HASHES)[::-1], []
    for vector in _unit(column):
        n = len(vector)
        if n not in planes:
            planes[n] = np.random.default_rng(n).standard_normal((n, PASSES * HASHES))
        out.append(((vector @ planes[n]).reshape(PASSES, HASHES) > 0) @ powers)
    return pa.array(out, pa.list_(pa.int64()))


def _compare(cosine: float):
    """For each row of one block that has links, a linked id that joins the rows of a component."""
    def read(table: pa.Table) -> pa.Table:
        rank, pas, part, ids, own = (table[c].to_numpy() for c in ("rank", "pass", "part", "id", "own"))
        order = np.argsort(rank)
        rank, pas, part, ids, own = (x[order] for x in (rank, pas, part, ids, own))
        vectors = _unit(table["vector"].combine_chunks())
        label = np.arange(len(ids))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for size in {len(x) for x in vectors}:
            rows = np.array([k for k, i in enumerate(order) if len(vectors[i]) == size])
            values = np.array([vectors[order[k]] for k in rows])
            for begin in range(0, len(rows), 256):
                mine = rows[begin:begin + 256]
                near = values[begin:begin + 256] @ values.T >= cosine
                near &= (part[mine, None] == part[rows]) & (pas[mine, None] == pas[rows]) & own[mine, None]
                gap = rank[rows] - rank[mine, None]
                i, j = np.nonzero(near & (gap > 0) & (gap <= WINDOW))
                found.append((mine[i], rows[j]))
        i, j = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (label[:0], label[:0])
        while True:
            before = label.copy()
            np.minimum.at(label, i, label[j])
            np.minimum.at(label, j, label[i])
            if (label == before).all():
                break
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})
    return read


def _count_links(cosine: float):
    """How many vectors each row is linked with, among those that it meets under one key."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches):
            side, weight = rows["side"].to_numpy(), rows["weight"].to_numpy()
            vectors = rows["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = vectors @ vectors.T >= cosine
            np.fill_diagonal(near, False)
            if side.min() < side.max():
                near &= side[:, None] != side
            yield pa.record_batch({"id": rows["id"], "n": pa.array(near @ weight)})
    return read


def link_embeddings(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """(``id_col``, n_links, component_id, kept): vectors of equal label linked by a cosine of at least ``cosine``.

    Ids are unique integers. n_links counts the other vectors linked directly, component_id is the smallest id that links lead
    to, and kept marks that vector. Rows without label, and vectors that are null, empty, zero or hold null or
    non-finite numbers, are linked with nothing; so are vectors of different lengths.
    """
    vector, bad = F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col(label_col).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(label_col), F.size(vector)).alias("part"),
                        F.col(label_col).alias("label"), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    same = F.xxhash64("vector").alias("same"), F.hash("vector").alias("check")
    classes = materialize(rows.where("usable").groupBy("part", *same).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.min_by("vector", "id").alias("vector")), "vectors")
    hashes = F.arrow_udf(_keys, "array<bigint>")
    keys = classes.select("id", "part", hashes("vector").alias("keys")).select("id", "part", F.posexplode("keys").alias("pass", "key"))
    ranked = materialize(global_rank(keys, ["pass", "part", "key", "id"], scratch_path(table.sparkSession, "order"), "rank"), "ranks")
    block = F.floor(F.col("rank") / BLOCK_ROWS)
    placed = ranked.select("id", "rank", "pass", F.explode(F.when(F.col("rank") % BLOCK_ROWS < WINDOW, F.array(block, block - 1)).otherwise(F.array(block))).alias("block"))
    placed = placed.withColumn("own", F.col("block") == block)
    found = placed.join(classes.select("id", "part", "vector"), "id").select("block", "rank", F.col("pass").cast("long"), "part", "id", "own", "vector") \
        .groupBy("block").applyInArrow(_compare(cosine), "a long, b long")
    labels = components(found)
    members = labels.join(labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("members")), "component_id")
    met = place_in_blocks(members, "component_id", "members", F.col("id"), COUNT_ROWS).join(classes.select("id", "weight", "vector"), "id")
    counts = met.select("key", "side", "id", "weight", "vector").repartition("key").sortWithinPartitions("key") \
        .mapInArrow(_count_links(cosine), "id long, n long").groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n"))
    labels = labels.withColumnRenamed("id", "first")
    firsts = classes.select("part", "same", "check", F.col("id").alias("first"), "weight").join(counts, "first", "left").join(labels, "first", "left")
    keyed = rows.select("id", F.when(F.col("usable"), F.col("part")).alias("part"), *same)
    component = F.coalesce("component_id", "first", "id")
    return keyed.join(firsts, ["part", "same", "check"], "left").select(
        F.col("id").alias(id_col), (F.coalesce("n", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
