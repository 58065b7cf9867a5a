"""Comparison within groups of any size, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def place_in_blocks(rows: DataFrame, group: str, members: str, spread: Column, most_rows: int) -> DataFrame:
    """Deal each ``group`` (with ``members`` rows) out to parts of about ``most_rows`` rows, and pair the parts.

    Adds ``side``, a row's part, and ``key``, a pair of parts: any two rows of a group meet under one key. Where a key
    holds two sides, only rows of different sides are still to be compared.
    """
    parts = F.greatest(F.ceil(F.col(members) / most_rows), F.lit(1)).cast("int")
    placed = rows.select("*", parts.alias("__parts"), F.pmod(F.xxhash64(spread, F.lit(3)), parts).cast("int").alias("side"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__other"))
    key = F.xxhash64(group, F.least("side", "__other"), F.greatest("side", "__other"))
    return placed.select(*rows.columns, "side", key.alias("key"))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each key, from batches that are sorted by column ``key``; keys with one row are left out."""
    rest: pa.RecordBatch | None = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        keys = rows["key"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
        for k in np.flatnonzero(np.diff(cuts) > 1):
            yield rows.slice(cuts[k], cuts[k + 1] - cuts[k])
        rest = rows.slice(cuts[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by column ``key``, cut anew so that each holds all rows of its keys."""
    rest: pa.RecordBatch | None = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        if len(rows):
            keys = rows["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield rows.slice(0, cut)
            rest = rows.slice(cut)
    if rest is not None:
        yield rest


def partners(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows that share a key, given sorted keys, in arrays no longer than ``keys``."""
    at, step = np.arange(len(keys)), 1
    while len(at := at[:np.searchsorted(at, len(keys) - step)]) and len(at := at[keys[at] == keys[at + step]]):
        yield at, at + step
        step += 1
