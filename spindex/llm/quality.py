"""Quality classifier: averaged vectors of hashed words and character n-grams, trained by gradient descent.

Each text has three families of features: words, pairs of neighbouring words
(hashed by their difference, so that every immediate repetition is one
feature) and character 3- and 4-grams of the UTF-8 bytes. A document's vector
is the sum of its families' mean vectors, and a softmax layer turns it into the
probability of label 1. As that layer is linear, scoring reads one number per
feature instead of a vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindex.llm.words import U64, hash_words, mix, slices, text_bytes

BITS = 17
TRAINING_ROWS = 5000


@dataclass
class QualityModel:
    """``weights``: what each feature adds to the log-odds of label 1; ``bias``: those of a text without features."""

    weights: np.ndarray
    bias: float


def _families(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature numbers of each family, and where those of each text begin and end; none reaches into the next text."""
    words, _, at = hash_words(data, offsets)
    shift = U64(64 - BITS)
    out = [(mix(words + U64(1)) >> shift, at[:-1], at[1:]),
           (mix(words[1:] - words[:-1]) >> shift, at[:-1], np.maximum(at[1:] - 1, at[:-1]))]
    if len(data) >= 4:
        codes = np.ndarray((len(data) - 3,), "<u4", np.ascontiguousarray(data), strides=(1,)).copy()
        begin, end, small = offsets[:-1], np.maximum(offsets[1:] - 3, offsets[:-1]), np.uint32(32 - BITS)
        out.append((codes * np.uint32(0x9E3779B1) >> small, begin, end))
        out.append(((codes << np.uint32(8)) * np.uint32(0x85EBCA6B) >> small, begin, end))
    return out


def _log_odds(data: np.ndarray, offsets: np.ndarray, model: QualityModel) -> np.ndarray:
    total = np.full(len(offsets) - 1, model.bias)
    for features, begin, end in _families(data, offsets):
        able = end > begin
        if able.any():  # each text is added up on its own, so that its score does not depend on the texts beside it
            cuts = np.stack([begin[able], end[able]], axis=1).reshape(-1)
            sums = np.add.reduceat(np.append(model.weights[features], np.float32(0)).astype(np.float64), cuts)[::2]
            total[able] += sums / (end - begin)[able]
    return total


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability of label 1 of each whole text; null and empty texts get the score of a text without features."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [_log_odds(*text_bytes(part), model) for _, part in slices(column, 1 << 21)]
        return pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *parts]))), pa.float64())

    return score(text)


def _feature_lists(column: pa.Array) -> pa.Array:
    rows = []
    for part in (column.slice(i, 1) for i in range(len(column))):
        found, shares = [], []
        for features, (begin,), (end,) in _families(*text_bytes(part)):
            own = features[begin:end]
            found.append(own)
            shares.append(np.full(len(own), 1 / max(len(own), 1)))
        number, place = np.unique(np.concatenate(found).astype(np.int32), return_inverse=True)
        rows.append({"feature": number, "share": np.bincount(place, np.concatenate(shares), len(number)).astype(np.float32)})
    return pa.array(rows, pa.struct([("feature", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", most_rows: int = TRAINING_ROWS,
                size: int = 8, epochs: int = 5, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Train on about ``most_rows`` rows of ``labelled`` at most, chosen by a hash of all columns but the label; rows without label are left out.

    Whole texts are read; the features are made by Spark, and the driver holds those of the chosen rows.
    """
    listed = F.arrow_udf(_feature_lists, "struct<feature: array<int>, share: array<float>>")
    row = F.xxhash64(*[c for c in labelled.columns if c != label])  # with the id, so that copies of a text are not all in or all out
    chosen = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), row.alias("row"))
    share = most_rows / max(chosen.count(), 1)
    if share < 1:
        chosen = chosen.where(F.pmod("row", F.lit(1_000_000)) < int(share * 1_000_000))
    table = chosen.select("label", listed("text").alias("x")).toArrow()
    labels = table["label"].to_numpy()
    lists = table["x"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else lists.chunk(0) if lists.num_chunks else pa.array([], lists.type)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    out, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    if len(labels):
        feature, part = lists.field("feature"), lists.field("share")
        at, numbers, shares = feature.offsets.to_numpy(), feature.values.to_numpy(), part.values.to_numpy()
        steps = epochs * len(labels)
        for step, i in enumerate(np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])):
            own, weight = numbers[at[i]:at[i + 1]], shares[at[i]:at[i + 1]]
            document = weight @ vectors[own]
            odds = document @ out + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            pace = rate * (1 - step / steps)
            back = out @ error
            out -= pace * np.outer(document, error)
            bias -= 0.1 * pace * error
            vectors[own] -= pace * np.outer(weight, back)
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
