"""Ranked lexical search: the best documents for each query, without scoring all of them.

Documents are read in segments of bounded size. In each, every query term has a posting list of
impacts (what the term adds to a document's score) with a sparse table that gives the largest
impact between any two documents. The sum of these maxima bounds the score of every document in an
interval. A search always opens the intervals with the highest bounds: each is split at its document
of greatest impact, whose exact score is taken, and the two rests get bounds of their own. It
ends when no interval can hold a better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindex.llm.words import hash_words, slices, text_bytes
from spindex.session import materialize

SEGMENT_POSTINGS = 1 << 20
BLOCK_TERMS = 1 << 20
WAVE = 64

# ASCII letters and digits, and all bytes of other characters, belong to terms; A-Z counts as a-z.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in (b"09", b"az", (0x80, 0xFF)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
_TERM_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of the texts, and the n + 1 offsets of the texts among them."""
    data, offsets = text_bytes(column)
    hashes, _, at = hash_words(_TERM_BYTES[data], offsets)
    return hashes, at


def _distinct_terms(column: pa.Array) -> pa.Array:
    parts = [_terms(part) for _, part in slices(column)]
    return pa.array([np.unique(hashes[a:b]).view(np.int64) for hashes, at in parts for a, b in zip(at[:-1], at[1:])], pa.list_(pa.int64()))


def _postings(vocabulary: np.ndarray):
    """(id, n, terms, counts) of every text with terms: its length and how often it holds each term of the vocabulary."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in slices(batch["text"]):
                hashes, at = _terms(part)
                n = np.diff(at)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                held, counts = np.unique(np.repeat(np.arange(len(n)), n)[known] * len(vocabulary) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(held, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
                rows = pa.record_batch({
                    "id": batch["id"].slice(begin, len(part)), "n": pa.array(n),
                    "terms": pa.ListArray.from_arrays(ends, pa.array((held % len(vocabulary)).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))})
                yield rows.filter(pa.array(n > 0))
    return read


class _Segment:
    """Posting lists of some documents, one after the other by term, with their range-maximum table.

    ``peak[j][i]`` is the posting of greatest impact among the ``2 ** j`` from posting ``i`` on.
    """

    def __init__(self, rows: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
        lists = rows["terms"].combine_chunks()
        terms, counts = lists.flatten().to_numpy().astype(np.int64), rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        length = 10 + 90 * n * n_docs // n_terms
        impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
        # Documents with the same strongest term stand together, so that intervals hold similar documents.
        strongest = np.zeros(len(ids), np.int64)
        order = np.lexsort((impact, doc))
        strongest[doc[order]] = terms[order]
        by_kind = np.lexsort((n, strongest))
        number = np.empty(len(ids), np.int64)
        number[by_kind] = np.arange(len(ids))
        self.ids, self.size = ids[by_kind], len(ids)
        key = terms * self.size + number[doc]
        order = np.argsort(key)
        self.key, self.impact = key[order], np.append(impact[order], 0)
        self.first = np.searchsorted(self.key, np.arange(len(weights) + 1) * self.size)
        longest = int(np.diff(self.first).max(initial=0))
        self.peak = [np.arange(len(key), dtype=np.int32)]
        while 2 << (len(self.peak) - 1) <= longest:
            low, step = self.peak[-1], 1 << (len(self.peak) - 1)
            a, b = low[:-step], low[step:]
            self.peak.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.starts = np.cumsum([0, *(len(level) for level in self.peak)])
        self.peak = np.concatenate(self.peak)

    def peaks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The posting of greatest impact in each range from ``a`` to before ``b``; an empty range gives one of impact 0."""
        size = np.maximum(b - a, 1)
        level = np.frexp(size.astype(np.float64))[1] - 1
        at = self.starts[level]
        full = b > a
        left = self.peak[np.where(full, at + a, 0)]
        right = self.peak[np.where(full, at + b - (1 << level), 0)]
        return np.where(full, np.where(self.impact[left] >= self.impact[right], left, right), len(self.key))

    def search(self, terms: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best``, (-score, id) from the best on, after taking in this segment's documents; ``k`` at most are kept."""
        terms = terms[self.first[terms] < self.first[terms + 1]]
        if not len(terms):
            return best
        least = 1 if len(best) < k else -best[-1][0]
        a, b = self.first[terms][None], self.first[terms + 1][None]
        top = self.peaks(a, b)
        bound = self.impact[top].sum(axis=1)
        while True:
            able = bound >= least
            if not able.any():
                return best
            a, b, top, bound = a[able], b[able], top[able], bound[able]
            pick = np.argpartition(-bound, WAVE)[:WAVE] if len(bound) > WAVE else np.arange(len(bound))
            strongest = top[pick, self.impact[top[pick]].argmax(axis=1)]
            doc = self.key[strongest] % self.size
            wanted = terms * self.size + doc[:, None]
            at = np.searchsorted(self.key, wanted)
            held = self.key[np.minimum(at, len(self.key) - 1)] == wanted
            score = np.where(held, self.impact[at], 0).sum(axis=1)
            good = score >= least
            if good.any():
                best = sorted(best + list(zip((-score[good]).tolist(), self.ids[doc[good]].tolist(), strict=True)))[:k]
                least = 1 if len(best) < k else -best[-1][0]
            rest_a, rest_b = np.concatenate([a[pick], at + held]), np.concatenate([at, b[pick]])
            rest_top = self.peaks(rest_a, rest_b)
            others = np.ones(len(bound), bool)
            others[pick] = False
            a, b, top = np.concatenate([a[others], rest_a]), np.concatenate([b[others], rest_b]), np.concatenate([top[others], rest_top])
            bound = np.concatenate([bound[others], self.impact[rest_top].sum(axis=1)])


def _search(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """(query, id, score): the ``k`` best documents of a partition for each query."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        held: list[pa.RecordBatch] = []

        def finish() -> None:
            segment = _Segment(pa.Table.from_batches(held), weights, n_docs, n_terms)
            for number, terms in enumerate(queries):
                best[number] = segment.search(terms, k, best[number])
            held.clear()

        postings = 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                postings += len(batch["terms"].flatten())
                if postings >= SEGMENT_POSTINGS:
                    finish()
                    postings = 0
        if held:
            finish()
        rows = [(number, doc, -score) for number, found in enumerate(best) for score, doc in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["query", "id", "score"])
    return read


def ranked_search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  query_col: str = "item_id", query_text_col: str = "text", k: int = 10) -> DataFrame:
    """(``query_col``, rank, ``id_col``, score): the ``k`` documents with the highest scores above 0 for each query.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z read as a-z. Rare terms weigh more, and
    a term's repeats add less and less, the more so in long documents; scores are exact integers. Equal scores rank by
    ascending id. Ids are unique integers. Rows of ``queries`` that share an id (null is one, too) are one query with the
    terms of all. Null and empty texts match nothing. Queries are searched in blocks of a bounded number of terms.
    """
    distinct = F.arrow_udf(_distinct_terms, "array<bigint>")
    asked = materialize(queries.select(F.col(query_col).alias("item"), F.explode(distinct(F.col(query_text_col))).alias("term")).distinct(), "query-terms")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = max(1, math.ceil(asked.count() / BLOCK_TERMS))
    found = [_search_block(texts, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), k) for b in range(blocks)]
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score"))


def _search_block(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    rows = asked.groupBy("item").agg(F.collect_list("term").alias("terms")).toArrow()
    lists = [np.asarray(x.values.to_numpy()).view(np.uint64) for x in rows["terms"]]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *lists]))
    postings = materialize(texts.mapInArrow(_postings(vocabulary), "id long, n long, terms array<int>, counts array<int>"), "query-postings")
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held["count"].to_pylist()]
    search = _search([np.searchsorted(vocabulary, x) for x in lists], weights, n_docs, n_terms, k)
    found = postings.mapInArrow(search, "query long, id long, score long")
    items = texts.sparkSession.createDataFrame(pa.table({"query": pa.array(range(len(rows)), pa.int64()), "item": rows["item"]}))
    return found.join(F.broadcast(items), "query").select("item", "id", "score")
