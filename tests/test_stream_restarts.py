"""Streaming jobs that are stopped in the middle of a micro-batch and started again lose and repeat nothing."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from python_analyzer import py_read_stops, py_terms
from spindex.plans.common import analyzer
from spindex.plans.search_jobs import LINE_KEYS, query_phrases
from spindex.sources.tables import read_table
from spindex.streaming import changes as sc


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    """A table of the smallest data set as three files, with copies of a row in different ones."""
    def split(name):
        root = str(tmp_path_factory.mktemp(name))
        numbered = read_table(spark, sf0001, name).coalesce(1).withColumn("part", F.monotonically_increasing_id() % 3)
        for k in range(3):
            numbered.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(f"{root}/{k}")
        return f"{root}/*/*.parquet"
    return split


def run_with_a_stop(monkeypatch, module, run):
    """``run``, stopped right after the second micro-batch has written its rows, and then run again."""
    write, calls = module.write_batch, []

    def stop_once(df, sink, batch_id):
        write(df, sink, batch_id)
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(module, "write_batch", stop_once)
    with pytest.raises(Exception, match="stopped"):
        run()
    result = run()
    assert calls == [0, 1, 1, 2]
    return result


def expected_alerts(folder):
    read = lambda name: pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    stops, out = py_read_stops(read("stop_words")), set()
    lines = read("query_batches").drop_duplicates(["batch_id", "line_no"])
    phrases = [(int(b), int(n), py_terms(line, stops)) for b, n, line in zip(lines.batch_id, lines.line_no, lines.line)]
    for change in read("doc_changes").drop_duplicates("change_id").itertuples():
        if (change.op or "").strip(" ").lower() == "upsert":
            text = py_terms(change.content, stops)
            for b, n, terms in phrases:
                hits = sum(text[p:p + len(terms)] == terms for p in range(len(text))) if terms else 0
                out |= {(change.change_id, change.path, b, n, hits)} if hits else set()
    return out


def test_query_alerts_after_a_stop(spark, sf0001, scratch, in_parts, monkeypatch):
    source, settings = in_parts("doc_changes"), analyzer(spark, sf0001)
    run = lambda: sc.stream_query_alerts(spark, source, query_phrases(spark, sf0001), LINE_KEYS, settings, f"{scratch}/sink", f"{scratch}/checkpoint", 1)
    got = [tuple(r) for r in run_with_a_stop(monkeypatch, sc, run).collect()]
    want = expected_alerts(sf0001)
    assert len(got) == len(want) and set(got) == want


def expected_lag(changes, log):
    arrived = dict(zip(changes.change_id, changes.arrived_at))
    first = {}
    for row in log.itertuples():
        first[row.change_id] = min(first.get(row.change_id, (row.published_at, row.batch_id)), (row.published_at, row.batch_id))
    delays = {}
    for change, (published, batch) in first.items():
        if change in arrived:
            delays.setdefault(batch, []).append((published - arrived[change]).total_seconds())
    return {b: pytest.approx((len(d), min(d), sum(d) / len(d), max(d))) for b, d in delays.items()}
