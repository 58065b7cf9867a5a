"""Concordance, ranking, proximity, neighbouring terms and corpus words against plain-Python versions."""

import math
import os
import re

import pandas as pd
import pytest

from porter_oracle import stem
from python_analyzer import py_index, py_read_stops, py_terms
from spindex.operators.neighbours import neighbour_pairs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw(folder):
    read = lambda name: pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    stops = py_read_stops(read("stop_words"))
    files = read("text_files").drop_duplicates("path")
    texts = dict(zip(files.path, files.content))
    lines = read("query_batches").drop_duplicates(["batch_id", "line_no"])
    phrases = [((int(b), int(n)), py_terms(line, stops)) for b, n, line in zip(lines.batch_id, lines.line_no, lines.line)]
    return texts, py_index(texts.items(), stops), phrases, stops


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_abbreviations_of_a_made_up_text(spark):
    from spindex.operators.corpus_terms import abbreviations
    text = "(Mr.), Smith met mr. Jones. They left at 9. Wait... e.g. this, e.g. that and so on and on " + "many plain words follow " * 50
    found = {r.abbreviation: (r.n_stopped, r.n_other) for r in abbreviations(spark.createDataFrame([(text,), (None,), ("",)], "text string")).collect()}
    assert found == {"mr": (2, 0), "e.g": (2, 0)}


def test_postings_are_dealt_by_document_before_their_positions_are_written_out(spark):
    postings = spark.createDataFrame([("a", "f", [0, 2]), ("b", "f", [1])], "term string, doc_id string, positions array<int>")
    pairs = neighbour_pairs(postings)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    assert sorted(map(tuple, pairs.collect())) == [("f", 0, "a", "b"), ("f", 1, "b", "a")]
