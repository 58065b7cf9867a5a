"""Held-out accuracy of the two classifiers, and the rules' counts against a plain-Python version."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindex.llm.jobs import fold, score_quality, score_toxicity
from spindex.llm.quality import BITS, QualityModel, _log_odds, fit_quality, quality_score
from spindex.llm.rules import COMMON_WORDS, apply_rules
from spindex.llm.toxicity import fit_toxicity, is_quoted, toxicity_score
from spindex.llm.words import text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ranking_quality(rows, label):
    """The share of (label 1, label 0) pairs that the score puts in the right order; ties count half."""
    ones, zeros = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    assert len(ones) >= 5 and len(zeros) >= 5
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.mark.parametrize(("job", "label", "folds", "left_out", "limit"), [(score_quality, "quality", 4, 2, 0.7), (score_toxicity, "toxic", 5, 0, 0.5)])
def test_ranks_held_out_documents(spark, data_root, job, label, folds, left_out, limit):
    """Over sf0.1, as the smaller tables label too few toxic texts to learn a lexicon from."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = job(spark, folder).join(labels, "doc_id", "left").withColumn("fold", fold("doc_id", folds)).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= limit) and r.held_out == (r.fold == left_out)
    assert ranking_quality([r for r in rows if r.held_out], label) > 0.85


@pytest.mark.parametrize(("fit", "score"), [(fit_quality, quality_score), (fit_toxicity, toxicity_score)])
def test_scores_of_odd_texts(spark, fit, score):
    """Texts made up for the test: null, empty, blank, very long, repeated; a row without a label is not learned from."""
    good, bad = "a calm and careful report about rivers", "zork vlim zork you grack"
    rows = [(f"{good} {i}", 0) for i in range(40)] + [(f"{bad} {i}", 1) for i in range(40)] + [(None, 1), ("", 0), (good, None)]
    model = fit(spark.createDataFrame(rows, "text string, label int"))
    texts = [None, "", " \n\t", good, good, bad, f"{good} " * 50_000, "x" * 300_000]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, score string")
    got = {r.id: r.p for r in table.select("id", score("text", model).alias("p")).collect()}
    assert all(0 <= p <= 1 for p in got.values()) and len(got) == len(texts)
    assert got[0] == got[1] and got[3] == got[4] and got[5] > got[3]
    assert table.where("false").select(score("text", model)).count() == 0


@pytest.mark.parametrize(("text", "quoted"), [
    ("he called you an idiot and nobody likes you", False), ("you idiot , mark my words", False), ('"hello" you idiot "bye"', False),
    ("idiot", False), ('"idiot', False), ('she wrote "you are an idiot", and left', True), ("the word idiot is rude", True), ('an "idiot".', True)])
def test_quotations(text, quoted):
    """Sentences made up for the test: abuse near reporting words or other quotations is not quoted itself."""
    words = text.split()
    assert is_quoted(words, next(i for i, word in enumerate(words) if "idiot" in word)) == quoted


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = Counter(x for x in text.split("\n") if WORD.search(x))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(covered), failed)


def test_rule_counts_equal_plain_python(spark, sf0001):
    odd = [None, "", " \n \n", "a b c d e a b c d e f", "same line\nsame line\r\nsame line\n\nsame line", "# * \U0001f600 <b>|&%$", "one two three four five six " * 3000]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    extra = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    docs = docs.unionByName(extra).withColumn("n_words", F.lit("clash"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = apply_rules(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)
    assert apply_rules(docs.where("false")).count() == 0


def test_rejects_texts_without_common_words(spark):
    """Texts made up for the test: a sixth of the ordinary ones' words are common; the others have none."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("bcdeiklmnorstu", k=5))
    text = lambda common: " ".join(rng.choice(common) if common and i % 6 == 0 else word() for i in range(120))
    rows = [(lang, bool(k % 10), text(words if k % 10 else [])) for lang, words in COMMON_WORDS.items() for k in range(40)]
    rows += [("xx", True, text([])) for _ in range(10)] + [("xx", True, text(COMMON_WORDS["en"]))]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, ordinary boolean, text string")
    assert {r.doc_id: r.kept for r in apply_rules(docs).collect()} == {i: ordinary for i, (_, ordinary, _) in enumerate(rows)}


def test_quality_score_is_the_text_s_own():
    """The same alone, in any order and beside any other text, also for texts shorter than a feature; made up for the test."""
    rng = np.random.default_rng(5)
    texts = ["", "a", "ab", "abc", "abcd", "é", "one", "one two", " ", *("".join(rng.choice(list("abc \né"), n)) for n in rng.integers(0, 60, 40))]
    model = QualityModel(rng.standard_normal(1 << BITS).astype(np.float32), 0.25)
    scores = lambda some: _log_odds(*text_bytes(pa.array(some, pa.string())), model).tolist()
    alone = {text: scores([text])[0] for text in texts}
    for _ in range(5):
        order = [texts[i] for i in rng.permutation(len(texts))]
        assert scores(order) == [alone[text] for text in order]
