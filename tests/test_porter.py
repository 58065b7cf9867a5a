import pytest
from pyspark.sql import functions as F

from porter_oracle import stem as oracle_stem
from spindex.functions.porter import porter_stem, stem_porter_chain
from spindex.operators.analysis import AnalyzerSettings, doc_token_arrays
from spindex.sources.tables import read_table

EXAMPLES = {
    "confused": "confus", "notice": "notic", "etexts": "etext", "caresses": "caress",
    "ponies": "poni", "feed": "feed", "motoring": "motor", "hopping": "hop", "falling": "fall",
    "filing": "file", "happy": "happi", "generalizations": "gener", "oscillators": "oscil",
    "are": "are", "is": "is", "ties": "tie", "dying": "die", "this": "thi", "was": "wa",
    "owned": "own", "skies": "sky", "innings": "inning", "news": "news", "sky": "sky",
    "a": "a", "by": "by", "relational": "relat", "conditional": "condit", "rational": "ration",
    "valenci": "valenc", "hesitanci": "hesit", "digitizer": "digit", "conformabli": "conform",
    "radicalli": "radic", "differentli": "differ", "vileli": "vile", "analogousli": "analog",
    "vietnamization": "vietnam", "predication": "predic", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
    "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
    "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "sensationalli": "sensat", "theology": "theolog", "archaeology": "archaeolog",
    "yyy": "yyy", "syzygy": "syzygi", "café": "café", "flies": "fli", "died": "die", "spied": "spi",
}


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame([(w,) for w in EXAMPLES], "token string")


def test_examples_chain(words):
    got = {r.token: r.stem for r in stem_porter_chain(words).collect()}
    assert got == EXAMPLES


def test_examples_single_expression(words):
    got = {r.token: r.s for r in words.select("token", porter_stem(F.col("token")).alias("s")).collect()}
    assert got == EXAMPLES


def test_oracle_agrees_on_examples():
    assert {w: oracle_stem(w) for w in EXAMPLES} == EXAMPLES


def test_whole_vocabulary_matches_oracle(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    arrays = doc_token_arrays(docs, AnalyzerSettings())
    vocab = arrays.select(F.explode("toks").alias("token")).distinct()
    got = stem_porter_chain(vocab).collect()
    assert len(got) > 10_000
    bad = [(r.token, r.stem, oracle_stem(r.token)) for r in got if r.stem != oracle_stem(r.token)]
    assert bad == []


def test_y_runs_and_odd_words(spark):
    # made-up letter strings exercising consonant/vowel y runs and non-ASCII letters
    odd = ["yyyyyy", "ayyying", "toyyed", "ɣyes", "éies", "ßsses", "yies", "trying", "saying", "yelled",
           "ables", "eeds", "ied", "ies", "iing", "xyyz", "hoppy", "fizzed", "bliss", "lli"]
    df = spark.createDataFrame([(w,) for w in odd], "token string")
    got = {r.token: r.stem for r in stem_porter_chain(df).collect()}
    assert got == {w: oracle_stem(w) for w in odd}


def test_null_token(spark):
    df = spark.createDataFrame([(None,)], "token string")
    assert stem_porter_chain(df).first().stem is None
