import pytest
from pyspark.sql import functions as F

from spindex.functions.numbers import spell_number
from spindex.operators import normalize as nz
from spindex.functions.text import DEFAULT_STOP_WORDS
from spindex.plans import normalize_jobs

UNITS = "zero one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "_ _ twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = ["", "thousand", "million", "billion", "trillion", "quadrillion", "quintillion", "sextillion",
          "septillion", "octillion", "nonillion", "decillion"]


def brute_words(digits):
    """Spell a digit string by the rules, one group at a time."""
    n = int(digits)
    if n == 0:
        return "zero"

    def small(r):
        if r < 10:
            return UNITS[r]
        if r < 20:
            return TEENS[r - 10]
        return TENS[r // 10] + ("-" + UNITS[r % 10] if r % 10 else "")

    groups, k = [], 0
    while n:
        g = n % 1000
        if g:
            h, r = divmod(g, 100)
            w = (UNITS[h] + " hundred" + (" and " + small(r) if r else "")) if h else small(r)
            groups.append((k, w + (" " + SCALES[k] if k else "")))
        n //= 1000
        k += 1
    groups.reverse()
    words = [w for _, w in groups]
    last_k, last_g = groups[-1][0], int(digits) % 1000
    if len(words) > 1 and last_k == 0 and last_g < 100:
        return ", ".join(words[:-1]) + " and " + words[-1]
    return ", ".join(words)


def tokens(spark, values):
    return spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "doc_id long, tok_idx int, token string")


def test_number_examples(spark):
    cases = {"0": "zero", "21": "twenty-one", "1001": "one thousand and one",
             "1234": "one thousand, two hundred and thirty-four", "007": "seven", "100": "one hundred",
             "110": "one hundred and ten", "1000000": "one million", "1000001": "one million and one",
             "1021000": "one million, twenty-one thousand", "1000100": "one million, one hundred", "00": "zero"}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.w for r in df.select("d", spell_number(F.col("d")).alias("w")).collect()}
    assert got == cases


def test_numbers_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    samples = [str(rnd.randrange(10 ** rnd.randint(1, 36))) for _ in range(400)]
    samples += ["9" * 36, "1" + "0" * 35, "000000000000000000000000000000000001"]
    df = spark.createDataFrame([(s,) for s in samples], "d string")
    got = {r.d: r.w for r in df.select("d", spell_number(F.col("d")).alias("w")).collect()}
    assert got == {s: brute_words(s) for s in samples}


def test_numbers_to_words_leaves_other_tokens(spark):
    out = nz.numbers_to_words(tokens(spark, ["4th", "1,000", "12", "1" * 37, ""]))
    assert [r.token for r in out.orderBy("tok_idx").collect()] == ["4th", "1,000", "twelve", "1" * 37, ""]


def test_ascii_fold_examples(spark):
    out = nz.ascii_fold(tokens(spark, ["café", "straße", "ﬁn", "ß", "plain", "Ünïcode"]))
    assert [r.token for r in out.orderBy("tok_idx").collect()] == ["cafe", "strae", "fin", "", "plain", "Unicode"]


def test_strip_punctuation_examples(spark):
    out = nz.strip_punctuation(tokens(spark, ["it's", "a_b", "3.14", "!!", "café"]))
    assert [(r.tok_idx, r.token) for r in out.orderBy("tok_idx").collect()] == [
        (0, "its"), (1, "a_b"), (2, "314"), (4, "caf")]


def test_normalize_tokens_example(spark):
    out = nz.normalize_tokens(tokens(spark, ["The", "Café", "!!", "3.14"]), DEFAULT_STOP_WORDS)
    assert [(r.tok_idx, r.token) for r in out.orderBy("tok_idx").collect()] == [
        (1, "cafe"), (3, "three hundred and fourteen")]


def test_only_words_with_another_lemma_are_joined_back(spark, monkeypatch):
    stored, store = {}, nz.materialize

    def kept(df, name="table"):
        stored[name] = store(df, name)
        return stored[name]

    monkeypatch.setattr(nz, "materialize", kept)
    words = ["walked", "zebra", "walk", "table", "walked"]
    lexicon = spark.createDataFrame([("walk",)], "lemma string")
    out = nz.lemmatize_verbs(tokens(spark, words), lexicon, spark.createDataFrame([], "form string, lemma string"))
    assert [r.token for r in out.orderBy("tok_idx").collect()] == ["walk", "zebra", "walk", "table", "walk"]
    assert [tuple(r) for r in stored["table"].collect()] == [("walked", "walk")]


def test_lemmatize_examples(spark):
    lexicon = spark.createDataFrame([(w,) for w in ["be", "try", "make", "walk", "reserve", "license"]], "lemma string")
    exceptions = spark.createDataFrame([("was", "be"), ("is", "be"), ("are", "be"), ("is", "be")],
                                       "form string, lemma string")
    words = ["was", "tries", "making", "walked", "zebras", "reserved", "licensing", "be"]
    out = nz.lemmatize_verbs(tokens(spark, words), lexicon, exceptions)
    assert [r.token for r in out.orderBy("tok_idx").collect()] == [
        "be", "try", "make", "walk", "zebras", "reserve", "license", "be"]


RULES = [("ies", False, 3, "y", "stop"), ("ing", False, 3, "", "continue"), ("e", False, 0, "", "continue"),
         ("ss", False, 0, "", "stop"), ("s", False, 1, "", "continue"), ("ment", True, 4, "", "stop"),
         ("ant", False, 1, "t", "continue")]


@pytest.mark.parametrize("word,stem", [
    ("ponies", "pony"), ("runnings", "runn"), ("time", "time"), ("glass", "glass"),
    ("shipment", "ship"), ("ants", "ant"), ("aing", "aing"), ("sing", "sing"), ("xyz", "xyz"),
    ("movements", "movements"[:-1])])
def test_lancaster_rules(word, stem):
    assert nz.lancaster_stemmer(RULES)(word) == stem


def test_lancaster_job_runs_rules_from_table(spark):
    rules = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(RULES)],
                                  "rule_id int, ending string, intact_only boolean, remove_count int, append string, action string")
    words = spark.createDataFrame([("ponies",), ("ponies",), ("time",)], "token string")
    got = {r.token: r.stem for r in nz.stem_lancaster(words, rules).collect()}
    assert got == {"ponies": "pony", "time": "time"}


@pytest.mark.parametrize("step", [nz.ascii_fold, nz.numbers_to_words, lambda t: nz.normalize_tokens(t, ("the",))])
def test_tokens_are_changed_in_place(spark, step):
    out = step(tokens(spark, ["The", "Café", "!!", "3.14", None, "ﬁn"]))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_lancaster_stems_read_the_documents_once(spark, sf0001):
    plan = normalize_jobs.stem_lancaster(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation [") == 1
