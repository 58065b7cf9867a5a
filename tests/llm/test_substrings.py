import hashlib
import random
import re

from pyspark.sql import functions as F

from spindex.llm.rules import words_of
from spindex.llm.substrings import remove_repeats


def brute_force(rows, width):
    words = {i: re.findall("[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - width + 1) if first[tuple(own[k:k + width])] < i for j in range(width)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_equals_brute_force(spark):
    """Texts made up for the test: shared passages around the width, copies, loops, null, empty and odd white space."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["", "é", "x", "\U0001f600"]) + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 120)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "only four words here"), (90, "a " * 200), (7, "a " * 130), (8, " " + " b" * 60)]
    for i in range(100, 180):
        own = [w for _ in range(rng.randrange(1, 4)) for w in [word() for _ in range(rng.randrange(30))] + rng.choice(passages)]
        rows.append((i, rng.choice([" ", "\n", " \t\x0b "]).join(own)))
    rows += [(i + 500, text) for i, text in rows[-30:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("repeats", F.lit("clashes")).repartition(5)
    cut = remove_repeats(docs)
    assert cut.columns == ["doc_id", "text", "repeats"]
    got = cut.select("doc_id", "repeats.*", F.sha2(F.array_join(words_of(F.coalesce("text", F.lit(""))), " "), 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_force(rows, 50)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
