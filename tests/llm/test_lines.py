import random

from spindex.llm.lines import remove_repeated_lines


def brute_force(rows, similarity):
    earlier, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            own = {w.lower() for w in line.encode().split()}
            match = bool(own) and any(len(own & x) >= similarity * len(own | x) - 1e-9 for x in earlier)
            if own:
                earlier.append(own)
            if not match:
                kept.append(line)
        out[i] = (None if text is None else "\n".join(kept), (text or "").count("\n") + 1 - len(kept))
    return out


def test_equals_brute_force(spark):
    """Lines made up for the test: copies, copies with words changed, added or in other order, and short ones."""
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnop") + str(int(rng.paretovariate(0.5)) % 999)
    pool = [[word() for _ in range(rng.choice([1, 4, 5, 9, 20, 60]))] for _ in range(50)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, " a b c d e \r\nE d c b a")]
    for i in range(10, 150):
        lines = []
        for _ in range(rng.randrange(6)):
            line = [word() if rng.random() < rng.choice([0, 0.03, 0.1]) else w for w in rng.choice(pool)]
            lines.append(" ".join(rng.sample(line, len(line)) if rng.random() < 0.2 else line))
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS removed_lines").repartition(4)
    got = remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "id", "removed_lines"]
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == brute_force(rows, 0.9)


def test_short_lines(spark):
    """Lines made up for the test: the second text repeats only short lines, the third has sets of 8 to 10 words that differ by one."""
    ten = "a b c d e f g h i j".split()
    rows = [(1, "}\nTitle\nno no no\n" + " ".join(ten)), (2, "title\n\nNo\n}"), (3, "\n".join(" ".join(ten[:n]) for n in (8, 9, 7, 8)))]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows, 0.9) and got[2] == ("", 3)


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
