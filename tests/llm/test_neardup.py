import random

from spindex.llm.neardup import near_duplicates


def brute_force(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in rows:
        words = (text or "").translate(lower).encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_equals_brute_force(spark):
    """Texts made up for the test: chains of edited copies, copies in other case, short, blank and null texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 7)))
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "one two three"), (6, "É a b c d e"), (7, "é a b c d e")]
    for _ in range(25):
        text = [word() for _ in range(rng.choice([5, 30, 150, 600]))]
        for _ in range(rng.choice([1, 2, 12])):
            text = [word() if rng.random() < rng.choice([0.0, 0.01, 0.04]) else w for w in text]
            rows.append((len(rows) * 3, " ".join(text).title() if rng.random() < 0.2 else "\n".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kept", "1 AS id").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
