"""Source mixing on small tables; the texts are made up for the test."""

import pytest

from spindex.llm import mixing
from spindex.llm.mixing import mix_sources, training_order

# Sources of 1000, 100, 10 and 300 words, with curves that weigh 1, 2, 6 and 3 on average.
SIZES = {"a": (50, 20), "b": (10, 10), "c": (10, 1), None: (3, 100)}
CURVES = [("a", [1.0]), ("b", [0.0, 4.0]), ("c", [6.0, 6.0]), (None, [6.0, 3.0, 0.0])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(source, "word " * words) for source, (n, words) in SIZES.items() for _ in range(n)]
    rows += [("a", None), ("b", ""), ("b", " \t\n"), ("unlisted", "some text")]
    return spark.createDataFrame([(i, s, t, 0) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, size int")


@pytest.fixture(scope="module")
def curves(spark):
    return spark.createDataFrame(CURVES, "source string, weights array<double>")


def plain_targets(sizes, weights, most_repeats):
    """Share all words by weight, stop sources at their limit and share the excess again until none is above."""
    full, targets = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most_repeats * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: most_repeats * sizes[s] if s in full else left * w / open_weight for s, w in weights.items()}
        above = {s for s in weights if s not in full and targets[s] > most_repeats * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("bucket_rows", [2000, 5])
def test_sources_meet_their_targets(spark, docs, curves, monkeypatch, bucket_rows):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket_rows)
    rows = mix_sources(docs, curves).collect()
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes = {s: n * words for s, (n, words) in SIZES.items()} | {"unlisted": 2}
    want = plain_targets(sizes, {"a": 1, "b": 2, "c": 6, None: 3, "unlisted": 0}, 3)
    for name, size in sizes.items():
        own = [r for r in rows if source[r.doc_id] == name]
        assert {r.source_size for r in own} == {size} == {sum(r.size for r in own)}
        assert all(abs(r.target - want[name]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - want[name]) <= 0.5
    assert all(r.taken <= 3 * r.size and r.taken == sum(x.words for x in r.readings) for r in rows)
    again = mix_sources(docs.repartition(7), curves).collect()
    assert again == rows


def test_training_order_follows_the_curves(spark, docs, curves):
    """The share of a source's words read up to a time is the share of the area under its curve."""
    mix = mix_sources(docs, curves)
    order = training_order(docs, mix).collect()
    positions = [r.reading.position for r in order]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    assert len(order) == sum(len(r.readings) for r in mix.collect()) and order[0].text
    area = {"a": lambda t: t, "b": lambda t: t * t, "c": lambda t: t, None: lambda t: 2 * t - t * t}
    for name, share in area.items():
        own = [r.reading for r in order if r.source == name]
        total, read = sum(x.words for x in own), 0
        for x in own:
            assert abs(share(x.position) - read / total) < 0.01
            read += x.words


def test_empty_table(docs, curves):
    assert mix_sources(docs.where("false"), curves).collect() == []
