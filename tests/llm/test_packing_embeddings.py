import numpy as np
import pyarrow as pa

from spindex.llm.embeddings import link_embeddings
from spindex.llm.packing import pack, pack_documents


def test_pack_fills_and_shrinks():
    lengths = [1000, 24, 500, 12, 4096, 300, 212]
    bins = pack(lengths, (512, 1024, 2048, 4096))
    assert sorted(i for _, own in bins for i in own) == list(range(len(lengths)))
    for size, own in bins:
        used = sum(lengths[i] for i in own)
        assert used <= size and not any(used <= s < size for s in (512, 1024, 2048))
    assert pack([], (8,)) == []


def test_every_word_is_packed_once(spark):
    texts = [None, "", " \n", "a", "b " * 7, "c " * 8, "d " * 9, "e " * 40, *[f"w{i} " * (i % 6 + 1) for i in range(60)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS capacity", "2 AS id")
    rows = pack_documents(docs, capacities=(4, 8)).collect()
    back = {}
    for row in rows:
        ends = sum(p.first_word + p.n_words == len((texts[p.doc_id]).split()) for p in row.pieces)
        assert row.n_tokens == sum(p.n_words for p in row.pieces) + ends <= row.capacity and row.capacity in (4, 8)
        for p in row.pieces:
            back.setdefault(p.doc_id, []).append((p.first_word, p.text))
    assert {i: "".join(t for _, t in sorted(own)).split() for i, own in back.items()} == {i: t.split() for i, t in enumerate(texts) if t and t.split()}


def test_links_equal_brute_force(spark):
    """Vectors made up for the test: clusters, equal ones, null, zero, non-finite and short ones."""
    rng = np.random.default_rng(4)
    rows = [(0, None, 1), (1, [0.0] * 16, 1), (2, [float("nan")] + [1.0] * 15, 1), (3, [1.0, None], 1), (4, [1.0, 2.0], 1), (5, [2.0, 4.0], 1), (6, [], 1), (7, [1.0] * 16, None), (8, [1.0] * 16, None)]
    for _ in range(60):
        center = rng.standard_normal(16)
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), (center + rng.normal(0, 0.13, 16)).astype(np.float32).tolist(), int(rng.integers(0, 2))))
            if rng.random() < 0.2:
                rows += [(len(rows), *rows[-1][1:])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS id", "2 AS n_links").repartition(3)
    good = {i: (v, k) for i, v, k in rows if k is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = {i: {j for j, (w, q) in good.items() if i != j and k == q and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98} for i, (v, k) in good.items()}
    want = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        want[i] = (len(links.get(i, ())), min(seen), min(seen) == i)
    assert {r[0]: tuple(r[1:]) for r in link_embeddings(frame).collect()} == want


def test_counts_all_links_of_a_large_group(spark):
    """Vectors made up for the test: 8,000 near copies of one vector, far more than a window holds."""
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal(32) + rng.normal(0, 0.1, (8000, 32))).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    similar = unit @ unit.T
    table = pa.table({"vec_id": np.arange(8000), "embedding": pa.array(list(vectors), pa.list_(pa.float32())), "label": np.ones(8000, int)})
    rows = link_embeddings(spark.createDataFrame(table).repartition(4)).collect()
    got = np.array([r.n_links for r in sorted(rows, key=lambda r: r.vec_id)])
    assert ((similar >= 0.98 + 1e-9).sum(axis=1) - 1 <= got).all() and (got <= (similar >= 0.98 - 1e-9).sum(axis=1) - 1).all()
    assert {r.component_id for r in rows} == {0}
