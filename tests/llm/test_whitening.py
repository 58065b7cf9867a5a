import numpy as np
import pytest
from pyspark.sql import functions as F

from spindex.llm import jobs
from spindex.llm.whitening import fit_whitening, spectral_components, usable_vectors, whiten


@pytest.mark.parametrize("values", [np.arange(1.0, 41), [5.0] * 7 + [1e-3] * 20, [0.0] * 4, [3.0], [1e6, 1, 1e-6]])
def test_components_are_eigenvectors(values):
    """Also with repeated, zero and very different eigenvalues."""
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = spectral_components(matrix)
    scale = max(np.linalg.norm(matrix), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * max(scale, 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * scale


def test_whitened_vectors_have_unit_covariance(spark):
    """Vectors with null or non-finite numbers, or of a rare length, are left out; a constant dimension has no component."""
    rng = np.random.default_rng(2)
    good = np.hstack([rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)), np.ones((500, 1))])
    odd = [None, [], [1.0], [float("nan")] * 7, [1.0, None] + [2.0] * 5, [float("inf")] * 7]
    table = spark.createDataFrame([(i, [float(c) for c in v], 0) for i, v in enumerate(good)] + [(1000 + i, v, 0) for i, v in enumerate(odd)],
                                  "vec_id long, v array<double>, total int")
    rows = usable_vectors(table, "v")
    fitted = fit_whitening(rows, "v")
    out = np.array([r.w for r in rows.select(whiten("v", fitted).alias("w")).collect()])
    assert out.shape == (500, 6)
    assert np.abs(np.cov(out.T, bias=True) - np.eye(6)).max() < 1e-9
    assert fit_whitening(usable_vectors(table.where("false"), "v"), "v") is None


def test_whitened_embeddings_equal_numpy(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").where(F.col("embedding").isNotNull()).toPandas()
    steps = np.floor(64 * np.stack(table.embedding).astype(float)).astype(np.int64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (steps - steps.mean(axis=0)) @ vectors[:, :32] / np.sqrt(values[:32])
    got = jobs.whiten_embeddings(spark, sf001).toPandas()
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[table.vec_id].to_numpy()
    assert np.abs(np.abs(wide) - np.abs(want)).max() < 1e-8
    deviation = dict(zip(got.vec_id, got.deviation, strict=True))
    assert [deviation[i] for i in table.vec_id] == ((len(steps) * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()
    explained = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values[:32] / values.sum(), rtol=1e-9) and got.identity_error.max() < 1e-9
