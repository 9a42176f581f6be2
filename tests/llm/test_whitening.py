"""Whitening against numpy's own eigenvectors, over vectors made up for the test."""

import numpy as np
import pytest

from scour.llm import whitening


@pytest.mark.parametrize("values", [
    [9, 5, 4.9999999, 4, 3, 2, 1, 1, 0.5, 0], [1] * 10, [3, 3, 3, 2, 2, 1, 0, 0, 0, 0], [7] + [0] * 9, [0] * 10, list(np.logspace(0, -14, 10))])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(10, 10)))[0]
    for axes in (turn, np.eye(10)):
        matrix = axes @ np.diag(values) @ axes.T
        matrix = (matrix + matrix.T) / 2
        got, vectors = whitening.leading_eigenvectors(matrix, 8)
        assert got == pytest.approx(sorted(values, reverse=True)[:8], abs=1e-12)
        assert vectors @ vectors.T == pytest.approx(np.eye(8), abs=1e-12)
        assert matrix @ vectors.T == pytest.approx(vectors.T * got, abs=1e-11)


def test_counts_of_eigenvalues():
    random = np.random.default_rng(2)
    for _ in range(50):
        matrix = random.normal(size=(7, 7)) * (random.random((7, 7)) < 0.5)
        matrix = matrix + matrix.T - np.diag(np.diag(matrix)) * 2
        for shift in (-1.0, 0.1, 1.0):
            assert whitening.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors(spark):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(500, 12)) @ random.normal(size=(12, 12)) + 90).astype(np.float32).astype(float)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(None, vectors[0].tolist(), 1), (500, None, 1), (501, [], 1), (502, [1.0] * 3, 1), (503, [None] + [0.0] * 11, 1),
           (504, [float("nan")] * 12, 1), (505, [float("inf")] * 12, 1), (506, [1e300] * 12, 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, n int").repartition(3)).toPandas()

    whole = np.floor(1024 * np.vstack([vectors, vectors[:1]])).astype(int)
    n, mean = 501, whole.mean(axis=0)
    covariance = (whole - mean).T @ (whole - mean) / n
    values, axes = np.linalg.eigh(covariance)
    assert len(got) == 8 * n and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    deviation = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id")  # the missing id comes last
        want = (whole - mean) @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(part["whitened"].iloc[0] * want[0])
        assert part["whitened"].to_numpy() * sign == pytest.approx(want, abs=1e-9)
        assert part["explained"].to_numpy() == pytest.approx(values[-component] / values.sum())
        assert (part["deviation"].to_numpy() == deviation).all()


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, vector array<double>")
    got = sorted(map(tuple, whitening.whiten(table).select("vec_id", "component", "whitened").collect()))
    assert [g[:2] for g in got] == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert abs(got[0][2]) == pytest.approx(1) and got[0][2] == pytest.approx(-got[2][2]) and got[1][2] is None
    assert whitening.whiten(table.limit(0)).count() == 0
    assert [r.whitened for r in whitening.whiten(table.limit(1)).collect()] == [None, None]


def test_table_of_embeddings(spark, tmp_path):
    random = np.random.default_rng(6)
    vectors = random.normal(0, 0.1, (300, 16)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(300, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.embedding_components(spark, str(tmp_path))
    assert got.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
                          ("explained", "double"), ("identity_error", "double")]
    table = got.toPandas().pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (300, 8)
    assert table.T @ table / 300 == pytest.approx(np.eye(8), abs=1e-9) and table.mean(axis=0) == pytest.approx(0, abs=1e-9)
    whole = np.floor(1024 * vectors.astype(float)) + 100_000  # a shift of all vectors changes nothing
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert sorted(set(got.toPandas()["explained"]), reverse=True) == pytest.approx(values[:8] / values.sum())
