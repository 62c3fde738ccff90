"""Whitened vectors against numpy's eigenvectors, and eigenvalues that are hard to tell apart."""

import numpy as np
import pytest

from catqual.llm import whitening
from catqual.llm.frames import read_table
from conftest import data_dir


def plain(rows):
    """{(id, component): (n, deviation, |whitened|, explained)} from rows of (id, vector)."""
    rows = [(i, [int(np.floor(64 * float(c))) + 1000000 for c in v]) for i, v in rows
            if v and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in rows}), dtype=np.int64)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    out = {}
    for i, x in rows:
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        for k in range(min(16, len(values))):
            if values[k] > 1e-9:
                out[i, k + 1] = (n, deviation, abs((x - sums / n) @ axes[:, k] / np.sqrt(values[k])), values[k] / values.sum())
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_query(spark, name):
    table = read_table(spark, data_dir(name), "embeddings").select("vec_id", "embedding").collect()
    want = plain([(r.vec_id, r.embedding) for r in table])
    got = whitening.whitened_vectors(spark, data_dir(name)).collect()
    assert len(got) == len(want)
    for r in got:
        n, deviation, value, share = want[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(value, abs=1e-7) and r.explained == pytest.approx(share)
        assert r.identity_error < 1e-9


def test_counts_and_eigenvalues():
    random = np.random.default_rng(1)
    turn = np.linalg.qr(random.normal(size=(40, 40)))[0]
    for values in (random.normal(size=40), np.repeat([5.0, 2.0, 0.0, -1.0], 10), np.r_[1 + 1e-9, 1, 1 - 1e-9, np.zeros(37)],
                   np.zeros(40), np.full(40, 7.0), 2.0 ** -np.arange(40)):
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        for shift in (-2, -0.5, 0.3, 1.5, 6):
            assert whitening.above(matrix, shift) == (values > shift).sum()
        found, axes = whitening.leading(matrix, 16)
        assert found == pytest.approx(np.sort(values)[::-1][:16], abs=1e-12)
        assert np.abs(axes.T @ axes - np.eye(16)).max() < 1e-12
        assert np.abs(matrix @ axes - axes * found).max() < 1e-12
    assert whitening.above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_odd_vectors(spark):
    """Vectors that take no part, repeated ones, a direction without variance and clashing names."""
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i % 3), float(i % 5), 1.0], "a") for i in range(30)]
    odd = [(40, None, "a"), (41, [], None), (42, [1.0, None, 2.0], "a"), (43, [nan, 1.0, 1.0], "a"),
           (44, [inf, 1.0, 1.0], "a"), (45, [1.0, 2.0], "a")]
    table = spark.createDataFrame(good + odd, "vec_id long, v array<double>, x string")
    model = whitening.fit(table, "v")
    assert model.n == 15 and model.axes.shape == (3, 2) and model.error < 1e-12
    got = whitening.whitened(table, "v", model).collect()
    assert {r.vec_id for r in got} == set(range(30)) and all(len(r.whitened) == 2 and r.x == "a" for r in got)
    for none in (table.where("false"), table.where("vec_id >= 40 AND vec_id < 45"), table.where("vec_id = 1")):
        assert whitening.fit(none, "v") is None


def test_distances_beyond_a_long(spark, scratch):
    """Numbers so large that the exact distance does not fit give null, not an error."""
    table = spark.createDataFrame([(i, [1e30 * (i % 2), 1e6 * i]) for i in range(9)], "vec_id long, embedding array<double>")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    got = whitening.whitened_vectors(spark, scratch).collect()
    assert len(got) == 18 and all(r.deviation is None for r in got)
