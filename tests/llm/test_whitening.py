"""Whitening against a full eigendecomposition and exact integer sums."""

import numpy as np
import pytest

from loomstat.llm.whitening import Spectrum, leading_components, whiten


@pytest.mark.parametrize("values", [
    [9, 5, 2, 1, 0.5, 0.1], [3, 3, 3, 1, 1, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.2, 0.1], [2, 0, 0, 0, 0, 0],
    np.linspace(1, 2, 90), np.full(7, 4.0), np.geomspace(1e-3, 1e9, 40)])
def test_leading_components_of_known_spectra(values):
    values = np.sort(np.array(values, float))[::-1]
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    shifts = (values[:-1] + values[1:])[np.diff(values) < -1e-6] / 2
    assert [Spectrum(matrix).above(s) for s in shifts] == [int((values > s).sum()) for s in shifts]
    found, vectors = leading_components(matrix, 4)
    want = values[:4][values[:4] > 0]
    assert np.allclose(found, want, rtol=0, atol=1e-13 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * values[0])


def test_whitened_table(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(400, 6)) * [3, 2, 1, 1, 0.5, 0.1]).round(2)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(None, points[0].tolist()), (0, points[0].tolist())] * 40
    left_out = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, [1.0]), (905, [])]
    df = spark.createDataFrame([(*r, 1) for r in rows + left_out], "vec_id long, embedding array<double>, component int")
    got = whiten(df).collect()
    x = np.floor(points * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows) and {r.vec_id for r in got} == {i for i, _ in rows}
    for r in got:
        own = x[r.vec_id or 0]
        assert r.n == n and int(r.deviation) == sum(int(d) ** 2 for d in n * own - sums)
        want = (own - sums / n) @ vectors[:, -r.component] / values[-r.component] ** 0.5
        assert np.isclose(abs(r.whitened), abs(want), atol=1e-9)
        assert np.isclose(r.explained, values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance_and_with_huge_entries(spark):
    def table(*vectors):
        return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")

    assert whiten(table()).count() == whiten(table([1.0, 2.0], [1.0, 2.0])).count() == 0
    rows = whiten(table([1e12, 0.0], [0.0, 1.0])).collect()
    assert [r.component for r in rows] == [1, 1] and np.isclose(abs(rows[0].whitened), 1)
    high = int(np.floor(np.float64(np.float32(1e12)) * 256))
    assert {int(r.deviation) for r in rows} == {high ** 2 + 256 ** 2}
