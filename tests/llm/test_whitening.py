"""Whitened vectors against an eigendecomposition of the whole covariance matrix."""

import numpy as np
import pytest

from reelrank.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, n string"


@pytest.mark.parametrize("a_task", [8192, 40])
def test_components_equal_those_of_the_covariance(spark, monkeypatch, a_task):
    monkeypatch.setattr(whitening, "VECTORS_A_TASK", a_task)
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 3)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 12)) * np.linspace(0.3, 3, 12)
    values[:, 3] = 0.5  # no variance
    rows = {i: v.tolist() for i, v in enumerate(values)}
    rows.update({500: rows[3], 501: rows[3], 502: rows[9][:7]})
    odd = {600: None, 601: [1.0, None], 602: [float("nan")] * 12, 603: [float("-inf")] + [0.0] * 11}
    df = spark.createDataFrame([(i, v, "clash") for i, v in {**rows, **odd}.items()], SCHEMA)
    got = whitening.whiten(df, components=9).toPandas().sort_values(["component", "vec_id"])

    ids = sorted(rows)
    x = np.floor(64 * np.array([rows[i] + [0.0] * (12 - len(rows[i])) for i in ids])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    variance, vectors = np.linalg.eigh(centred.T @ centred / n)
    variance, vectors = variance[::-1], vectors[:, ::-1]
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-10
    for component, part in got.groupby("component"):
        assert part["vec_id"].tolist() == ids
        assert part["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        want = (n * x - sums) / n @ vectors[:, component - 1] / np.sqrt(variance[component - 1])
        have = part["whitened"].to_numpy()
        assert np.abs(have - want * np.sign(want @ have)).max() < 1e-9
        assert np.allclose(part["explained"], variance[component - 1] / variance.sum(), rtol=1e-10)
    assert sorted(got["component"].unique()) == list(range(1, 10))


def test_updates_keep_the_spectrum():
    rng = np.random.default_rng(6)
    spectrum, matrix = whitening.Spectrum(np.zeros(6), np.eye(6)), np.zeros((6, 6))
    rows = rng.normal(size=(60, 6))
    rows[::7] = [1, 0, 0, 0, 0, 0]
    rows[3] = 0
    for row in rows:
        spectrum.add(row, 0.5)
        matrix += 0.5 * np.outer(row, row)
        assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, matrix, atol=1e-5)
        assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(6), atol=1e-5)


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "")], [(1, [], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
