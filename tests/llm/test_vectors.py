"""Linked embeddings against all pairs."""

import numpy as np
import pytest

from reelrank.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, n_links string"


@pytest.mark.parametrize("block", [8192, 25])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    rows = {i: centres[i % 12] + rng.normal(scale=0.12, size=8) for i in range(150)}
    rows.update({200: rows[7], 201: rows[7] * 4, 202: rows[3]})
    values = {i: [float(np.float32(x)) for x in v] for i, v in rows.items()}
    odd = {300: None, 301: [], 302: [0.0] * 8, 303: [1.0] * 7 + [None], 304: [float("nan")] * 8,
           305: [float("inf")] + [0.0] * 7, None: values[7]}
    df = spark.createDataFrame([(i, v, "clash") for i, v in {**values, **odd}.items()], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vectors.near_duplicate_vectors(df, pivots=5).collect()}

    ids = list(values)
    unit = np.array([values[i] for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.array(ids)
    for _ in ids:
        label = np.array([label[row].min() for row in linked])
    want = {i: (int(row.sum()) - 1, int(l), int(l) == i) for i, row, l in zip(ids, linked, label)}
    want.update({i: (0, i, True) for i in odd})
    assert got == want


def test_no_usable_vectors(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = vectors.near_duplicate_vectors(spark.createDataFrame([(1, None, ""), (1, None, "")], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 1, True)] * 2
