"""Whitening against covariances computed directly on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from lakeworks.llm.whitening import whitened_vectors

KIND = "vec_id long, vector array<double>, x string"


def made_up_vectors(spread=1.0):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * spread + 3
    return [(i, [float(c) for c in p], "x") for i, p in enumerate(points)]


@pytest.mark.parametrize("spread", [1.0, 20_000.0])
def test_components_match_direct_covariance(spark, spread):
    rows = made_up_vectors(spread)
    odd = [(400, None, "x"), (401, [], "x"), (402, [float("nan")] * 6, "x"), (403, [None] * 6, "x"),
           (404, [float("inf")] + [0.0] * 5, "x"), (405, [1.0] * 5, "x"), (406, [1e300] * 6, "x")]
    copies = [(500 + i, rows[0][1], "x") for i in range(200)] + [(None, rows[1][1], "x")]
    got = whitened_vectors(spark.createDataFrame(rows + odd + copies, KIND), 4).collect()
    assert len(got) == 4 * 501 and not {r.vec_id for r in got} & set(range(400, 407))
    x = np.floor(np.array([p for _, p, _ in rows]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T.astype(float), bias=True)
    values, vectors = np.linalg.eigh(covariance)
    for r in got:
        if r.vec_id is None or r.vec_id >= 300:
            continue
        centred = [n * int(a) - int(s) for a, s in zip(x[r.vec_id], sums)]
        exact = sum(c * c for c in centred)
        assert r.n == n and r.deviation == (exact if exact < 2**63 else None)
        value = np.array(centred) / n @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(value)) < 1e-7
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_directions_without_variance_have_no_component(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0], "x") for i in range(20)]
    assert {r.component for r in whitened_vectors(spark.createDataFrame(flat, KIND)).collect()} == {1}
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(5)], KIND)
    assert whitened_vectors(same).count() == 0 and whitened_vectors(same.where("false")).count() == 0
