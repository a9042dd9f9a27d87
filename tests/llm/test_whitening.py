"""Whitened components against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from flightlake.llm import whitening


def plain(vectors):
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for v in vectors])
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], centred @ directions[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300))


def test_components_of_known_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32).tolist()
    odd = [None, [], [None] * 12, [math.nan] * 12, [*vectors[0][:11], math.inf], [1.0] * 5, [1e30] * 12]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS n", "3 AS x")
    found = whitening.whitened(table.repartition(7)).collect()
    x, values, scores = plain(vectors)
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c) for i in range(400) for c in range(1, 9)]
    exact = [int(((len(x) * row.astype(object) - x.sum(0)) ** 2).sum()) for row in x]
    signs = {r["component"]: np.sign(r["whitened"] * scores[0, r["component"] - 1]) for r in found if r["vec_id"] == 0}
    for r in found:
        assert r["n"] == 400 and int(r["deviation"]) == exact[r["vec_id"]]
        assert r["whitened"] == pytest.approx(signs[r["component"]] * scores[r["vec_id"], r["component"] - 1], abs=1e-8)
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-10)
        assert r["identity_error"] < 1e-9


def test_fewer_components_than_asked_for(spark):
    kind = "vec_id long, embedding array<double>"
    line = spark.createDataFrame([(i, [i / 4, i / 2, 7.0]) for i in range(10)] + [(3, [0.0, 0.0, 7.0])], kind)
    found = whitening.whitened(line).collect()
    assert len(found) == 11 and {r["component"] for r in found} == {1} and found[0]["explained"] == pytest.approx(1)
    assert whitening.whitened(spark.createDataFrame([(1, [0.5, 0.5])] * 3, kind)).count() == 0
    assert whitening.whitened(line.limit(0)).count() == 0


@pytest.mark.parametrize("rank", [1, 5, 30])
def test_factor_and_rotations(rank):
    rng = np.random.default_rng(rank)
    part = rng.normal(size=(30, rank)) * 10.0 ** rng.uniform(-3, 3, rank)
    scatter = part @ part.T
    factor = whitening.pivoted_cholesky(scatter)
    assert factor @ factor.T == pytest.approx(scatter, abs=1e-9 * np.abs(scatter).max())
    values, directions = whitening.principal_components(scatter)
    assert directions.T @ directions == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert values[:rank] == pytest.approx(np.linalg.eigvalsh(scatter)[::-1][:len(values)], rel=1e-6, abs=1e-9 * values[0])
