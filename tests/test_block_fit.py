import math
from dataclasses import replace

import numpy as np
import pytest

from shoprec.operators import block_fit, model
from shoprec.operators.model import AlsSettings


@pytest.fixture(scope="module")
def ratings(spark):
    """Users with one rating and with more than a model has factors, negative ids, and pairs rated again."""
    rows = [(u - 20, (u * 7 + k * k) % 45 * 1000, 1 + (u + k) % 5) for u in range(60) for k in range(1 + u % 30)]
    return spark.createDataFrame(rows, "user_id bigint, product_id bigint, rating int").persist()


def by_id(factors):
    return {r["id"]: list(r["features"]) for r in factors.collect()}


def test_a_blocked_fit_finds_the_same_factors(ratings, monkeypatch):
    monkeypatch.setattr(block_fit, "FEWEST_RATINGS", 200)
    settings = AlsSettings(rank=8, max_iter=3, blocks=2)
    dealt = block_fit.DealtRatings.of(ratings, settings)
    assert dealt.blocks > 1
    found, expected = dealt.fit(settings), model.fit_als(ratings, settings)
    for side in ("userFactors", "itemFactors"):
        ours, theirs = by_id(getattr(found, side)), by_id(getattr(expected, side))
        assert ours.keys() == theirs.keys()
        for key, factors in theirs.items():
            assert np.allclose(ours[key], factors, rtol=1e-3, atol=1e-4)
    assert math.isclose(model.rmse_value(found, ratings), model.rmse_value(expected, ratings), rel_tol=1e-5)


def test_equations_are_solved_in_parts_when_a_user_has_many_ratings(monkeypatch):
    rng = np.random.default_rng(1)
    counts = np.array([1, 40, 3, 200])
    places, values = rng.integers(0, 50, counts.sum()), rng.random(counts.sum()).astype(np.float32)
    vectors = rng.random((50, 6)).astype(np.float32)
    monkeypatch.setattr(block_fit, "GATHERED", 100)
    found = block_fit.least_squares(counts, places, values, vectors, 0.1)
    for user, end in enumerate(np.cumsum(counts)):
        part = slice(end - counts[user], end)
        rows = vectors[places[part]].astype(float)
        exact = np.linalg.solve(rows.T @ rows + 0.1 * counts[user] * np.eye(6), rows.T @ values[part])
        assert np.allclose(found[user], exact, atol=1e-5)
