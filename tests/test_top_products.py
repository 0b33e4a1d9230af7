"""The exact product search against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprec.operators.top_products import SLICE_PRODUCTS, Slice, rank_keys, read_keys, top_by_factors

SCHEMA = "model string, id int, features array<float>"


def factors(spark, rng, models, n, scale=1.0):
    return [(m, int(i), [float(x) for x in rng.normal(size=4) * scale * rng.exponential()]) for m in models for i in rng.permutation(3 * n)[:n]]


def by_scoring_all(users, products, n, excluded=()):
    expected = []
    for model, user, u in users:
        scores = [(-np.float32(np.dot(np.float32(u).astype(float), np.float32(p).astype(float))), i) for m, i, p in products if m == model and (user, i) not in excluded]
        expected += [(model, user, place + 1, i, float(-s)) for place, (s, i) in enumerate(sorted(scores)[:n])]
    return sorted(expected)


@pytest.mark.parametrize("slice_products", [1 << 20, 700])
def test_lists_equal_scoring_every_pair(spark, slice_products):
    rng = np.random.default_rng(3)
    users, products = factors(spark, rng, "ab", 60), factors(spark, rng, "abc", 600)
    products += [("a", 5000 + i, products[0][2]) for i in range(30)]  # ties
    excluded = {(users[0][1], i) for _, i, _ in products} | {(users[1][1], i) for _, i, _ in products[:300]} | {(10**6, 1)}
    pairs = spark.createDataFrame(sorted(excluded) * 2, "user_id int, product_id int")
    found = top_by_factors(spark.createDataFrame(users, SCHEMA), spark.createDataFrame(products, SCHEMA), 10, pairs, slice_products)
    assert sorted(tuple(r)[:5] for r in found.collect()) == by_scoring_all(users, products, 10, excluded)


def test_long_vectors_first_spare_most_scores(spark):
    rng = np.random.default_rng(5)
    users, products = factors(spark, rng, "a", 20), factors(spark, rng, "a", 20_000, 0.01) + factors(spark, np.random.default_rng(6), "a", 100, 50.0)
    products = [(m, i, p) for i, (m, _, p) in enumerate(products)]
    found = top_by_factors(spark.createDataFrame(users, SCHEMA), spark.createDataFrame(products, SCHEMA))
    assert found.agg(F.max("scored")).first()[0] < len(products) / 2
    assert sorted(tuple(r)[:5] for r in found.collect()) == by_scoring_all(users, products, 10)


def test_few_or_no_products(spark):
    users = spark.createDataFrame([("a", 1, [1.0])], SCHEMA)
    products = spark.createDataFrame([("a", 7, [-2.0]), ("a", 3, [-2.0])], SCHEMA)
    assert [tuple(r)[1:5] for r in top_by_factors(users, products).collect()] == [(1, 1, 3, -2.0), (1, 2, 7, -2.0)]
    assert top_by_factors(users, products.limit(0)).count() == 0 == top_by_factors(users.limit(0), products).count()


def test_keys_order_like_score_then_smaller_id():
    pairs = [(s, i) for s in (-np.inf, -3.5, -1e-40, 0.0, 1e-40, 2.0, np.inf) for i in (2**31 - 1, 5, 0, -(2**31))]
    keys = rank_keys(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs]))
    assert np.all(np.diff(keys) > 0)
    scores, ids = read_keys(keys)
    assert ids.tolist() == [p[1] for p in pairs] and np.array_equal(scores, np.array([p[0] for p in pairs], np.float32))
    assert rank_keys(np.array([-0.0]), np.array([1])) == rank_keys(np.array([0.0]), np.array([1]))


def test_a_slice_takes_little_memory():
    whole = Slice.of(np.arange(SLICE_PRODUCTS), np.ones((SLICE_PRODUCTS, 10)))
    assert sum(array.nbytes for array in vars(whole).values()) < 40e6


def test_users_who_score_all_products_alike_get_the_smallest_ids(spark):
    rng = np.random.default_rng(8)
    users, products = [("a", i, [0.0] * 4) for i in range(3)], factors(spark, rng, "a", 3000)
    smallest = sorted(i for _, i, _ in products)
    excluded = {(1, i) for i in smallest[:15:2]}
    pairs = spark.createDataFrame(sorted(excluded), "user_id int, product_id int")
    found = top_by_factors(spark.createDataFrame(users, SCHEMA), spark.createDataFrame(products, SCHEMA), 10, pairs)
    assert sorted(tuple(r)[:5] for r in found.collect()) == by_scoring_all(users, products, 10, excluded)
    assert found.agg(F.max("scored")).first()[0] < 100
