"""Recommendation lists against the stored tables and, where results are exact, against a plain version."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprec.jobs import recommendations as jobs
from shoprec.operators.model import AlsSettings, fit_als, load_model
from shoprec.plans import daily, recommend
from tests.sqlcheck import duckdb_for


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def lists_of(found, item="product_id"):
    """Lists by user; checks ranks from 1, no repeats, and falling scores with ties by smaller id."""
    lists = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        lists[r["user_id"]].append((r["rank"], -r["score"], r[item]))
    for rows in lists.values():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
        assert len({r[2] for r in rows}) == len(rows)
    return {user: [r[2] for r in rows] for user, rows in lists.items()}


def test_buyers_get_ten_products_they_have_not_bought(spark, small, scratch):
    lists = lists_of(jobs.recommend_from_events(spark, small, scratch))
    con = duckdb_for(small)
    bought = defaultdict(set)
    for user, product in con.execute("SELECT user_id, product_id FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL").fetchall():
        bought[user].add(product)
    products = set().union(*bought.values())
    assert {u: len(lists.get(u, [])) for u in bought} == {u: min(10, len(products - b)) for u, b in bought.items()}
    assert all(set(lists[u]) <= products - bought[u] for u in lists)
    # A second run into the same folder replaces the first.
    assert lists_of(jobs.recommend_from_events(spark, small, scratch)) == lists
    assert spark.read.parquet(f"{scratch}/recommend-buyers/recommendations").count() == sum(map(len, lists.values()))


def test_visitors_get_what_they_tend_to_view(spark, small):
    lists = lists_of(jobs.recommend_for_visitors(spark, small))
    con = duckdb_for(small)
    pairs = {kind: set(con.execute(f"SELECT DISTINCT user_id, product_id FROM shop_events WHERE event_type = '{kind}' AND user_id IS NOT NULL AND product_id IS NOT NULL").fetchall()) for kind in ("view", "purchase")}
    products = {p for _, p in pairs["view"]}
    listed = [(u, p) for u, items in lists.items() for p in items]
    candidates = [(u, p) for u in {u for u, _ in pairs["view"]} for p in products if (u, p) not in pairs["purchase"]]
    assert set(lists) == {u for u, _ in candidates} and set(listed) <= set(candidates)
    share = lambda rows: np.mean([r in pairs["view"] for r in rows])
    assert share(listed) > 2 * share(candidates)


def test_long_ids_train_and_come_back(spark, scratch):
    rng = np.random.default_rng(2)
    raw = 2_053_013_552_326_770_905
    rows = [(int(raw + u * 10**12), int(raw - i * 10**10), float(1 + (u * i) % 5)) for u in range(12) for i in range(15) if rng.random() < 0.7]
    ratings = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    stored = recommend.fit_and_store(ratings, scratch, AlsSettings(blocks=2))
    lists = lists_of(stored.top(20))
    assert set(lists) == {r[0] for r in rows} and all(set(found) == {r[1] for r in rows} for found in lists.values())
    assert recommend.fit_and_store(ratings.limit(0), scratch) is None


def test_categories_come_with_the_users_own_rating(spark, small):
    found = jobs.category_recommendations(spark, small)
    lists_of(found, "category_id")
    usable = "SELECT user_id, category_id, AVG(rating) FROM rating_history WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"
    own = {(u, c): m for u, c, m in duckdb_for(small).execute(usable).fetchall()}
    rows = found.collect()
    assert {r["user_id"] for r in rows} == {u for u, _ in own}
    assert all((r["own_rating"] is None) == ((r["user_id"], r["category_id"]) not in own) for r in rows)
    assert all(abs(r["own_rating"] - own[r["user_id"], r["category_id"]]) < 1e-9 for r in rows if r["own_rating"] is not None)


def test_ranking_quality_equals_a_plain_version(spark):
    rng = np.random.default_rng(9)
    draw = lambda n: [(int(rng.integers(30)), int(rng.zipf(1.4)) % 40, int(rng.integers(5))) for _ in range(n)]
    schema = "user_id long, product_id long, rating int"
    train_rows, test_rows = draw(300), [*draw(150), (99, 1, 1), (1, 999, 1)]
    train, test = spark.createDataFrame(train_rows, schema), spark.createDataFrame(test_rows, schema)
    found = recommend.ranking_quality(train, test, AlsSettings(blocks=2)).first()

    times, seen = Counter(p for _, p, _ in train_rows), defaultdict(set)
    for user, product, _ in train_rows:
        seen[user].add(product)
    targets = {(u, p) for u, p, _ in test_rows if u in seen and p in times and p not in seen[u]}
    fitted = fit_als(train, AlsSettings(blocks=2))
    users, items = ({r["id"]: np.array(r["features"]) for r in f.collect()} for f in (fitted.userFactors, fitted.itemFactors))
    hits = Counter()
    for user in {u for u, _ in targets}:
        left = [p for p in times if p not in seen[user]]
        lists = {"model": sorted(left, key=lambda p: (-np.float32(users[user] @ items[p]), p)), "popular": sorted(left, key=lambda p: (-times[p], p))}
        for name, order in lists.items():
            hits[name] += sum((user, p) in targets for p in order[:10])
    n = len(targets)
    assert tuple(found) == (len({u for u, _ in targets}), n, hits["model"], hits["popular"], hits["model"] / n, hits["popular"] / n)
    assert tuple(recommend.ranking_quality(train, test.limit(0)).first()) == (0, 0, 0, 0, None, None)


def test_lists_of_all_day_models_in_one_table(spark, small, scratch):
    ratings = spark.read.parquet(f"{small}/rating_history.parquet").where("event_time < timestamp'2029-11-05 00:00:00'")
    report = daily.daily_training_backfill(spark, ratings, scratch)
    days = {r["day"] for r in report.where("trained").collect()}
    day = min(days)
    lists = daily.recommend_from_days(spark, f"{scratch}/models", daily.model_path(f"{scratch}/models", day))
    assert {r["day"] for r in lists.select("day").distinct().collect()} == days
    for one in days:
        known = load_model(daily.model_path(f"{scratch}/models", one))
        of_day = lists_of(lists.where(F.col("day") == one))
        assert set(of_day) == {r["id"] for r in known.userFactors.collect()}
        assert {len(found) for found in of_day.values()} == {min(10, known.itemFactors.count())}
    # Here the tuned model is that of the first day, so both give its products the same places.
    assert lists.where((F.col("day") == day) & ~F.col("tuned_rank").eqNullSafe(F.col("rank"))).count() == 0
    assert daily.recommend_from_days(spark, f"{scratch}/nothing", None).count() == 0
