"""Recommender jobs on the stored ratings: laws that hold whatever the learned values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shoprec import tables
from shoprec.jobs import history, models, storage
from tests.sqlcheck import duckdb_for


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def usable(spark, data_dir):
    return tables.rating_history(spark, data_dir).where("user_id is not null and product_id is not null and rating is not null")


def test_factors_fit_better_than_the_mean(spark, sf001):
    factors = models.als_fit(spark, sf001)
    rows = usable(spark, sf001)
    users = factors.where("side = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    items = factors.where("side = 'item'").select(F.col("id").alias("product_id"), F.col("features").alias("i"))
    scored = rows.join(users, "user_id").join(items, "product_id")
    dot = F.aggregate(F.zip_with("u", "i", lambda a, b: a * b), F.lit(0.0).cast("float"), lambda acc, x: acc + x)
    mean = rows.select(F.avg("rating")).first()[0]
    errs = scored.select(
        F.sqrt(F.avg((F.col("rating") - dot) ** 2)).alias("model"), F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("mean")
    ).first()
    assert scored.count() == rows.count()
    assert errs["model"] < errs["mean"]
    assert {len(r["features"]) for r in factors.select("features").distinct().collect()} == {10}
    counts = rows.agg(F.count_distinct("user_id"), F.count_distinct("product_id")).first()
    sides = {r["side"]: r["count"] for r in factors.groupBy("side").count().collect()}
    assert (sides["user"], sides["item"]) == (counts[0], counts[1])


def test_predictions_are_nan_exactly_for_cold_rows(spark, small):
    scored = models.als_predict(spark, small).collect()
    train, test = history.time_sides(spark, small)
    users = {r["user_id"] for r in train.select("user_id").distinct().collect()}
    items = {r["product_id"] for r in train.select("product_id").distinct().collect()}
    assert len(scored) == test.count()
    for r in scored:
        cold = r["user_id"] not in users or r["product_id"] not in items
        assert math.isnan(r["prediction"]) == cold
    report = models.rmse(spark, small).first()
    assert report["scored"] == sum(1 for r in scored if not math.isnan(r["prediction"]))
    assert report["scored"] + report["dropped"] == len(scored)


def test_grid_and_best_trial(spark, small):
    trials = models.als_grid_search(spark, small).orderBy("trial").collect()
    assert [(r["trial"], r["reg_param"], r["rank"]) for r in trials][:2] == [(1, 1.0, 5), (2, 1.0, 10)]
    assert len(trials) == 12 and trials[-1]["rank"] == 100
    best = models.best_trial(spark, small).collect()
    valid = [r for r in trials if r["rmse"] is not None and not math.isnan(r["rmse"])]
    assert tuple(best[0]) == tuple(min(valid, key=lambda r: (r["rmse"], r["trial"])))


def test_stored_model_and_report(spark, small):
    stored = models.model_store(spark, small).first()
    assert stored["model_path"].endswith("/model")
    counts = usable(spark, small).agg(F.count_distinct("user_id"), F.count_distinct("product_id")).first()
    assert (stored["users"], stored["items"]) == (counts[0], counts[1])
    report = models.train_and_store_model(spark, small).first()
    con = duckdb_for(small)
    expected = con.execute(
        "SELECT COUNT(*), COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END), "
        "COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM rating_history"
    ).fetchall()[0]
    assert (report["ratings"], report["users"], report["items"]) == expected
    n_usable = usable(spark, small).count()
    assert report["train_rows"] + report["test_rows"] == n_usable
    assert abs(report["train_rows"] - 0.8 * n_usable) <= 4 * math.sqrt(0.16 * n_usable)
    assert report["best_rank"] in (5, 10, 50, 100) and report["validation_rmse"] >= 0


def test_recommendations_are_ranked_lists(spark, small):
    recs = models.recommend_top_products(spark, small)
    per_user = recs.groupBy("user_id").agg(
        F.count("*").alias("n"), F.count_distinct("product_id").alias("d"), F.min("rank").alias("lo"), F.max("rank").alias("hi")
    )
    n_items = usable(spark, small).select("product_id").distinct().count()
    expected = min(10, n_items)
    assert per_user.where(f"n != {expected} or d != {expected} or lo != 1 or hi != {expected}").count() == 0


def test_backfill_counts_and_pair_split(spark, small):
    report = models.daily_training_backfill(spark, small)
    con = duckdb_for(small)
    want = {
        r[0]: r[1:]
        for r in con.execute(
            "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) d, COUNT(*), COUNT(DISTINCT user_id), COUNT(DISTINCT product_id) "
            "FROM rating_history WHERE event_time IS NOT NULL GROUP BY d"
        ).fetchall()
    }
    got = {r["day"]: (r["ratings"], r["users"], r["items"]) for r in report.collect()}
    assert got == want
    assert report.where("trained and train_rows = 0").count() == 0
    honest = models.pair_split_rmse(spark, small).first()
    assert honest["scored"] <= honest["test_rows"] and honest["train_rows"] + honest["test_rows"] == usable(spark, small).count()


def test_events_to_model_uses_prepared_ratings(spark, small):
    out = storage.events_to_model(spark, small).first()
    prepared = storage.prepare_training_ratings(spark, small)
    assert out["ratings"] == prepared.count()
    assert out["model_path"].endswith("/model")


def test_next_day_validation_counts(spark, small):
    report = {r["day"]: r for r in models.next_day_validation(spark, small).collect()}
    con = duckdb_for(small)
    sizes = dict(
        con.execute(
            "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) d, COUNT(*) FROM rating_history "
            "WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL GROUP BY d"
        ).fetchall()
    )
    assert set(report) == set(sizes)
    for day, row in report.items():
        assert row["train_rows"] == sizes[day]
        assert row["test_rows"] == sizes.get(row["next_day"], 0)
        assert row["scored"] <= row["test_rows"]
        assert (row["rmse"] is None) == (row["scored"] == 0)
