from pyspark.sql import functions as F

from shoprec.operators import ratings
from shoprec.plans.monthly import monthly_ratings
from tests.fixtures import edge_events, events_from


def by_event_id(df, cols):
    return {int(r["price"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_rating_counts_all_views_of_the_pair_in_the_whole_log(spark):
    rated = ratings.ratings_from_views(edge_events(spark), keep=("price",))
    assert by_event_id(rated, ["rating"]) == {4: (3,), 7: (3,), 8: (1,), 11: (1,), 12: (0,)}


def test_one_row_per_purchase_row_including_exact_repeats(spark):
    rows = [
        ("2030-01-01 00:00:00", "purchase", 1, 10, "Jan"),
        ("2030-01-01 00:00:00", "purchase", 1, 10, "Jan"),
        ("2030-01-01 00:00:00", "view", 1, 10, "Jan"),
        ("2030-01-01 00:00:00", "view", 1, 10, "Jan"),
        ("2030-01-02 00:00:00", "View", 1, 10, "Jan"),
        ("2030-01-02 00:00:00", " view", 1, 10, "Jan"),
        ("2030-01-02 00:00:00", "PURCHASE", 1, 10, "Jan"),
        ("2030-01-02 00:00:00", "purchase", None, 10, "Jan"),
        ("2030-01-02 00:00:00", "view", None, 10, "Jan"),
        ("2030-01-02 00:00:00", None, 1, 10, "Jan"),
    ]
    rated = ratings.ratings_from_views(events_from(spark, rows)).collect()
    assert sorted((r["product_id"] is None, r["rating"]) for r in rated) == [(False, 2), (False, 2), (True, 0)]


def test_degenerate_logs(spark):
    empty = events_from(spark, [])
    assert ratings.ratings_from_views(empty).count() == 0
    views_only = events_from(spark, [("2030-01-01 00:00:00", "view", 1, 10, "Jan")])
    assert ratings.ratings_from_views(views_only).count() == 0
    purchases_only = events_from(spark, [("2030-01-01 00:00:00", "purchase", 1, 10, "Jan")])
    assert [r["rating"] for r in ratings.ratings_from_views(purchases_only).collect()] == [0]


def test_purchaser_events_drop_non_buyers_only(spark):
    kept = ratings.purchaser_events(edge_events(spark))
    assert sorted(int(r["price"]) for r in kept.collect()) == [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12]


def test_per_source_scope_and_shift(spark):
    out = by_event_id(
        monthly_ratings(edge_events(spark)).join(
            edge_events(spark).where(F.col("event_type") == "purchase").select("event_time", "price"), "event_time"
        ),
        ["user_id", "product_id", "category_id", "rating"],
    )
    assert out == {4: (0, 2, 1, 3), 7: (0, 2, 1, 3), 8: (5, 0, 0, 0), 11: (0, 4, 3, 1), 12: (2, 0, 0, 0)}


def test_rating_plan_stays_in_the_jvm_and_pushes_the_type_filter(spark, sf001):
    from shoprec import tables

    plan = ratings.ratings_from_views(tables.shop_events(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "partial_count" in plan
