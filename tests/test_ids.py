import os

import pytest
from pyspark.sql import functions as F

from shoprec.operators import ids
from tests.fixtures import edge_events, events_from


def test_offsets_per_source_over_purchases(spark):
    offsets = ids.purchase_offsets(edge_events(spark), ["product_id", "category_id", "user_id"])
    got = {r["source"]: (r["min_product_id"], r["min_category_id"], r["min_user_id"]) for r in offsets.collect()}
    assert got == {"Oct": (1003, 9000000001, 502), "Nov": (1005, 9000000002, 507)}


def test_global_shift_keeps_differences_and_nulls(spark):
    events = events_from(
        spark,
        [("2030-01-01 00:00:00", "view", 9_000_000_000, 7_000_000_000, "Jan"), ("2030-01-01 00:00:00", "view", None, 7_000_000_005, "Jan")],
    )
    shifted = ids.shift_by_global_min(events, ["user_id", "product_id"]).collect()
    assert sorted((r["user_id"], r["product_id"]) for r in shifted) == [(0, 0), (5, None)]


def test_cast_fails_on_overflow_and_keeps_null(spark):
    ok = events_from(spark, [("2030-01-01 00:00:00", "view", None, 2_147_483_647, "Jan")])
    assert ids.cast_ids(ok).collect()[0]["user_id"] == 2_147_483_647
    bad = events_from(spark, [("2030-01-01 00:00:00", "view", 1, 2_147_483_648, "Jan")])
    with pytest.raises(Exception):
        ids.cast_ids(bad).collect()


def test_range_check_never_overflows(spark):
    events = events_from(
        spark,
        [
            ("2030-01-01 00:00:00", "view", -9_223_372_036_854_775_807, 1, "Jan"),
            ("2030-01-01 00:00:00", "view", 9_223_372_036_854_775_807, None, "Jan"),
        ],
    )
    got = {r["column_name"]: r for r in ids.id_range_check(events).collect()}
    assert got["product_id"]["fits_int"] is False
    assert got["user_id"]["fits_int"] is True and got["user_id"]["null_count"] == 1
    assert got["category_id"]["min_value"] is None and got["category_id"]["fits_int"] is False


def test_dense_numbering_matches_a_sorted_brute_force(spark):
    # Many users, few partitions per range: the numbering must run across partitions.
    rows = [(f"2030-01-{1 + (u * 7) % 28:02d} 00:00:00" if u % 11 else None, "view", 1, 1000 - u, "Jan") for u in range(500)]
    events = events_from(spark, rows).repartition(5)
    got = {r["user_id"]: r["dense_id"] for r in ids.dense_ids_by_first_seen(events).collect()}
    firsts = {}
    for t, _, _, u, _ in rows:
        if t is not None:
            firsts[u] = min(firsts.get(u, t), t)
        else:
            firsts.setdefault(u, None)
    order = sorted(firsts, key=lambda u: (firsts[u] is None, firsts[u] or "", u))
    assert got == {u: i + 1 for i, u in enumerate(order)}


def test_file_order_numbering_is_a_bijection(spark, sf001):
    from shoprec import tables

    numbered = ids.dense_ids_by_file_order(tables.shop_events(spark, sf001))
    stats = numbered.agg(F.count("*"), F.count_distinct("user_id"), F.min("dense_id"), F.max("dense_id")).first()
    assert stats[0] == stats[1] == stats[3] and stats[2] == 1


def test_collisions_across_sources(spark):
    got = ids.id_collisions_across_sources(edge_events(spark)).collect()
    assert [(r["shifted_user_id"], r["raw_users"], r["sources"]) for r in got] == [(0, 2, 2)]


def test_file_order_numbering_matches_row_numbers_of_the_file(spark, sf001):
    import duckdb

    from shoprec.jobs import ids as id_jobs

    path = os.path.join(sf001, "shop_events.parquet")
    want = dict(
        duckdb.sql(
            f"""SELECT user_id, CAST(ROW_NUMBER() OVER (ORDER BY first_row) AS INTEGER)
                FROM (SELECT user_id, MIN(file_row_number) AS first_row
                      FROM read_parquet('{path}', file_row_number = true)
                      WHERE user_id IS NOT NULL GROUP BY user_id) u"""
        ).fetchall()
    )
    got = {r["user_id"]: r["dense_id"] for r in id_jobs.dense_ids_file_order(spark, sf001).collect()}
    assert got == want
