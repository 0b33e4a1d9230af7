"""The log stored by user, day summaries of users, and months merged under common ids."""

import gzip
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoprec.jobs import events as event_jobs
from shoprec.jobs import storage as storage_jobs
from shoprec.operators import active_users
from shoprec.operators.ratings import ratings_from_views
from shoprec.plans import monthly
from shoprec.sources.delimited import writer
from shoprec.sources.user_log import UserLog
from tests.fixtures import edge_events, events_from
from tests.sqlcheck import duckdb_for


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_log_by_user_holds_every_row_and_each_user_once(spark, tables_dir):
    found = event_jobs.event_log_by_user(spark, tables_dir)
    events = spark.read.parquet(f"{tables_dir}/shop_events.parquet")
    assert same_rows(found.drop("part"), events)
    parts = found.where("user_id is not null").groupBy("user_id").agg(F.count_distinct("part").alias("n"))
    assert parts.agg(F.max("n")).first()[0] == 1 and found.select("part").distinct().count() > 1


def test_log_by_user_replaces_one_month_and_reads_one_part(spark, scratch):
    events = edge_events(spark)
    log = UserLog(spark, f"{scratch}/o'log", parts=4)
    for month in ("Oct", "Nov"):
        log.load(events, month)
    log.load(events.where("event_type = 'purchase'"), "Nov")
    left = events.where("source = 'Oct' or event_type = 'purchase'")
    assert same_rows(log.events(), left)
    assert same_rows(log.ratings(), ratings_from_views(left))
    plan = lambda df: df._jdf.queryExecution().toString()
    assert "Exchange" not in plan(log.ratings())
    assert log.events_of(502).count() == 6
    # Plans name the parts read only where they keep one task a part.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    assert "SelectedBucketsCount: 1 out of 4" in plan(log.events_of(502))
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert same_rows(UserLog(spark.newSession(), f"{scratch}/o'log", parts=4).events(), left)


def test_rolling_users_are_within_five_percent(spark, tables_dir):
    found = {r["day"]: tuple(r)[1:] for r in event_jobs.rolling_active_users(spark, tables_dir).collect()}
    exact = duckdb_for(tables_dir).execute(
        "WITH e AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, user_id FROM shop_events WHERE event_time IS NOT NULL), "
        "d AS (SELECT day, COUNT(*) AS n FROM e GROUP BY day) SELECT day, n, "
        "(SELECT COUNT(DISTINCT user_id) FROM e WHERE e.day BETWEEN d.day - 6 AND d.day), (SELECT COUNT(DISTINCT user_id) FROM e WHERE e.day BETWEEN d.day - 29 AND d.day) FROM d"
    ).fetchall()
    assert {r[0] for r in exact} == set(found)
    for day, n, week, month in exact:
        assert found[day][0] == n
        assert abs(found[day][1] - week) <= 0.05 * week and abs(found[day][2] - month) <= 0.05 * month


def test_new_rows_change_their_own_day_only(spark, scratch):
    day = lambda n, users: events_from(spark, [(f"2030-01-0{n} 10:00:00", "view", 1, u, "Jan") for u in users])
    active_users.add_events(day(1, [1, 2, None]).unionByName(day(2, [2, 3])), scratch)
    before = {r["day"]: bytes(r["users"]) for r in active_users.read_summaries(spark, scratch).collect()}
    active_users.add_events(day(2, [3, 4, 5]), scratch)
    stored = active_users.read_summaries(spark, scratch)
    rows = {r["day"]: r for r in stored.collect()}
    assert rows[date(2030, 1, 2)]["events"] == 5 and bytes(rows[date(2030, 1, 1)]["users"]) == before[date(2030, 1, 1)]
    assert active_users.active_users(stored, "2030-01-01", "2030-01-02") == 5
    assert active_users.active_users(stored, "2031-01-01", "2031-01-02") == 0
    assert active_users.rolling_active_users(stored.limit(0)).count() == 0


def export(spark, rows, folder, month):
    """One gzipped export file without a source column."""
    parts = f"{folder}-parts-{month}"
    writer(events_from(spark, rows).drop("source").coalesce(1)).option("compression", "gzip").csv(parts)
    os.makedirs(folder, exist_ok=True)
    os.link(next(f"{parts}/{f}" for f in os.listdir(parts) if f.startswith("part-")), f"{folder}/{month}.csv.gz")


def test_exports_merge_under_common_ids_after_any_reload(spark, scratch):
    folder, out = f"{scratch}/exports", f"{scratch}/out"
    export(spark, [("2030-01-05 10:00:00", "view", 50, 900, None), ("2030-01-05 11:00:00", "purchase", 50, 900, None)], folder, "01")
    names = spark.createDataFrame([(" 01\t",), ("02",), ("01",), ("Jul",)], "source string")
    merged, missing = monthly.exports_to_ratings(spark, folder, names, out)
    assert missing == ["02", "Jul"]
    assert [(r["source"], r["product_id"], r["user_id"], r["rating"]) for r in merged.collect()] == [("01", 0, 0, 1)]
    # The next month has smaller ids, so those of the first move.
    export(spark, [("2030-02-05 10:00:00", "purchase", 40, 900, None), ("2030-02-06 10:00:00", "purchase", 50, 800, None)], folder, "02")
    for _ in range(2):
        merged, missing = monthly.exports_to_ratings(spark, folder, names, out)
        found = sorted((r["source"], r["product_id"], r["user_id"], r["rating"]) for r in merged.collect())
        assert found == [("01", 10, 100, 1), ("02", 0, 100, 0), ("02", 10, 0, 0)] and missing == ["Jul"]
    raw = monthly.with_raw_ids(spark, merged, out).select("product_id", "user_id").collect()
    assert sorted(map(tuple, raw)) == [(40, 900), (50, 800), (50, 900)]
    assert sorted(r["value"] for r in spark.read.text(f"{out}/days").collect()) == ["2030-01-05", "2030-02-05", "2030-02-06"]
    nothing, missing = monthly.exports_to_ratings(spark, folder, names.where("source = 'Jul'"), f"{scratch}/none")
    assert nothing.count() == 0 and missing == ["Jul"]


def test_exports_are_read_for_purchases_and_views_only(spark, scratch, monkeypatch):
    export(spark, [("2030-01-05 10:00:00", kind, 50, 900, None) for kind in ("view", "view", "purchase", "cart")], f"{scratch}/exports", "Jan")
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    read = monthly.read_logs_with_source
    monkeypatch.setattr(monthly, "read_logs_with_source", lambda *a: (events := read(*a)).mapInArrow(counted, events.schema))
    merged, _ = monthly.exports_to_ratings(spark, f"{scratch}/exports", spark.createDataFrame([("Jan",)], ["source"]), f"{scratch}/out")
    assert [r["rating"] for r in merged.collect()] == [2]
    assert rows_read.value == 2 * 4


def test_exports_with_gaps_and_repeats(spark, scratch):
    os.makedirs(f"{scratch}/exports")
    # Made up for the test: a view with an unreadable time and category, which no rating needs.
    lines = [
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
        "never,view,50,none,,,,900,",
        "2030-01-05 10:00:00 UTC,view,50,7,,,,,",
        *["2030-01-05 11:00:00 UTC,purchase,50,7,,,,900,"] * 2,
        "2030-01-05 12:00:00 UTC,purchase,50,,,,,,",
        ",purchase,,9,,,,901,",
        "2030-01-05 13:00:00 UTC,,51,7,,,,900,",
        "2030-01-05 13:00:00 UTC,View,50,7,,,,900,",
    ]
    with gzip.open(f"{scratch}/exports/Jan.csv.gz", "wt") as file:
        file.write("\n".join(lines) + "\n")
    merged, _ = monthly.exports_to_ratings(spark, f"{scratch}/exports", spark.createDataFrame([("Jan",)], ["source"]), f"{scratch}/out")
    found = [(r["event_time"] is None, r["product_id"], r["category_id"], r["user_id"], r["rating"]) for r in merged.collect()]
    assert sorted(found, key=str) == [(False, 0, 0, 0, 1), (False, 0, 0, 0, 1), (False, 0, None, None, 0), (True, None, 2, 1, 0)]


def test_day_models_from_events(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    report = {r["day"]: r for r in storage_jobs.daily_models_from_events(spark, small, scratch).collect()}
    exact = duckdb_for(small).execute(
        "SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*), COUNT(DISTINCT user_id), COUNT(DISTINCT product_id), "
        "COUNT(*) FILTER (user_id IS NOT NULL AND product_id IS NOT NULL) FROM shop_events "
        "WHERE event_type = 'purchase' AND event_time IS NOT NULL AND source IN (SELECT trim(source, ' \t') FROM month_manifest) GROUP BY day"
    ).fetchall()
    assert {d: (r["ratings"], r["users"], r["items"], r["train_rows"] + r["test_rows"]) for d, r in report.items()} == {r[0]: tuple(r[1:]) for r in exact}
    trained = {d for d, r in report.items() if r["trained"]}
    assert {f"day={d}" for d in trained} == set(os.listdir(f"{scratch}/daily-from-events/models".replace("file:", "")))
