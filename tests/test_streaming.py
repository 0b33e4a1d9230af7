import os
from datetime import datetime, timezone


from shoprec.operators import ratings
from shoprec.operators.model import AlsSettings
from shoprec.plans.daily import daily_training_backfill
from shoprec.schemas import EVENT_SCHEMA, RATING_HISTORY_SCHEMA
from shoprec.streaming import counts, landing
from shoprec.streaming.daily_training import DailyRetrainer
from shoprec.streaming.commits import last_commit, versions_at
from shoprec.streaming.ratings import StreamingRatings
from shoprec.streaming.trending import HourlyViews, hourly_views
from tests.fixtures import edge_events, events_from


def drop_file(df, folder, name, stamp=None):
    """Write ``df`` as one Parquet file into ``folder`` (as if it had just arrived)."""
    tmp = folder + "-staging-" + name
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(tmp, part), target)
    if stamp is not None:
        os.utime(target, (stamp, stamp))


def test_running_view_counts_survive_a_restart(spark, scratch):
    events = edge_events(spark)
    incoming = os.path.join(scratch, "in")
    drop_file(events.where("price <= 6"), incoming, "a", 1_000)
    drop_file(events.where("price > 6 and price <= 9"), incoming, "b", 2_000)
    out = os.path.join(scratch, "out")

    def run():
        stream = landing.file_stream(spark, incoming, EVENT_SCHEMA, files_per_batch=1)
        counts.start_running_count(counts.view_stream(stream), ["user_id", "product_id"], f"{out}/log", f"{out}/ck", "views").awaitTermination()

    run()
    drop_file(events.where("price > 9"), incoming, "c", 3_000)
    run()
    got = counts.latest_counts(spark, f"{out}/log", ["user_id", "product_id"], "views")
    want = ratings.view_counts(events)
    assert sorted(got.collect()) == sorted(want.collect())


def test_later_views_raise_earlier_purchases(spark, scratch):
    events = edge_events(spark)
    incoming = os.path.join(scratch, "in")
    live = StreamingRatings(spark, os.path.join(scratch, "live"))

    def run():
        live.start(landing.file_stream(spark, incoming, EVENT_SCHEMA, files_per_batch=1)).awaitTermination()

    drop_file(events.where("price in (1, 4, 7)"), incoming, "a", 1_000)
    run()
    assert sorted(r["rating"] for r in live.ratings().collect()) == [1, 1]
    drop_file(events.where("price not in (1, 4, 7)"), incoming, "b", 2_000)
    run()
    want = ratings.ratings_from_views(events)
    assert sorted(live.ratings().collect()) == sorted(want.collect())


def test_a_batch_rewrites_touched_parts_only_and_can_be_repeated(spark, scratch):
    rows = [("2030-01-01 10:00:00", "purchase", 1, 10, "Jan"), ("2030-01-01 11:00:00", "purchase", 2, 20, "Jan"), ("2030-01-01 12:00:00", "purchase", None, None, "Jan")]
    live = StreamingRatings(spark, os.path.join(scratch, "live"), parts=64)
    live.update(events_from(spark, rows), 0)
    before = versions_at(spark, live.root, 0)
    views = events_from(spark, [("2030-01-02 10:00:00", "view", 1, 10, "Jan")] * 2 + [("2030-01-02 10:00:00", "view", None, 10, "Jan")])
    for _ in range(2):  # a repeated batch replaces itself
        live.update(views, 1)
        assert sorted(r["rating"] for r in live.ratings().collect()) == [0, 0, 2]
    after = versions_at(spark, live.root, 1)
    assert sum(after[p] != before.get(p) for p in after) == 1
    live.update(events_from(spark, [("2030-01-03 10:00:00", "cart", 1, 10, "Jan")]), 2)
    live.update(events_from(spark, [("2030-01-03 10:00:00", "purchase", 1, 10, "Jan")]), 3)
    assert sorted(r["rating"] for r in live.ratings().collect()) == [0, 0, 2, 2]


def view_rows(spark, hours_and_products):
    return events_from(spark, [(f"2030-01-{1 + h // 24:02d} {h % 24:02d}:59:59", "view", p, None, "Jan") for h, p in hours_and_products])


def test_late_views_count_while_the_running_state_keeps_recent_hours_only(spark, scratch):
    incoming = os.path.join(scratch, "in")
    counted = HourlyViews(spark, os.path.join(scratch, "hours"), hours=3)
    batches = [[(0, 1), (0, 1), (1, 2)], [(30, 1), (28, 1), (27, 1)], [(0, 1), (1, 3), (29, 2)], [(90, 5)]]

    def run():
        counted.start(landing.file_stream(spark, incoming, EVENT_SCHEMA, files_per_batch=1)).awaitTermination()

    for i, batch in enumerate(batches):
        drop_file(view_rows(spark, batch), incoming, f"f{i}", 1_000 * (i + 1))
        if i != 1:  # two files wait for the third run, in batches of their own
            run()
        if i == 2:
            state = counted.recent(last_commit(spark, counted.root))
            assert sorted(r["hour"].hour for r in state.collect()) == [4, 5, 6]
    want = hourly_views(view_rows(spark, sum(batches, [])))
    assert sorted(counted.views().collect()) == sorted(want.collect())
    # The same batch again, as after a failure before its checkpoint.
    counted.update(view_rows(spark, batches[-1]), 3)
    assert sorted(counted.views().collect()) == sorted(want.collect())


def test_an_hour_includes_its_first_instant(spark):
    times = ["2030-01-01 10:00:00", "2030-01-01 10:59:59", "2030-01-01 11:00:00", "1969-12-31 23:30:00", None]
    found = hourly_views(events_from(spark, [(t, "view", 1, None, "Jan") for t in times]))
    hours = {r["hour"].astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M"): r["views"] for r in found.collect()}
    assert hours == {"2030-01-01 10:00": 2, "2030-01-01 11:00": 1, "1969-12-31 23:00": 1}


def history_rows(spark):
    rows = []
    for day in (1, 2, 3):
        for u in range(12):
            for p in range(8):
                if (u + p + day) % 3:
                    when = datetime(2029, 11, day, u, p, tzinfo=timezone.utc)
                    rows.append((when, p, 0, u, (1 + u % 3) * (1 + p % 2), f"f{day}", datetime(2029, 11, day + 1, tzinfo=timezone.utc)))
    rows.append((None, 1, 0, 1, 1, "f3", datetime(2029, 11, 4, tzinfo=timezone.utc)))
    rows.append((datetime(2029, 11, 4, tzinfo=timezone.utc), None, 0, 1, 1, "f4", datetime(2029, 11, 5, tzinfo=timezone.utc)))
    return spark.createDataFrame(rows, RATING_HISTORY_SCHEMA)


def test_day_landing_is_exactly_once_and_retraining_matches_the_backfill(spark, scratch):
    history = history_rows(spark)
    incoming = os.path.join(scratch, "in")
    settings = AlsSettings(blocks=1)
    trainer = DailyRetrainer(spark, os.path.join(scratch, "daily"), settings, parallelism=2)
    # Day 2 arrives in two files, the second one late, after a restart.
    drop_file(history.where("batch_file = 'f1'"), incoming, "f1", 1_000)
    drop_file(history.where("batch_file = 'f2' and user_id < 6"), incoming, "f2a", 2_000)
    trainer.run_available(incoming)
    drop_file(history.where("batch_file in ('f3', 'f4')"), incoming, "f3", 3_000)
    drop_file(history.where("batch_file = 'f2' and user_id >= 6"), incoming, "f2late", 4_000)
    trainer.run_available(incoming)
    landed = landing.read_landed_days(spark, trainer.landed)
    assert landed.drop("day").exceptAll(history).count() == 0 and history.exceptAll(landed.drop("day")).count() == 0
    assert landed.where("day is null").count() == 1
    touched = landing.read_touched(spark, trainer.touched_log)
    assert touched.select("batch_id").distinct().count() == 4
    streamed = sorted(trainer.read_report().collect())
    batch = sorted(daily_training_backfill(spark, history, os.path.join(scratch, "backfill"), settings).collect())
    assert [tuple(r)[:6] + (r["trained"],) for r in streamed] == [tuple(r)[:6] + (r["trained"],) for r in batch]
    for a, b in zip(streamed, batch):
        assert (a["rmse"] is None) == (b["rmse"] is None)
        if a["rmse"] is not None:
            assert abs(a["rmse"] - b["rmse"]) < 1e-6
    assert [r["trained"] for r in streamed][-1] is False


def test_compacted_counts_equal_the_full_changelog(spark, scratch):
    events = edge_events(spark)
    incoming = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    snapshots = os.path.join(scratch, "snapshots")

    def run():
        stream = landing.file_stream(spark, incoming, EVENT_SCHEMA, files_per_batch=1)
        counts.start_running_count(counts.view_stream(stream), ["user_id", "product_id"], f"{out}/log", f"{out}/ck", "views").awaitTermination()

    drop_file(events.where("price <= 5"), incoming, "a", 1_000)
    run()
    assert counts.compact(spark, f"{out}/log", snapshots, ["user_id", "product_id"], "views") == 0
    drop_file(events.where("price > 5"), incoming, "b", 2_000)
    run()
    keys = ["user_id", "product_id"]
    full = counts.latest_counts(spark, f"{out}/log", keys, "views")
    bounded = counts.latest_counts(spark, f"{out}/log", keys, "views", snapshots=snapshots)
    assert sorted(full.collect()) == sorted(bounded.collect()) == sorted(ratings.view_counts(events).collect())
    assert counts.compact(spark, f"{out}/log", snapshots, keys, "views") == 1
    assert sorted(counts.latest_counts(spark, f"{out}/log", keys, "views", snapshots=snapshots).collect()) == sorted(full.collect())


def test_daily_jobs_on_empty_ratings(spark, scratch):
    from shoprec.plans.daily import next_day_validation

    empty = spark.createDataFrame([], RATING_HISTORY_SCHEMA)
    assert daily_training_backfill(spark, empty, os.path.join(scratch, "a")).count() == 0
    assert next_day_validation(spark, empty, os.path.join(scratch, "b")).count() == 0


def test_streams_with_no_input_yet(spark, scratch):
    assert StreamingRatings(spark, os.path.join(scratch, "live")).ratings().count() == 0
    assert HourlyViews(spark, os.path.join(scratch, "hours")).views().count() == 0
    assert counts.latest_counts(
        spark, os.path.join(scratch, "none"), ["user_id", "product_id"], "views", "user_id bigint, product_id bigint, views bigint, batch_id bigint"
    ).count() == 0
