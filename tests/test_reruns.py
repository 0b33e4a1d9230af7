"""Jobs given a folder for their outputs replace or continue what an earlier run left there."""

import os
from datetime import datetime

import pytest

from shoprec.__main__ import main
from shoprec.jobs import events, models, storage, streams
from shoprec.schemas import EVENT_SCHEMA, MANIFEST_SCHEMA, RATING_HISTORY_SCHEMA
from shoprec.tables import table_path


def add_rows(spark, folder, name, schema, rows):
    """Add one file with these rows, given as dicts, to a stored table."""
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(table_path(folder, name))


def event(kind, user, product, source="Jan"):
    return dict(event_time=datetime(2030, 1, 2, 12), event_type=kind, user_id=user, product_id=product, category_id=1, source=source)


def rating(day, user, product):
    return dict(event_time=datetime(2030, 1, day, 12), user_id=user, product_id=product, rating=1 + user % 3)


def test_streams_resume_without_loss_or_repeats(spark, scratch):
    out = os.path.join(scratch, "out")
    add_rows(spark, scratch, "shop_events", EVENT_SCHEMA, [event("view", 1, 1), event("purchase", 1, 1)])

    def run():
        views = streams.stream_view_counts(spark, scratch, out).select("user_id", "product_id", "views").collect()
        days = sum(r["n_rows"] for r in streams.stream_daily_counts(spark, scratch, out).collect())
        ratings = [r["rating"] for r in streams.stream_ratings_from_events(spark, scratch, out).collect()]
        return [tuple(r) for r in views], days, ratings, streams.stream_month_ingest(spark, scratch, out).count()

    assert run() == ([(1, 1, 1)], 2, [1], 2)
    assert run() == ([(1, 1, 1)], 2, [1], 2)
    add_rows(spark, scratch, "shop_events", EVENT_SCHEMA, [event("view", 1, 1)])
    assert run() == ([(1, 1, 2)], 3, [2], 3)


def test_touched_days_are_trained_again(spark, scratch):
    out = os.path.join(scratch, "out")
    add_rows(spark, scratch, "rating_history", RATING_HISTORY_SCHEMA, [rating(day, u, u % 4) for day in (1, 2) for u in range(12)])
    first = {r["day"].day: r for r in streams.retrain_touched_days(spark, scratch, out).collect()}
    assert {d: (r["ratings"], r["trained"]) for d, r in first.items()} == {1: (12, True), 2: (12, True)}
    add_rows(spark, scratch, "rating_history", RATING_HISTORY_SCHEMA, [rating(2, 20, 1)])
    again = {r["day"].day: r for r in streams.retrain_touched_days(spark, scratch, out).collect()}
    assert again[1] == first[1] and again[2]["ratings"] == 13
    assert sorted(os.listdir(os.path.join(out, "daily-training", "models"))) == ["day=2030-01-01", "day=2030-01-02"]


def test_models_and_months_are_replaced(spark, scratch):
    out = os.path.join(scratch, "out")
    add_rows(spark, scratch, "rating_history", RATING_HISTORY_SCHEMA, [rating(1, u, u % 4) for u in range(12)])
    add_rows(spark, scratch, "shop_events", EVENT_SCHEMA, [event("view", 1, 1), event("purchase", 1, 1)])
    add_rows(spark, scratch, "month_manifest", MANIFEST_SCHEMA, [dict.fromkeys(MANIFEST_SCHEMA.names) | {MANIFEST_SCHEMA.names[-1]: "Jan"}])
    paths = {models.model_store(spark, scratch, out).first()["model_path"] for _ in range(2)}
    assert paths == {os.path.join(out, "models", "model")}
    assert [storage.monthly_preprocess(spark, scratch, out).count() for _ in range(2)] == [1, 1]


def test_summaries_read_the_log_once(spark, sf001):
    for job in (events.rating_distribution, events.repeat_purchase_pairs, events.source_summary):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan


def test_a_job_without_outputs_takes_no_folder_for_them(scratch):
    with pytest.raises(SystemExit):
        main(["view_counts", scratch, f"{scratch}/result", "--out-root", scratch])
