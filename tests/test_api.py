import os

from pyspark.sql import functions as F

from shoprec import api
from shoprec.operators.split import side, train_test_split
from tests.fixtures import edge_events


def test_preprocess_shifts_over_all_events_then_rates(spark):
    events = edge_events(spark)
    prepared = api.preprocess_dataframe(events).join(events.select("event_time", "price"), "event_time")
    got = {int(r["price"]): (r["user_id"], r["product_id"], r["rating"]) for r in prepared.collect()}
    assert got == {4: (2, 4, 3), 7: (2, 4, 3), 8: (7, 2, 1), 11: (7, 8, 1), 12: (9, 4, 0)}
    assert api.preprocess_dataframe(events).columns == ["event_time", "user_id", "product_id", "rating"]


def test_rating_keeps_other_columns_and_remapping_accepts_one_or_many(spark):
    events = edge_events(spark)
    rated = api.assign_rating_from_views(events)
    assert "event_type" not in rated.columns and "category_id" in rated.columns and rated.count() == 5
    one = api.remapping(events, "user_id").agg(F.min("user_id")).first()[0]
    both = api.remapping(events, ["user_id", "product_id"]).agg(F.min("user_id"), F.min("product_id")).first()
    assert one == 0 and tuple(both) == (0, 0)


def test_train_evaluate_save(spark, scratch):
    rows = [(u, p, (1 + u % 3) * (1 + p % 4)) for u in range(30) for p in range(20)]
    df = spark.createDataFrame(rows, "user_id bigint, product_id bigint, rating int")
    labelled = train_test_split(df)
    train, test = side(labelled, "train"), side(labelled, "test")
    fitted = api.train_recommender_system(train, test, rank=4)
    assert api.evaluate_recommender_system(test, fitted) < 1.0
    tuned = api.train_recommender_system(train, test, tuning_grid=True)
    assert tuned.rank in (5, 10, 50, 100)
    path = api.save_model(fitted, scratch)
    assert os.path.basename(path).startswith("model_")
    days = api.all_timestamps(edge_events(spark))
    assert [d["day"].isoformat() for d in days.collect()] == ["2019-10-01", "2019-10-02", "2019-10-03", "2019-10-31", "2019-11-01", "2019-11-02"]
