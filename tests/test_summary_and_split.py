import math
from datetime import date

from pyspark.sql import functions as F

from shoprec import tables
from shoprec.operators import approx, split, summary
from shoprec.operators.evaluation import cold_start_report, pair_leakage_report


def test_summary_counts_null_as_one_value(spark):
    df = spark.createDataFrame([(1, 10), (None, 10), (None, None), (2, 11)], "user_id bigint, product_id bigint")
    row = summary.dataset_summary(df).first()
    assert (row["ratings"], row["users"], row["items"]) == (4, 3, 3)


def test_split_is_repeatable_complete_and_independent_of_partitioning(spark, sf001):
    ratings = tables.rating_history(spark, sf001)
    a = split.train_test_split(ratings).groupBy("split").count().collect()
    b = split.train_test_split(ratings.repartition(13)).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    counts = {r["split"]: r["count"] for r in a}
    n = ratings.count()
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    left = split.train_test_split(ratings).where("split = 'train'").drop("split")
    right = split.train_test_split(ratings.repartition(3)).where("split = 'train'").drop("split")
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_pair_split_keeps_each_pair_on_one_side(spark, sf001):
    ratings = split.usable(tables.rating_history(spark, sf001))
    labelled = split.train_test_split(ratings, key_columns=["user_id", "product_id"])
    sides = labelled.groupBy("user_id", "product_id").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_three_way_split_proportions(spark, sf001):
    ratings = tables.rating_history(spark, sf001)
    labelled = split.assign_split(ratings, (0.6, 0.2, 0.2), ("train", "validation", "test"))
    counts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    n = sum(counts.values())
    assert abs(counts["train"] - 0.6 * n) <= 4 * math.sqrt(0.24 * n)


def test_day_functions_use_utc_whatever_the_session_zone(spark, sf001):
    ratings = tables.rating_history(spark, sf001)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = [r["day"] for r in summary.distinct_days(ratings).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days[0] == date(2029, 11, 1) and days[-1] == date(2029, 12, 31) and days == sorted(days)


def test_history_audit_lag(spark):
    from datetime import datetime, timezone

    rows = [
        (datetime(2030, 1, 1, 5, tzinfo=timezone.utc), "f1", datetime(2030, 1, 2, 6, tzinfo=timezone.utc)),
        (datetime(2030, 1, 2, 5, tzinfo=timezone.utc), "f1", datetime(2030, 1, 3, 1, tzinfo=timezone.utc)),
    ]
    df = spark.createDataFrame(rows, "event_time timestamp, batch_file string, landed_at timestamp")
    row = summary.history_file_audit(df).first()
    assert (row["n_rows"], row["days"], row["lag_hours"]) == (2, 2, 1.0)


def test_cold_start_and_leakage(spark):
    train = spark.createDataFrame([(1, 10), (2, 20)], "user_id bigint, product_id bigint")
    test = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (3, 10), (3, 30)], "user_id bigint, product_id bigint")
    cold = cold_start_report(train, test).first()
    assert tuple(cold) == (5, 2, 1, 2)
    leak = pair_leakage_report(train, test).first()
    assert tuple(leak) == (5, 2, 1)


def test_approximations_within_bounds(spark, sf001):
    ratings = tables.rating_history(spark, sf001)
    est = approx.approx_dataset_summary(ratings).first()
    exact = ratings.agg(F.count_distinct("user_id"), F.count_distinct("product_id")).first()
    assert abs(est["users"] - exact[0]) <= 0.05 * exact[0]
    assert abs(est["items"] - exact[1]) <= 0.05 * exact[1]
    values = sorted(r["rating"] for r in ratings.where("rating is not null").select("rating").collect())
    n = len(values)
    for row in approx.approx_quantiles(ratings).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row["rating"]]
        assert min(ranks) - 0.01 * n <= row["p"] * n <= max(ranks) + 0.01 * n


def test_days_in_first_appearance_order(spark):
    from datetime import datetime, timezone

    rows = [
        (datetime(2030, 1, 3, tzinfo=timezone.utc), 1),
        (datetime(2030, 1, 1, tzinfo=timezone.utc), 2),
        (datetime(2030, 1, 3, tzinfo=timezone.utc), 3),
        (None, 0),
    ]
    df = spark.createDataFrame(rows, "event_time timestamp, line int")
    assert [r["day"].day for r in summary.distinct_days(df, order_col="line").collect()] == [3, 1]
    assert [(r["day"].day, r["n_rows"]) for r in summary.distinct_days(df).collect()] == [(1, 1), (3, 2)]


def test_day_from_text(spark):
    from shoprec.functions import day_from_text

    df = spark.createDataFrame([("2019-10-01 10:00:00 UTC",), ("junk",), (None,)], "t string")
    got = [r["d"] for r in df.select(day_from_text("t").alias("d")).collect()]
    assert got == [date(2019, 10, 1), None, None]
