"""Months named like numbers, reloaded months, days without usable rows, and tables that can't be read."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoprec import api
from shoprec.operators.model import fit_als, rmse_value
from shoprec.plans.daily import daily_training_backfill
from shoprec.plans.monthly import read_month_table, upsert_month_ratings
from shoprec.schemas import EVENT_SCHEMA, MONTHLY_RATING_SCHEMA, RATING_HISTORY_SCHEMA
from shoprec.sources import delimited
from shoprec.streaming.landing import file_stream, read_landed_months
from shoprec.tables import load


def events_of(spark, data, months):
    events = load(spark, data, "shop_events").where(F.col("source").isin(*months))
    return events.replace(months, "source")


def manifest(spark, names):
    return spark.createDataFrame(list(enumerate(names, 1)), "line_no int, source string")


def test_months_keep_their_names_and_reloads_replace_them(spark, sf001, scratch):
    months = {"Jan": "01", "Feb": "Feb 2030"}
    events = events_of(spark, sf001, months)
    names = manifest(spark, list(months.values()))
    table = f"{scratch}/months"
    upsert_month_ratings(events, names, table)
    bought = events.where("event_type = 'purchase'")
    counts = lambda df: {r["source"]: r["count"] for r in df.groupBy("source").count().collect()}
    assert counts(read_month_table(spark, table)) == counts(bought) and len(counts(bought)) == 2
    upsert_month_ratings(events.where("source != 'Feb 2030' or event_type = 'view'"), names, table)
    assert counts(read_month_table(spark, table)) == {"01": counts(bought)["01"]}


def test_day_without_usable_rows_is_reported(spark, sf001, scratch):
    ratings = load(spark, sf001, "rating_history").limit(5).withColumn("user_id", F.lit(None).cast("bigint"))
    report = daily_training_backfill(spark, ratings, scratch).collect()
    assert report and not any(r["trained"] for r in report)


def test_fit_does_not_depend_on_partitions(spark, sf001):
    rows = load(spark, sf001, "rating_history").where("product_id < 50")
    errors = [rmse_value(fit_als(part), rows) for part in (rows.coalesce(1), rows.repartition(7, "user_id"))]
    assert abs(errors[0] - errors[1]) < 0.05


def test_only_missing_tables_read_as_empty(spark, scratch):
    assert read_landed_months(spark, f"{scratch}/none", EVENT_SCHEMA).count() == 0
    spark.range(3).write.parquet(f"{scratch}/other")
    with pytest.raises(AnalysisException):
        read_landed_months(spark, f"{scratch}/other", EVENT_SCHEMA)


def test_appending_in_another_column_order(spark, scratch):
    rows = spark.createDataFrame([("a", "b")], "x string, y string")
    for df, mode in ((rows, "overwrite"), (rows.select("y", "x"), "append")):
        delimited.write_merged(df, f"{scratch}/merged", mode=mode)
    assert [tuple(r) for r in delimited.read_merged(spark, f"{scratch}/merged", rows.schema).collect()] == [("a", "b")] * 2


def test_logs_without_a_source_column_and_blank_first_lines(spark, scratch):
    columns = [f.name for f in EVENT_SCHEMA.fields if f.name != "source"]
    values = {"event_time": "2030-01-01 00:00:00 UTC", "event_type": "view", "price": "1.5"}
    line = ",".join(values.get(c, "7") for c in columns)
    for name, start in (("Jan 2030", ""), ("Feb", "\n")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(f"{start}{','.join(columns)}\n{line}\n")
    assert api.load_dataframe(spark, f"{scratch}/Jan 2030.csv").first()["source"] == "Jan 2030"
    schema = type(EVENT_SCHEMA)([f for f in EVENT_SCHEMA.fields if f.name != "source"])
    assert delimited.read_mixed_headers(spark, [f"{scratch}/Feb.csv"], schema).count() == 1


def test_old_files_are_streamed_after_a_restart(spark, scratch):
    def run():
        stream = file_stream(spark, f"{scratch}/in/*.parquet", spark.range(0).schema)
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/log").trigger(availableNow=True).start(f"{scratch}/out")
        query.awaitTermination()

    for i, stamp in enumerate((1_900_000_000, 1)):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        new = [f for f in os.listdir(f"{scratch}/in") if f.startswith("part") and os.path.getmtime(f"{scratch}/in/{f}") not in (1_900_000_000, 1)]
        os.utime(f"{scratch}/in/{new[0]}", (stamp, stamp))
        run()
    assert spark.read.parquet(f"{scratch}/out").count() == 2
