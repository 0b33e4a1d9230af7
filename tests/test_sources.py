import gzip
import os

import pytest
from pyspark.sql import functions as F

from shoprec.schemas import EVENT_SCHEMA, MONTHLY_RATING_SCHEMA, RATING_HISTORY_SCHEMA
from shoprec.sources import catalog, delimited, manifest
from tests.fixtures import edge_events

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session,source"


def write(path, text, compress=False):
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def test_separator_from_every_extension():
    assert delimited.separator_for(["a.csv", "b.csv.gz"]) == ","
    assert delimited.separator_for(["a.tsv", "b.tsv.gz"]) == "\t"
    for bad in (["a.csv", "b.tsv"], ["a.csv", "b.json"], ["a.csv.gz.tmp"], []):
        with pytest.raises(ValueError):
            delimited.separator_for(bad)


def test_read_binds_by_header_name_and_keeps_text(spark, scratch):
    # Made-up rows: a quoted comma and quote, leading spaces, non-ASCII text and empty fields.
    reordered = "user_id,source,event_time,event_type,product_id,category_id,category_code,brand,price,user_session,extra\n"
    reordered += '7,Jan,2030-01-01 10:00:00 UTC, purchase,5,9,"a,b ""c""", Über ,1.5,,x\n'
    reordered += "8,Jan,,view,,,,,,s,y\n"
    path = write(os.path.join(scratch, "Jan.csv"), reordered)
    rows = delimited.read_events(spark, [path]).collect()
    first = [r for r in rows if r["user_id"] == 7][0]
    assert first["event_type"] == " purchase" and first["category_code"] == 'a,b "c"' and first["brand"] == " Über "
    assert first["price"] == 1.5 and first["user_session"] is None and first["event_time"].hour == 10
    second = [r for r in rows if r["user_id"] == 8][0]
    assert second["event_time"] is None and second["product_id"] is None


def test_missing_or_mismatched_header_fails(spark, scratch):
    good = write(os.path.join(scratch, "a.csv"), HEADER + "\n")
    short = write(os.path.join(scratch, "b.csv"), "event_time,event_type\n2030-01-01 00:00:00 UTC,view\n")
    with pytest.raises(ValueError):
        delimited.read_events(spark, [short])
    shuffled = write(os.path.join(scratch, "c.csv"), ",".join(reversed(HEADER.split(","))) + "\n" + ",".join(["x"] * 10) + "\n")
    with pytest.raises(Exception):
        delimited.read_events(spark, [good, shuffled]).collect()


def test_merged_table_has_one_header_and_appends_on_request(spark, scratch):
    events = edge_events(spark).select("event_time", "product_id", "category_id", "user_id", F.lit(1).alias("rating"))
    path = os.path.join(scratch, "merged")
    delimited.write_merged(events.repartition(3), path)
    delimited.write_merged(events.repartition(3), path)
    schema = MONTHLY_RATING_SCHEMA
    fields = [f for f in schema.fields if f.name != "source"]
    from pyspark.sql.types import StructType

    back = delimited.read_merged(spark, path, StructType(fields))
    assert back.count() == 12
    text = spark.read.text(path).collect()
    header_lines = [r for r in text if r["value"].startswith("event_time")]
    assert header_lines == []
    assert spark.read.text(os.path.join(path, delimited.HEADER_FOLDER)).count() == 1
    delimited.write_merged(events, path, mode="append")
    assert delimited.read_merged(spark, path, StructType(fields)).count() == 24
    with pytest.raises(ValueError):
        delimited.write_merged(events, path, mode="ignore")


def test_tab_separated_round_trip_keeps_microseconds(spark, sf001, scratch):
    from shoprec import tables

    ratings = tables.rating_history(spark, sf001)
    path = os.path.join(scratch, "tsv")
    delimited.write_merged(ratings, path, sep="\t")
    back = delimited.read_merged(spark, path, RATING_HISTORY_SCHEMA, sep="\t")
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0


def test_rewrite_of_one_source_leaves_the_others(spark, scratch):
    events = edge_events(spark)
    path = os.path.join(scratch, "by_source")
    delimited.write_by_source(events, path, timestamp_format=delimited.RATING_TIME_FORMAT)
    delimited.write_by_source(events.where("source = 'Nov'"), path, timestamp_format=delimited.RATING_TIME_FORMAT)
    back = delimited.read_by_source(spark, path, EVENT_SCHEMA)
    assert {r["source"]: r["count"] for r in back.groupBy("source").count().collect()} == {"Oct": 8, "Nov": 4}


def test_day_list_is_sorted_with_a_final_newline(spark, scratch):
    from datetime import date

    days = spark.createDataFrame([(date(2030, 1, 3),), (date(2029, 12, 31),), (date(2030, 1, 1),)], "day date")
    path = os.path.join(scratch, "days")
    delimited.write_lines(days, "day", path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as f:
        assert f.read() == "2029-12-31\n2030-01-01\n2030-01-03\n"


def test_manifest_names_are_trimmed_and_deduplicated(spark):
    m = spark.createDataFrame([(1, " Oct"), (2, "Nov\t"), (3, "Oct"), (4, "Jul"), (5, "nov")], "line_no int, source string")
    names = manifest.manifest_names(m)
    assert sorted(r["source"] for r in names.collect()) == ["Jul", "Nov", "Oct", "nov"]
    events = edge_events(spark)
    assert manifest.select_sources(events, names).count() == 12
    assert sorted(r["source"] for r in manifest.names_without_data(events, names).collect()) == ["Jul", "nov"]


def test_ingest_plan_and_catalog(spark):
    listing = spark.createDataFrame(
        [("raw/Jan.csv.gz", 1, None), ("raw/Feb.csv.gz", 1, None), ("landed/Jan.csv", 1, None), ("raw/MAR.CSV.GZ", 1, None),
         ("raw/Mar.csv.gz.tmp", 1, None), ("landed/Feb.csv.bak", 1, None)],
        "path string, size_bytes bigint, modified_at timestamp",
    )
    m = spark.createDataFrame([(1, "Jan"), (2, " Feb"), (3, "Mar"), (4, "Feb")], "line_no int, source string")
    plan = {r["source"]: (r["raw_path"], r["action"]) for r in catalog.plan_ingest(listing, m).collect()}
    assert plan == {"Jan": ("raw/Jan.csv.gz", "landed"), "Feb": ("raw/Feb.csv.gz", "ingest"), "Mar": (None, "missing")}
    logs = sorted(r["path"] for r in catalog.matching_files(listing).collect())
    assert logs == ["landed/Jan.csv", "raw/Feb.csv.gz", "raw/Jan.csv.gz"]


def test_storage_listing_reads_no_content(spark, scratch):
    write(os.path.join(scratch, "x.csv"), "a\n")
    rows = catalog.list_storage(spark, scratch).collect()
    assert [r["size_bytes"] for r in rows] == [2]


def test_column_subset_needs_only_those_columns(spark, scratch):
    path = write(os.path.join(scratch, "few.csv"), "user_id,event_type,x\n7,view,1\n")
    rows = delimited.read_events(spark, [path], ["event_type", "user_id"]).collect()
    assert [tuple(r) for r in rows] == [("view", 7)]
    with pytest.raises(ValueError):
        delimited.read_events(spark, [path], ["event_time"])


def test_monthly_jobs_on_an_empty_log(spark, scratch):
    from shoprec.plans import monthly

    empty = spark.createDataFrame([], EVENT_SCHEMA)
    names = spark.createDataFrame([(1, "Jan")], "line_no int, source string")
    merged, missing = monthly.monthly_preprocess(spark, empty, names, os.path.join(scratch, "m"))
    assert merged.count() == 0 and missing == ["Jan"]
    monthly.upsert_month_ratings(empty, names, os.path.join(scratch, "u"))
    assert monthly.read_month_table(spark, os.path.join(scratch, "u")).count() == 0


def test_files_with_different_column_orders(spark, scratch):
    a = write(os.path.join(scratch, "a.csv"), "user_id,event_type\n7,view\n")
    b = write(os.path.join(scratch, "b.csv"), "event_type,user_id\npurchase,8\n")
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("event_type", StringType()), StructField("user_id", LongType())])
    rows = sorted(tuple(r) for r in delimited.read_mixed_headers(spark, [a, b], schema).collect())
    assert rows == [("purchase", 8), ("view", 7)]
