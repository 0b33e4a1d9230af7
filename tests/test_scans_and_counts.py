"""What reaches a scan, whole-path matches, and the sizes of a split."""

import os
from datetime import date

from pyspark.sql import functions as F

from shoprec.jobs import history
from shoprec.operators.summary import day_slice
from shoprec.sources.catalog import matching_files


def test_a_day_is_a_range_that_reaches_the_scan(spark, data_root):
    ratings = spark.read.parquet(os.path.join(data_root, "sf0.001", "rating_history.parquet"))
    for day in (date(2029, 12, 2), "2029-12-02"):
        plan = day_slice(ratings, day)._jdf.queryExecution().toString()
        assert "GreaterThanOrEqual(event_time,2029-12-02" in plan and "LessThan(event_time" in plan


def test_the_whole_path_has_to_match(spark):
    paths = ["raw/Jan.csv", "raw/Jan.csv.gz", "raw/Jan.csv\n", "raw/Jan.csv.gz\n", "raw/Jan.csv.tmp"]
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    assert {r["path"] for r in matching_files(listing).collect()} == set(paths[:2])


def test_split_sizes_count_every_rating_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    labelled = history.train_test_split(spark, tables)
    counted = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert sorted(v for r in history.split_sizes(spark, tables).collect() for v in r if isinstance(v, int)) == sorted(counted.values())
    assert sum(counted.values()) == spark.read.parquet(f"{tables}/rating_history.parquet").count()
