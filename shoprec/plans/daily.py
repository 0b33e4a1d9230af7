"""Per-day training: a fresh, untuned ALS model for each day's ratings.

The usable rows are split once (a hash of seed and row, so the split is the same in
every run) and written to a work table partitioned by day.  Each day's fit then reads
only its own partition.  Days are independent distributed fits; a small thread pool
keeps several in flight so that short fits do not leave the cluster idle.  Only the
list of days and per-day metrics reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprec.operators.model import AlsSettings, fit_als, load_model, release, rmse_report, rmse_value, save_model
from shoprec.operators.split import train_test_split, usable
from shoprec.operators.summary import with_day
from shoprec.operators.top_products import top_by_factors, top_products
from shoprec.session import work_dir
from shoprec.sources.missing import raise_unless_missing

log = logging.getLogger(__name__)

#: A day's ratings are few beside the whole history, and every block more is a task more in each step of a fit.
DAY_SETTINGS = AlsSettings(blocks=2, checkpoint_every=10)

REPORT_SCHEMA = (
    "day date, ratings bigint, users bigint, items bigint, train_rows bigint, "
    "test_rows bigint, rmse double, trained boolean"
)
FIT_SCHEMA = "day date, rmse double, trained boolean"


def day_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day with rows: ratings (repeats included), distinct non-null users and items."""
    return (
        with_day(ratings)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("product_id").alias("items"),
        )
    )


def split_by_day(ratings: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Usable rows with their day and a repeatable 'train'/'test' label."""
    rows = with_day(usable(ratings)).where(F.col("day").isNotNull())
    return train_test_split(rows.select("day", "event_time", "user_id", "product_id", "rating"), train_fraction, seed)


def side_counts(split: DataFrame) -> DataFrame:
    """Per day: usable rows on the train and the test side."""
    return split.groupBy("day").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )


def model_path(model_root: str, day: date) -> str:
    return f"{model_root.rstrip('/')}/day={day.isoformat()}"


def fit_day(
    spark: SparkSession,
    day_rows: DataFrame,
    day: date,
    model_root: str,
    settings: AlsSettings,
    n_train: int | None = None,
) -> tuple[date, float | None, bool]:
    """Fit one day's model on its train rows, save it under the day, score its test rows.

    A day without training rows is skipped and reported with ``trained`` false.
    ``n_train``, when known, saves counting the day's training rows again.
    """
    train = day_rows.where(F.col("split") == "train")
    if n_train is None:
        n_train = train.count()
    if n_train == 0:
        return day, None, False
    test = day_rows.where(F.col("split") == "test")
    model = fit_als(train, settings)
    save_model(model, model_root, f"day={day.isoformat()}", settings)
    rmse = rmse_value(model, test, settings)
    release(model)
    return day, rmse, True


def fit_days(
    spark: SparkSession,
    split_table: str,
    schema: StructType,
    days: Iterable[date],
    model_root: str,
    settings: AlsSettings = DAY_SETTINGS,
    parallelism: int = 16,
) -> DataFrame:
    """Refit the given days from a day-partitioned split table of ``schema``; one metrics row per day.

    The training rows of every day are counted in one job up front (one small row per
    day), so each day's fit starts without a count of its own.
    """
    table = spark.read.schema(schema).parquet(split_table)
    wanted = sorted(set(days))
    per_day = side_counts(table.where(F.col("day").isin(wanted)))
    n_train = {r["day"]: r["train_rows"] for r in per_day.select("day", "train_rows").collect()}

    def run(day: date):
        rows = table.where(F.col("day") == F.lit(day))
        return fit_day(spark, rows, day, model_root, settings, n_train.get(day, 0))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, wanted))
    skipped = [d.isoformat() for d, _, trained in results if not trained]
    if skipped:
        log.warning("days without training rows, no model fitted: %s", skipped)
    return spark.createDataFrame(results, FIT_SCHEMA)


def write_split_table(split: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write labelled rows partitioned by day; dynamic overwrite replaces only the days written."""
    split.hint("rebalance", "day").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def report(counts: DataFrame, sides: DataFrame, fits: DataFrame) -> DataFrame:
    """Join per-day counts, side counts and fit metrics into the per-day report."""
    joined = counts.join(sides, on="day", how="left").join(fits, on="day", how="left")
    return joined.select(
        "day",
        "ratings",
        "users",
        "items",
        F.coalesce(F.col("train_rows"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        "rmse",
        F.coalesce(F.col("trained"), F.lit(False)).alias("trained"),
    )


def daily_training_backfill(
    spark: SparkSession,
    ratings: DataFrame,
    work_root: str,
    settings: AlsSettings = DAY_SETTINGS,
    train_fraction: float = 0.8,
    parallelism: int = 16,
) -> DataFrame:
    """For every day with ratings (the last included): counts, split sizes and a fresh model's error.

    Models are saved under ``work_root/models/day=<day>``, replacing an earlier one.
    """
    # A new table for every run: days of an earlier one must not count.
    split_table = work_dir(spark, "split-days")
    counts = day_counts(ratings)
    days = [r["day"] for r in counts.select("day").collect()]
    if not days:
        return spark.createDataFrame([], REPORT_SCHEMA)
    split = split_by_day(ratings, train_fraction, settings.seed)
    write_split_table(split, split_table)
    model_root = f"{work_root.rstrip('/')}/models"
    fits = fit_days(spark, split_table, split.schema, days, model_root, settings, parallelism)
    # Days without a usable row leave no folder, so the schema is given, not inferred.
    sides = side_counts(spark.read.schema(split.schema).parquet(split_table))
    return report(counts, sides, fits)


NEXT_DAY_SCHEMA = "day date, next_day date, train_rows bigint, test_rows bigint, scored bigint, rmse double"


def next_day_validation(
    spark: SparkSession,
    ratings: DataFrame,
    work_root: str,
    settings: AlsSettings = DAY_SETTINGS,
    parallelism: int = 16,
) -> DataFrame:
    """For every day with usable ratings: a fresh model fitted on all of that day's rows,
    scored on the next calendar day's rows (the honest check for daily retraining).

    ``scored`` counts next-day rows whose user and product the day's model knows; ``rmse``
    is over those rows and null when there are none.
    """
    table = f"{work_root.rstrip('/')}/usable"
    rows = with_day(usable(ratings)).where(F.col("day").isNotNull())
    rows.select("day", "user_id", "product_id", "rating").hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(table)
    sizes = {r["day"]: r["n"] for r in rows.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return spark.createDataFrame([], NEXT_DAY_SCHEMA)
    landed = spark.read.parquet(table)

    def run(day: date):
        following = date.fromordinal(day.toordinal() + 1)
        n_train = sizes[day]
        test = landed.where(F.col("day") == F.lit(following))
        model = fit_als(landed.where(F.col("day") == F.lit(day)), settings)
        report = rmse_report(model, test, settings).first()
        release(model)
        return day, following, n_train, sizes.get(following, 0), report["scored"], report["rmse"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, sorted(sizes)))
    return spark.createDataFrame(results, NEXT_DAY_SCHEMA)


DAY_LIST_SCHEMA = "day date, user_id int, rank int, product_id int, score float, tuned_rank int"


def day_factors(spark: SparkSession, model_root: str, side: str) -> DataFrame:
    """(model, id, features) of all stored day models in one table; ``model`` is the day.  ``side``: user or item."""
    rows = spark.read.parquet(f"{model_root.rstrip('/')}/day=*/{side}Factors")
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/day=(\d{4}-\d\d-\d\d)/", 1)
    return rows.select(day.alias("model"), F.col("id").cast("int").alias("id"), "features")


def recommend_from_days(spark: SparkSession, model_root: str, tuned_path: str | None, n: int = 10) -> DataFrame:
    """The ``n`` best products of every user in each stored day model, with their rank in the tuned model's list.

    All days are searched in one job.  ``model_root`` is where :func:`daily_training_backfill`
    keeps its models; without one there are no lists, and without a tuned model no ranks.
    """
    try:
        users, items = (day_factors(spark, model_root, side) for side in ("user", "item"))
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], DAY_LIST_SCHEMA)
    lists = top_by_factors(users, items, n).select(F.col("model").cast("date").alias("day"), "user_id", "rank", "product_id", "score")
    if tuned_path is None:
        return lists.withColumn("tuned_rank", F.lit(None).cast("int"))
    tuned = top_products(load_model(tuned_path), n).select("user_id", "product_id", F.col("rank").alias("tuned_rank"))
    return lists.join(tuned, ["user_id", "product_id"], "left").select("day", "user_id", "rank", "product_id", "score", "tuned_rank")
