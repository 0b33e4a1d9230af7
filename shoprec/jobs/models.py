"""Recommender jobs over prepared ratings: fit, score, evaluate, tune, store and recommend.

Where a job needs "earlier" and "later" ratings it trains on usable ratings before
2029-12-21 UTC and scores those from then on.  Saved models go under ``out_root``,
replacing those of an earlier run, or to a fresh folder under the cluster's shared
checkpoint folder.  ``blocks`` sets how many tasks share a fit; large ratings need more.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec import tables
from shoprec.jobs.history import TIME_CUT, time_sides
from shoprec.operators import evaluation, model, split, tuning
from shoprec.operators.model import AlsSettings
from shoprec.operators.top_products import top_products
from shoprec.plans import daily, training
from shoprec.session import apply_job_conf, output_dir, work_dir

SETTINGS = AlsSettings()


def _settings(blocks: int | None, settings: AlsSettings = SETTINGS) -> AlsSettings:
    return settings if blocks is None else replace(settings, blocks=blocks)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return tables.rating_history(spark, data_dir)


def _fit_or_none(train: DataFrame, settings: AlsSettings = SETTINGS):
    """The model fitted on ``train``, or None when there is nothing to learn from."""
    return None if split.usable(train).isEmpty() else model.fit_als(train, settings)


def als_fit(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """User and item factors of the default model fitted on all usable ratings."""
    fitted = _fit_or_none(split.usable(_ratings(spark, data_dir)), _settings(blocks))
    if fitted is None:
        return spark.createDataFrame([], "side string, id int, features array<float>")
    return model.factors(fitted)


def als_predict(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Later ratings scored by a model fitted on earlier ones (NaN for unseen users or products)."""
    train, test = time_sides(spark, data_dir)
    rows = test.select("event_time", "user_id", "product_id", "rating")
    fitted = _fit_or_none(train, _settings(blocks))
    if fitted is None:
        # Nothing was learned, so no user or product is known: every prediction is NaN.
        scored = model.training_frame(rows, SETTINGS).withColumn("prediction", F.lit(float("nan")).cast("float"))
    else:
        scored = model.predict(fitted, rows, SETTINGS)
    return scored.select(
        "event_time",
        "user_id",
        "product_id",
        F.col("rating").cast("int").alias("rating"),
        F.col("prediction").cast("float").alias("prediction"),
    )


def rmse(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Scored and dropped later ratings and the RMSE over the scored ones."""
    train, test = time_sides(spark, data_dir)
    fitted = _fit_or_none(train, _settings(blocks))
    if fitted is None:
        return test.agg(
            F.lit(0).cast("long").alias("scored"),
            F.count(F.lit(1)).alias("dropped"),
            F.lit(None).cast("double").alias("rmse"),
        )
    return model.rmse_report(fitted, test, SETTINGS)


def _holdout(spark: SparkSession, data_dir: str):
    labelled = split.training_split(_ratings(spark, data_dir))
    return split.side(labelled, "train"), split.side(labelled, "test")


def als_grid_search(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """One validation RMSE per trial of the fixed regularisation x rank grid."""
    train, validation = _holdout(spark, data_dir)
    trials, _ = tuning.run_grid(train, validation, _settings(blocks))
    return trials.select(*tuning.TRIAL_COLUMNS)


def grid_trial_timings(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Seconds spent fitting and scoring each grid trial, with its validation RMSE."""
    train, validation = _holdout(spark, data_dir)
    trials, _ = tuning.run_grid(train, validation, _settings(blocks))
    return trials


def best_trial(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """The grid trial with the lowest validation RMSE (earliest on ties, never NaN)."""
    return tuning.best_trial(als_grid_search(spark, data_dir, blocks))


def model_store(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int | None = None) -> DataFrame:
    """Fit the default model, save it as 'model' (replacing an earlier copy) and read it back."""
    rows = split.usable(_ratings(spark, data_dir))
    fitted = _fit_or_none(rows, _settings(blocks))
    if fitted is None:
        return spark.createDataFrame([(None, 0, 0)], "model_path string, users bigint, items bigint")
    folder = output_dir(spark, "models", out_root)
    model.save_model(fitted, folder, "model", _settings(blocks))
    path = model.save_model(fitted, folder, "model", _settings(blocks))  # a second save replaces the first
    stored = model.load_model(path)
    users = stored.userFactors.select(F.count(F.lit(1))).scalar()
    items = stored.itemFactors.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(path).alias("model_path"), users.cast("long").alias("users"), items.cast("long").alias("items")
    )


def recommend_top_products(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """For every known user, the ten products with the highest predicted rating."""
    fitted = _fit_or_none(split.usable(_ratings(spark, data_dir)), _settings(blocks))
    if fitted is None:
        return spark.createDataFrame([], "user_id int, rank int, product_id int, score float")
    return top_products(fitted, 10)


def pair_split_rmse(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Error of the default model when whole user-product pairs are held out, against the mean."""
    labelled = split.train_test_split(
        split.usable(_ratings(spark, data_dir)), 0.8, 42, key_columns=["user_id", "product_id"]
    )
    train, test = split.side(labelled, "train"), split.side(labelled, "test")
    fitted = _fit_or_none(train, _settings(blocks))
    if fitted is None:
        scored = test.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("float"))
    else:
        scored = model.predict(fitted, test, SETTINGS, drop_cold=True)
    model_err = F.pow(F.col("rating").cast("double") - F.col("prediction").cast("double"), 2)
    mean = train.select(F.avg(F.col("rating").cast("double"))).scalar()
    mean_err = F.pow(F.col("rating").cast("double") - mean, 2)
    scored_rows = scored.select(F.count(F.lit(1))).scalar()
    model_rmse = scored.select(F.sqrt(F.avg(model_err))).scalar()
    mean_rmse = scored.select(F.sqrt(F.avg(mean_err))).scalar()
    sides = labelled.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    return sides.select(
        "train_rows",
        "test_rows",
        scored_rows.alias("scored"),
        model_rmse.cast("double").alias("rmse"),
        mean_rmse.cast("double").alias("mean_rmse"),
    )


def grid_search_with_test_split(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Tune on a validation split, report the chosen model's error on a separate test split."""
    labelled = split.assign_split(
        split.usable(_ratings(spark, data_dir)), (0.6, 0.2, 0.2), ("train", "validation", "test"), 42
    ).persist()
    train, validation, test = (split.side(labelled, s) for s in ("train", "validation", "test"))
    trials, best_model = tuning.run_grid(train, validation, _settings(blocks), keep_best=True)
    best = tuning.best_of([tuple(r) for r in trials.select(*tuning.TRIAL_COLUMNS).collect()])
    test_rmse = None
    if best is not None:
        test_rmse = model.rmse_value(best_model, test, SETTINGS)
        model.release(best_model)
    labelled.unpersist()
    row = [
        (
            trials.count(),
            None if best is None else best[1],
            None if best is None else best[2],
            None if best is None else best[3],
            test_rmse,
        )
    ]
    return spark.createDataFrame(
        row, "trials int, best_reg_param double, best_rank int, validation_rmse double, test_rmse double"
    )


def train_and_store_model(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int | None = None) -> DataFrame:
    """Summarise prepared ratings, tune over the grid, save the best model, report its error."""
    return training.train_and_store(spark, _ratings(spark, data_dir), output_dir(spark, "models", out_root), _settings(blocks))


def next_day_validation(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Each day's fresh model scored on the following day's ratings."""
    return daily.next_day_validation(spark, _ratings(spark, data_dir), work_dir(spark, "next-day"), _settings(blocks, daily.DAY_SETTINGS))


def daily_training_backfill(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int | None = None) -> DataFrame:
    """A fresh untuned model per day of ratings, with per-day counts and error."""
    return daily.daily_training_backfill(spark, _ratings(spark, data_dir), output_dir(spark, "daily", out_root), _settings(blocks, daily.DAY_SETTINGS))



WINDOW_SCHEMA = "training_window string, train_rows bigint, test_rows bigint, known_rows bigint, rmse double, mean_rmse double"


def training_window_comparison(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Errors on later ratings of models that learned from the last day, week, four weeks, or everything before."""
    train, test = time_sides(spark, data_dir)
    cut = date(*TIME_CUT)
    rows = []
    for days in (1, 7, 28, None):
        since = train if days is None else split.before_and_after(train, *(cut - timedelta(days)).timetuple()[:3])[1]
        found = evaluation.error_with_means(since, test, _settings(blocks))
        rows.append(("all" if days is None else str(days), found["train_rows"], found["test_rows"], found["known_rows"], found["rmse"], found["mean_rmse"]))
    return spark.createDataFrame(rows, WINDOW_SCHEMA)


def model_promotion(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int | None = None) -> DataFrame:
    """Retrain with a week more of ratings, and replace the stored model only if the new one predicts the next days better."""
    newer, trial = time_sides(spark, data_dir)
    older, _ = split.before_and_after(newer, *(date(*TIME_CUT) - timedelta(7)).timetuple()[:3])
    folder = output_dir(spark, "promotion", out_root)
    settings = _settings(blocks)
    first = _fit_or_none(older, settings)
    if first is not None:
        model.save_model(first, folder, "model", settings)
    return training.promote(older, newer, trial, folder, "model", settings)
