import math
import os
import tempfile
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoprec.operators import model, split
from shoprec.operators.model import AlsSettings


@pytest.fixture(scope="module")
def low_rank(spark):
    """40 users x 30 products with rating = (1 + u % 3) * (1 + p % 4): a rank-1 matrix."""
    rows = [(u, p, (1 + u % 3) * (1 + p % 4)) for u in range(40) for p in range(30)]
    return spark.createDataFrame(rows, "user_id bigint, product_id bigint, rating int")


def test_low_rank_ratings_are_learned(spark, low_rank):
    labelled = split.train_test_split(low_rank)
    train, test = split.side(labelled, "train"), split.side(labelled, "test")
    fitted = model.fit_als(train, AlsSettings(blocks=2))
    report = model.rmse_report(fitted, test).first()
    mean = train.select(F.avg("rating")).first()[0]
    mean_rmse = math.sqrt(test.select(F.avg((F.col("rating") - mean) ** 2)).first()[0])
    assert report["scored"] > 0 and report["rmse"] < 0.5 < mean_rmse


def test_prediction_is_the_factor_dot_product_and_cold_rows_are_nan(spark, low_rank):
    fitted = model.fit_als(low_rank, AlsSettings(blocks=2))
    rows = spark.createDataFrame([(1, 2, 0), (99, 2, 0), (1, 99, 0)], "user_id bigint, product_id bigint, rating int")
    scored = {(r["user_id"], r["product_id"]): r["prediction"] for r in model.predict(fitted, rows).collect()}
    assert math.isnan(scored[(99, 2)]) and math.isnan(scored[(1, 99)])
    u = fitted.userFactors.where("id = 1").first()["features"]
    i = fitted.itemFactors.where("id = 2").first()["features"]
    dot = sum(a * b for a, b in zip(u, i))
    assert abs(scored[(1, 2)] - dot) <= 1e-5 * max(1.0, abs(dot))
    report = model.rmse_report(fitted, rows).first()
    assert (report["scored"], report["dropped"]) == (1, 2)
    cold = model.rmse_report(fitted, rows.where("user_id = 99")).first()
    assert cold["scored"] == 0 and cold["rmse"] is None


def test_factors_have_the_rank_of_the_trial(spark, low_rank):
    fitted = model.fit_als(low_rank, AlsSettings(rank=5, blocks=2))
    sizes = {len(r["features"]) for r in model.factors(fitted).collect()}
    assert sizes == {5}


def test_saved_model_reads_back_and_predicts_the_same(spark, low_rank, scratch):
    fitted = model.fit_als(low_rank, AlsSettings(blocks=2))
    model.save_model(fitted, scratch, "model")
    path = model.save_model(fitted, scratch, "model", AlsSettings(blocks=2))
    assert model.load_settings(spark, path).blocks == 2
    stored = model.load_model(path)
    a = model.predict(fitted, low_rank).select("user_id", "product_id", "prediction")
    b = model.predict(stored, low_rank).select("user_id", "product_id", "prediction")
    assert a.exceptAll(b).count() == 0
    assert model.model_name(None).startswith("model_") and len(model.model_name(None)) == 14


def test_rmse_agrees_with_the_regression_evaluator(spark, low_rank):
    from pyspark.ml.evaluation import RegressionEvaluator

    labelled = split.train_test_split(low_rank, 0.7)
    train, test = split.side(labelled, "train"), split.side(labelled, "test")
    fitted = model.fit_als(train, AlsSettings(blocks=2))
    mine = model.rmse_report(fitted, test).first()["rmse"]
    scored = model.predict(fitted, test, drop_cold=True)
    theirs = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(scored)
    assert abs(mine - theirs) < 1e-9


def test_shuffle_files_do_not_add_up_over_the_iterations(spark, low_rank):
    disk = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir()))
    shuffle_files = lambda: set(disk.glob("blockmgr-*/*/shuffle_*.data"))

    def left_by_a_fit(iterations):
        before = shuffle_files()
        fitted = model.fit_als(low_rank, AlsSettings(blocks=2, max_iter=iterations))
        time.sleep(2)  # files are removed in the background
        left = shuffle_files() - before
        model.release(fitted)
        return len(left)

    few = left_by_a_fit(2)
    assert 0 < few >= left_by_a_fit(10)
