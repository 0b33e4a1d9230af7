"""Honest evaluation aids: cold-start and pair-leakage counts and a mean-rating baseline."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.operators.model import AlsSettings, fit_als, predict, release

PAIR = ["user_id", "product_id"]


def _flag_seen(test: DataFrame, train: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Mark test rows whose key occurs in train; the train side is reduced to distinct keys first."""
    seen = train.select(*keys).distinct().withColumn(flag, F.lit(True))
    return test.join(seen, on=keys, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows, and those whose user, product or either has no train row."""
    flagged = _flag_seen(_flag_seen(test, train, ["user_id"], "_u"), train, ["product_id"], "_p")
    return flagged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(~F.col("_u")).alias("cold_user_rows"),
        F.count_if(~F.col("_p")).alias("cold_item_rows"),
        F.count_if(~F.col("_u") | ~F.col("_p")).alias("cold_rows"),
    )


def pair_leakage_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose user-product pair also has a train row, and how many such pairs."""
    flagged = _flag_seen(test, train, PAIR, "_seen")
    return flagged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("_seen")).alias("leaked_rows"),
        F.count_distinct(F.when(F.col("_seen"), F.struct(*PAIR))).alias("leaked_pairs"),
    )


def mean_rating_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """RMSE of predicting each product's mean training rating (global mean when unseen)."""
    global_mean = train.select(F.avg(F.col("rating").cast("double"))).scalar()
    per_product = train.groupBy("product_id").agg(F.avg(F.col("rating").cast("double")).alias("_mean"))
    scored = test.join(per_product, on="product_id", how="left").withColumn(
        "_pred", F.coalesce(F.col("_mean"), global_mean)
    )
    err = F.pow(F.col("rating").cast("double") - F.col("_pred"), 2)
    totals = scored.agg(F.count(F.lit(1)).alias("scored"), F.sqrt(F.avg(err)).alias("rmse"))
    return totals.select("scored", global_mean.alias("global_mean"), "rmse")


def mean_rmse(train: DataFrame, scored_rows: DataFrame) -> DataFrame:
    """RMSE of predicting the mean train rating for every given row (null when none)."""
    global_mean = train.select(F.avg(F.col("rating").cast("double"))).scalar()
    err = F.pow(F.col("rating").cast("double") - global_mean, 2)
    return scored_rows.agg(F.sqrt(F.avg(err)).alias("mean_rmse"))


def error_with_means(train: DataFrame, rows: DataFrame, settings: AlsSettings = AlsSettings(), model: ALSModel | None = None) -> dict:
    """How well ratings in ``train`` predict ``rows``: train_rows, test_rows, known_rows, rmse and mean_rmse.

    A row whose user or product has no train row gets the mean train rating, as a shop must
    show something to newcomers too; ``known_rows`` counts the others.  ``mean_rmse`` is the
    error of that mean alone.  Both are None without train or test rows.  ``model`` is one
    fitted on ``train`` already.
    """
    totals = train.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("rating").cast("double")).alias("mean")).first()
    if not totals["n"]:
        return {"train_rows": 0, "test_rows": rows.count(), "known_rows": 0, "rmse": None, "mean_rmse": None}
    fitted = model or fit_als(train, settings)
    known = ~F.isnan("prediction")
    actual = F.col("rating").cast("double")
    guess = F.when(known, F.col("prediction").cast("double")).otherwise(totals["mean"])
    found = predict(fitted, rows, settings).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(known).alias("known_rows"),
        F.sqrt(F.avg(F.pow(actual - guess, 2))).alias("rmse"), F.sqrt(F.avg(F.pow(actual - totals["mean"], 2))).alias("mean_rmse"),
    ).first()
    if model is None:
        release(fitted)
    return {"train_rows": totals["n"], **found.asDict()}
