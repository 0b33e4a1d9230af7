"""ALS recommender: fit, factors, scoring and error.

Fitting is MLlib's distributed block ALS: user and item factors live in blocks spread
over the executors and only factor blocks are shuffled between iterations.  Ratings
are targets, unless the settings ask for implicit preferences.  Every fit is seeded so reruns agree, and
the block counts are explicit because they change the result.
"""

from __future__ import annotations

import json
import secrets
from dataclasses import asdict, dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators.ids import cast_ids
from shoprec.session import ensure_checkpoint_dir

DEFAULT_RANK = 10
DEFAULT_ITERATIONS = 10
DEFAULT_REG_PARAM = 0.1
DEFAULT_SEED = 42
DEFAULT_BLOCKS = 10
SETTINGS_FOLDER = "settings"


@dataclass(frozen=True)
class AlsSettings:
    rank: int = DEFAULT_RANK
    max_iter: int = DEFAULT_ITERATIONS
    reg_param: float = DEFAULT_REG_PARAM
    seed: int = DEFAULT_SEED
    # Factor blocks per side: how many tasks share a fit.  They change the result a little, so the caller
    # chooses them, and neither the machine nor the input does.
    blocks: int = DEFAULT_BLOCKS
    # Iterations after which the factors are stored and the shuffle files that led to them are freed.  It does
    # not change the result.  A small fit is faster with fewer stops.
    checkpoint_every: int = 1
    # Implicit preferences: a rating says how sure it is that the user likes the product at all.
    implicit: bool = False
    user_col: str = "user_id"
    item_col: str = "product_id"
    rating_col: str = "rating"


def als_estimator(settings: AlsSettings, cold_start: str = "nan") -> ALS:
    return ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        seed=settings.seed,
        implicitPrefs=settings.implicit,
        userCol=settings.user_col,
        itemCol=settings.item_col,
        ratingCol=settings.rating_col,
        numUserBlocks=settings.blocks,
        numItemBlocks=settings.blocks,
        checkpointInterval=settings.checkpoint_every,
        coldStartStrategy=cold_start,
        nonnegative=False,
    )


def training_frame(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Usable rows with 32-bit ids and a float target, as ALS reads them."""
    u, i, r = settings.user_col, settings.item_col, settings.rating_col
    usable = ratings.where(F.col(u).isNotNull() & F.col(i).isNotNull() & F.col(r).isNotNull())
    return cast_ids(usable, (u, i)).withColumn(r, F.col(r).cast("float"))


def fit_als(train: DataFrame, settings: AlsSettings = AlsSettings(), cold_start: str = "nan") -> ALSModel:
    """Fit ALS on usable rows of ``train`` (an empty train set raises in MLlib)."""
    ensure_checkpoint_dir(train.sparkSession)
    return als_estimator(settings, cold_start).fit(training_frame(train, settings))


def release(model: ALSModel) -> None:
    """Free the cached factors of a model that is no longer needed."""
    model.userFactors.unpersist()
    model.itemFactors.unpersist()


def factors(model: ALSModel) -> DataFrame:
    """User and item factors as rows ``side, id, features``."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def predict(model: ALSModel, rows: DataFrame, settings: AlsSettings = AlsSettings(), drop_cold: bool = False) -> DataFrame:
    """Score rows; an unseen user or product gives NaN, or is dropped when ``drop_cold``."""
    strategy = {model.coldStartStrategy: "drop" if drop_cold else "nan"}
    return model.transform(training_frame(rows, settings), strategy)


def rmse_report(model: ALSModel, rows: DataFrame, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """One row: scored rows, dropped (cold) rows and RMSE over the scored ones (null if none).

    Only the label and prediction decide whether a row is dropped.
    """
    scored = predict(model, rows, settings, drop_cold=False)
    ok = F.col(settings.rating_col).isNotNull() & F.col("prediction").isNotNull() & ~F.isnan("prediction")
    err = F.pow(F.col(settings.rating_col).cast("double") - F.col("prediction").cast("double"), 2)
    return scored.agg(
        F.count_if(ok).alias("scored"),
        F.count_if(~ok).alias("dropped"),
        F.sqrt(F.avg(F.when(ok, err))).alias("rmse"),
    )


def rmse_value(model: ALSModel, rows: DataFrame, settings: AlsSettings = AlsSettings()) -> float | None:
    """The RMSE of :func:`rmse_report` as a driver-side number (control data), or None."""
    row = rmse_report(model, rows, settings).first()
    return None if row is None else row["rmse"]


def model_name(name: str | None = None) -> str:
    """The given name, or 'model_' and 8 random hex digits."""
    return name if name else f"model_{secrets.token_hex(4)}"


def save_model(model: ALSModel, folder: str, name: str | None = None, settings: AlsSettings | None = None) -> str:
    """Save under ``folder/name``, replacing an earlier model of that name; return the path.

    The settings it was fitted with, if given, are kept beside it (:func:`load_settings`).
    """
    path = f"{folder.rstrip('/')}/{model_name(name)}"
    model.write().overwrite().save(path)
    if settings is not None:
        kept = model.userFactors.sparkSession.createDataFrame([(json.dumps(asdict(settings)),)], "value string")
        kept.coalesce(1).write.mode("overwrite").text(f"{path}/{SETTINGS_FOLDER}")
    return path


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def load_settings(spark: SparkSession, path: str) -> AlsSettings:
    """The settings that the model under ``path`` was fitted with."""
    return AlsSettings(**json.loads(spark.read.text(f"{path.rstrip('/')}/{SETTINGS_FOLDER}").first()[0]))
