"""Task-level functions for scripts and notebooks.

Each function is one step of the usual workflow -- load logs, rate purchases, compact
ids, train, evaluate, save -- built from the package's operators.  They take and
return DataFrames (or a model), so a script can chain them as it likes; everything
stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import model as als
from shoprec.operators import ratings, summary, tuning
from shoprec.operators.ids import cast_ids, shift_by_global_min
from shoprec.operators.model import AlsSettings
from shoprec.sources.delimited import read_delimited
from shoprec.sources.ingest import read_logs_with_source
from shoprec.schemas import EVENT_SCHEMA


def load_dataframe(spark: SparkSession, paths: str | Sequence[str], schema=EVENT_SCHEMA) -> DataFrame:
    """Read one or many '.csv'/'.tsv' files (optionally gzipped) with a header into ``schema``.

    Raw event logs need no ``source`` column: the month is taken from the file's name.
    """
    if schema is EVENT_SCHEMA:
        return read_logs_with_source(spark, [paths] if isinstance(paths, str) else paths)
    return read_delimited(spark, paths, schema)


def assign_rating_from_views(events: DataFrame) -> DataFrame:
    """Every purchase row rated by its buyer's views of the product; ``event_type`` is dropped.

    All other columns pass through from the purchase row.
    """
    keep = [c for c in events.columns if c != "event_type"]
    rated = ratings.attach_view_counts(events, name="_n")
    return rated.select(*keep, F.col("_n").cast("int").alias("rating"))


def remapping(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Shift the given id columns so that each starts at 0 (differences and gaps kept)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return shift_by_global_min(df, cols)


def preprocess_dataframe(events: DataFrame) -> DataFrame:
    """Raw events to training ratings: shift user and product ids over all events, narrow
    them to 32 bits, then rate each purchase by its views."""
    projected = events.select("event_time", "event_type", "user_id", "product_id")
    shifted = cast_ids(shift_by_global_min(projected, ["user_id", "product_id"]), ["user_id", "product_id"])
    return assign_rating_from_views(shifted)


def train_recommender_system(
    df_train: DataFrame,
    df_test: DataFrame,
    max_iter: int = 10,
    rank: int = 10,
    reg_param: float = 0.1,
    tuning_grid: bool = False,
    seed: int = 42,
) -> ALSModel:
    """Fit explicit-feedback ALS; with ``tuning_grid``, search the regularisation x rank grid
    on ``df_test`` and return the best trial's model."""
    settings = AlsSettings(rank=rank, max_iter=max_iter, reg_param=reg_param, seed=seed)
    if not tuning_grid:
        return als.fit_als(df_train, settings)
    _, best = tuning.run_grid(df_train, df_test, settings, keep_best=True)
    if best is None:
        raise ValueError("no trial could be scored")
    return best


def evaluate_recommender_system(df: DataFrame, model: ALSModel) -> float | None:
    """RMSE of ``model`` over the rows of ``df`` it can score (None when it scores none)."""
    return als.rmse_value(model, df, replace(AlsSettings(), rank=model.rank))


def save_model(model: ALSModel, output_folder: str, model_name: str | None = None) -> str:
    """Save the model under ``output_folder/model_name`` (default 'model_<8 hex>'), replacing
    an earlier copy; return its path."""
    return als.save_model(model, output_folder, model_name)


def all_timestamps(ratings_df: DataFrame) -> DataFrame:
    """The UTC days that have ratings, in date order."""
    return summary.distinct_days(ratings_df).select("day")

