"""Jobs that recommend products, categories or, for evaluation, what users bought later.

Models and lists go under ``out_root``, replacing those of an earlier run, or to a fresh
folder under the cluster's shared checkpoint folder.  ``blocks`` sets how many tasks share a
fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec import tables
from shoprec.functions import exact_type
from shoprec.jobs.history import time_sides
from shoprec.operators.model import DEFAULT_BLOCKS, AlsSettings
from shoprec.operators.ratings import PAIR, ratings_from_views, view_counts
from shoprec.operators.split import usable
from shoprec.plans import daily, recommend, training
from shoprec.schemas import PURCHASE
from shoprec.session import apply_job_conf, output_dir


def recommend_from_events(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Ten products for every buyer that they have not bought yet, from the raw event log."""
    apply_job_conf(spark)
    rated = usable(ratings_from_views(tables.shop_events(spark, data_dir), keep=PAIR))
    return recommend.recommend_and_store(rated, rated, output_dir(spark, "recommend-buyers", out_root), AlsSettings(blocks=blocks))


def recommend_for_visitors(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Ten products for everyone who viewed any, without those they bought, learned from what visitors view."""
    apply_job_conf(spark)
    events = tables.shop_events(spark, data_dir)
    viewed = view_counts(events, name="rating")
    bought = usable(events.where(exact_type(PURCHASE)), PAIR)
    settings = recommend.implicit(AlsSettings(blocks=blocks))
    return recommend.recommend_and_store(viewed, bought, output_dir(spark, "recommend-visitors", out_root), settings)


def category_recommendations(spark: SparkSession, data_dir: str, out_root: str | None = None, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """For every user the ten categories with the highest predicted rating, and their own rating of each."""
    apply_job_conf(spark)
    rows = usable(tables.rating_history(spark, data_dir), ["user_id", "category_id", "rating"])
    rolled_up = rows.groupBy("user_id", F.col("category_id").alias("product_id")).agg(F.avg("rating").alias("rating"))
    stored = recommend.fit_and_store(rolled_up, output_dir(spark, "recommend-categories", out_root), AlsSettings(blocks=blocks))
    lists = spark.createDataFrame([], recommend.RECOMMENDATION_SCHEMA) if stored is None else stored.top(10)
    own = lists.join(rolled_up, PAIR, "left")
    return own.select("user_id", "rank", F.col("product_id").alias("category_id"), "score", F.col("rating").alias("own_rating"))


def ranking_quality(spark: SparkSession, data_dir: str, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """How many products that users buy later are in the recommender's top ten, and in that of the most bought ones."""
    train, test = time_sides(spark, data_dir)
    return recommend.ranking_quality(train, test, AlsSettings(blocks=blocks))


def recommend_for_day_models(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Top ten products per user from each day's stored model, with their place in the tuned model's top ten."""
    apply_job_conf(spark)
    ratings = tables.rating_history(spark, data_dir)
    root = output_dir(spark, "day-lists", out_root)
    daily.daily_training_backfill(spark, ratings, root)
    tuned = training.train_and_store(spark, ratings, f"{root}/tuned").first()["model_path"]
    return daily.recommend_from_days(spark, f"{root}/models", tuned)
