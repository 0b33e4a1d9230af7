"""Recommenders over a table's own ids, and measures of how good their lists are.

The factorisation takes 32-bit ids only, while shops use longer ones.  So every user and
product gets a number, in the order of their ids, and both dictionaries are stored beside
the model; lists come back under the ids that went in.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators.ids import dense_numbering
from shoprec.operators.model import AlsSettings, fit_als, load_model, release, save_model
from shoprec.operators.top_products import model_factors, top_by_factors

RECOMMENDATION_SCHEMA = "user_id bigint, rank int, product_id bigint, score float"


@dataclass(frozen=True)
class StoredRecommender:
    """A model with its dictionaries under ``folder``: ``model``, ``users`` and ``products``."""

    spark: SparkSession
    folder: str

    def ids(self, side: str) -> DataFrame:
        """(raw_id, id) of all ``users`` or ``products`` that the model knows."""
        return self.spark.read.parquet(f"{self.folder}/{side}")

    def top(self, n: int = 10, excluded: DataFrame | None = None) -> DataFrame:
        """(user_id, rank, product_id, score): the ``n`` best products of every user, equal scores by smaller id.

        ``excluded`` has pairs (user_id, product_id) that must not be in a list.
        """
        model = load_model(f"{self.folder}/model")
        users, products = self.ids("users"), self.ids("products")
        if excluded is not None:
            excluded = numbered(excluded.select("user_id", "product_id").distinct(), users, products)
        found = top_by_factors(model_factors(model.userFactors), model_factors(model.itemFactors), n, excluded)
        named = found.join(users.select(F.col("id").alias("user_id"), F.col("raw_id").alias("_user")), "user_id")
        named = named.join(products.select(F.col("id").alias("product_id"), F.col("raw_id").alias("_product")), "product_id")
        return named.select(F.col("_user").alias("user_id"), "rank", F.col("_product").alias("product_id"), "score")


def numbered(pairs: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """``pairs`` with the numbers of its user_id and product_id; pairs that a dictionary lacks are left out."""
    for column, ids in (("user_id", users), ("product_id", products)):
        known = ids.select(F.col("raw_id").alias(column), F.col("id").alias("_id"))
        pairs = pairs.join(known, column).drop(column).withColumnRenamed("_id", column)
    return pairs


def fit_and_store(ratings: DataFrame, folder: str, settings: AlsSettings = AlsSettings()) -> StoredRecommender | None:
    """Fit on ``ratings`` (user_id, product_id, rating, none null) and store the model under ``folder``.

    An earlier model there is replaced.  Without ratings there is nothing to store: None.
    """
    if ratings.isEmpty():
        return None
    stored = StoredRecommender(ratings.sparkSession, folder.rstrip("/"))
    for side, column in (("users", "user_id"), ("products", "product_id")):
        raw = ratings.select(F.col(column).cast("long").alias("raw_id")).distinct()
        dense_numbering(raw, [F.col("raw_id")], "id").write.mode("overwrite").parquet(f"{stored.folder}/{side}")
    fitted = fit_als(numbered(ratings.select("user_id", "product_id", "rating"), stored.ids("users"), stored.ids("products")), settings)
    save_model(fitted, stored.folder, "model", settings)
    release(fitted)
    return stored


def recommend_and_store(ratings: DataFrame, bought: DataFrame, folder: str, settings: AlsSettings = AlsSettings(), n: int = 10) -> DataFrame:
    """Fit on ``ratings``, list ``n`` products for every user without those ``bought``, and write both under ``folder``.

    An earlier run's model and lists are replaced.
    """
    spark = ratings.sparkSession
    stored = fit_and_store(ratings, folder, settings)
    lists = spark.createDataFrame([], RECOMMENDATION_SCHEMA) if stored is None else stored.top(n, bought)
    path = f"{folder.rstrip('/')}/recommendations"
    lists.write.mode("overwrite").parquet(path)
    return spark.read.schema(RECOMMENDATION_SCHEMA).parquet(path)


def implicit(settings: AlsSettings) -> AlsSettings:
    """The same settings for how sure a preference is, instead of how much a product is liked."""
    return replace(settings, implicit=True)


def popular_products(train: DataFrame, users: DataFrame, n: int, excluded: DataFrame) -> DataFrame:
    """(user_id, product_id): for every user the ``n`` products with the most rows that are not ``excluded`` for them.

    ``users`` has a column ``id``.  It is the same search as for a model: a product's only
    factor is its place in the order of popularity, the most popular having the highest.
    """
    counts = train.groupBy(F.col("product_id").cast("int").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    placed = dense_numbering(counts, [F.col("n").asc(), F.col("id").desc()], "place")
    factor = lambda value: F.array(value.cast("float")).alias("features")
    lists = top_by_factors(users.select(F.lit("").alias("model"), "id", factor(F.lit(1.0))), placed.select(F.lit("").alias("model"), "id", factor(F.col("place"))), n, excluded)
    return lists.select("user_id", "product_id")


def ranking_quality(train: DataFrame, test: DataFrame, settings: AlsSettings = AlsSettings(), n: int = 10) -> DataFrame:
    """One row: how many new products that users rate in ``test`` are in the model's lists, and in lists of the most rated ones.

    Targets are the pairs of ``test`` that ``train`` lacks, of users and products that it has.
    Lists leave out what a user has rated in ``train``.  Recall is null without targets.
    """
    pair = ["user_id", "product_id"]
    narrow = lambda df: df.select(*(F.col(c).cast("int").alias(c) for c in pair))
    known = narrow(train).distinct()
    targets = narrow(test).distinct().join(known, pair, "left_anti")
    for column in pair:
        targets = targets.join(known.select(column).distinct(), column, "left_semi")
    targets = targets.select(*pair).persist()
    hits = {"model": F.lit(0), "popular": F.lit(0)}
    if not targets.isEmpty():
        users = targets.select(F.col("user_id").alias("id")).distinct()
        seen = known.join(users, known["user_id"] == users["id"], "left_semi")
        fitted = fit_als(train, settings)
        ours = top_by_factors(model_factors(fitted.userFactors.join(users, "id", "left_semi")), model_factors(fitted.itemFactors), n, seen)
        lists = {"model": ours, "popular": popular_products(train, users, n, seen)}
        hits = {name: F.lit(targets.join(found.select(*pair), pair).count()) for name, found in lists.items()}
        release(fitted)
    totals = targets.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("targets"))
    report = totals.select(
        "users", "targets", *(h.cast("long").alias(f"{name}_hits") for name, h in hits.items()),
        *(F.when(F.col("targets") > 0, h / F.col("targets")).cast("double").alias(f"{name}_recall") for name, h in hits.items()),
    )
    row = report.first()  # one row of totals
    targets.unpersist()
    return train.sparkSession.createDataFrame([row], report.schema)
