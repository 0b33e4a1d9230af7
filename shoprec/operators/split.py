"""Repeatable train/test splits.

A row's side is decided by a hash of the seed and the row's own values, not by a
random generator over partitions, so the assignment survives repartitioning,
retried tasks and reruns, and needs no shuffle.  ``key_columns`` chooses what is
hashed: the whole row (row-level split, like ``randomSplit``) or the user-product
pair (all rows of a pair follow it, so no pair is on both sides).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions import split_draw, utc_instant

DEFAULT_SEED = 42
USABLE = ["user_id", "product_id", "rating"]


def usable(ratings: DataFrame, columns: Sequence[str] = USABLE) -> DataFrame:
    """Rows the recommender can learn from: no null user, product or rating."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return ratings.where(cond)


def assign_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    labels: Sequence[str] = ("train", "test"),
    seed: int = DEFAULT_SEED,
    key_columns: Sequence[str] | None = None,
    name: str = "split",
) -> DataFrame:
    """Label every row with one side; side ``i`` is drawn with probability ``weights[i]``."""
    if len(weights) != len(labels):
        raise ValueError("one label per weight")
    total = float(sum(weights))
    keys = list(key_columns) if key_columns else list(df.columns)
    draw = split_draw(keys, seed)
    # Cumulative thresholds: side i takes draws in [sum(w[:i]), sum(w[:i+1])) / total.
    cumulative = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        cumulative.append(acc)
    expr = F.lit(labels[-1])
    for threshold, lab in reversed(list(zip(cumulative, labels[:-1]))):
        expr = F.when(draw < F.lit(threshold), F.lit(lab)).otherwise(expr)
    return df.withColumn(name, expr)


def train_test_split(
    df: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Every row once, with ``split`` 'train' (probability ``train_fraction``) or 'test'."""
    return assign_split(df, (train_fraction, 1.0 - train_fraction), ("train", "test"), seed, key_columns)


def training_split(ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """The usable ratings as every tuning job splits them, so that equal seeds give equal trials."""
    return train_test_split(usable(ratings).select("event_time", *USABLE), train_fraction, seed)


def before_and_after(df: DataFrame, year: int, month: int, day: int, time_col: str = "event_time") -> tuple[DataFrame, DataFrame]:
    """Rows before midnight UTC of the given date, and rows from then on; neither has those without a time."""
    cut = utc_instant(year, month, day)
    return df.where(F.col(time_col) < cut), df.where(F.col(time_col) >= cut)


def side(split: DataFrame, label: str) -> DataFrame:
    return split.where(F.col("split") == F.lit(label)).drop("split")
