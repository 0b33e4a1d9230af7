"""Bounded samples of labelled texts for models that are trained outside Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

DRAWS = 1 << 32
#: Draw a little more than needed, as a draw by hash gives the wanted number on average only.
SPARE = 1.3


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, most_chars: int) -> tuple[list[Row], dict]:
    """At most ``per_label`` texts of each label as rows (id, label, text), and how many ids have each label.

    ``docs`` has id and text, ``labels`` id and label.  Ids are drawn first, by a hash, so the
    sample is the same in every run and the only texts that are moved are those in it.
    Missing ids, labels and texts, and texts over ``most_chars`` characters, are left out; of
    rows that share an id, one counts.
    """
    spark = docs.sparkSession
    labels = labels.select("id", "label").where(F.col("id").isNotNull() & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return [], counts
    part = reduce(lambda rest, c: F.when(F.col("label") == c[0], int(min(1.0, SPARE * per_label / c[1]) * DRAWS)).otherwise(rest), sorted(counts.items()), F.lit(0))
    draw = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(DRAWS))
    drawn = labels.where(draw < part).groupBy("id").agg(F.min("label").alias("label"), F.first(draw).alias("draw")).collect()
    drawn.sort(key=lambda r: (r["draw"], r["id"]))
    chosen = [r for label in counts for r in [r for r in drawn if r["label"] == label][:per_label]]
    ids = spark.createDataFrame([(r["id"], r["label"]) for r in chosen], labels.schema)
    texts = docs.select("id", "text").where(F.length("text") <= most_chars).join(F.broadcast(ids), "id")
    found = texts.groupBy("id", "label").agg(F.min("text").alias("text")).collect()
    return sorted(found, key=lambda r: (str(r["label"]), r["id"])), counts
