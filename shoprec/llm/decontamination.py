"""Benchmark passages in training documents, found with a distributed positional index.

The index holds a posting (term, document, position) for every training word that the test
items use.  For each window of consecutive test words, the postings of its rarest term give
the alignments of document and item that are possible at all; the postings of the second
rarest term, shifted by their distance, leave few of them; only those are compared with all
words of the item.  Common words are never looked up before rare ones have agreed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.storage import prefilter, stored, without_rows

# Runs of ASCII letters and digits, and of all characters beyond ASCII.  The others are listed one by one:
# Java looks single characters up in a table, but tries ranges one after another.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case and everything else as it is; lower() alone does so for ASCII words."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def words_with_places(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, place, term): every word of every text, places counted from 0."""
    words = F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    return df.select(F.col(key), F.posexplode(words).alias("place", "word")).select(key, "place", lower_ascii(F.col("word")).alias("term"))


def build_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Stored postings (doc, place, term) of the words that ``items`` (item, place, term) may use."""
    words = words_with_places(docs, "doc", "text")
    return stored(prefilter(words, F.col("term"), items.select("term").distinct(), F.col("term")), "postings")


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc, item, first, last): stretches of document words that repeat ``window`` words of an item or more.

    An item with fewer words has to occur as a whole.  With ``slop`` every word may stand that
    many places off (a proximity match), else the phrase is exact.  Nulls have no words.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    benchmark = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    # Items may repeat an id with another text, so the text belongs to the key.
    benchmark = benchmark.select(F.struct("item_id", F.xxhash64("text").alias("of_text")).alias("item"), "text")
    items = words_with_places(benchmark, "item", "text")
    lengths = items.groupBy("item").agg(F.count("*").cast("int").alias("n_words"))
    items = stored(items.join(lengths, "item").withColumn("needed", F.least("n_words", F.lit(window))), "items")

    postings = build_index(docs, items)
    frequency = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("needed") + 1), F.least("place", F.col("n_words") - F.col("needed")))
    windows = (
        items.join(frequency, "term")
        .withColumn("start", F.explode(starts))
        .groupBy("item", "start", "needed")
        .agg(F.sort_array(F.collect_list(F.struct("frequency", "place", "term"))).alias("terms"))
        .where(F.size("terms") == F.col("needed"))
    )
    rare, next_rare = F.col("terms")[0], F.coalesce(F.get("terms", F.lit(1)), F.col("terms")[0])
    anchors = stored(
        windows.select(
            "item", rare["term"].alias("term"), rare["place"].alias("place"),
            next_rare["term"].alias("next_term"), next_rare["place"].alias("next_place"),
        ).distinct(),
        "anchors",
    )
    off = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))

    def postings_of(terms: DataFrame, place: str) -> DataFrame:
        return postings.join(terms.distinct(), "term").select("doc", "term", F.col("place").alias(place))

    aligned = (
        postings_of(anchors.select("term"), "at")
        .join(anchors, "term")
        .select("doc", "item", (F.col("at") - F.col("place")).alias("shift"), "next_place", F.col("next_term").alias("term"))
        .distinct()
        .withColumn("off", off)
        .withColumn("at", F.col("shift") + F.col("next_place") + F.col("off"))
        .join(postings_of(anchors.select(F.col("next_term").alias("term")), "at"), ["doc", "term", "at"])
        .select("doc", "item", "shift")
        .distinct()
    )
    aligned = stored(aligned, "aligned")
    expected = (
        aligned.join(items, "item")
        .withColumn("off", off)
        .withColumn("at", F.col("shift") + F.col("place") + F.col("off"))
        .select("doc", "item", "shift", "place", "needed", "at", "term")
    )
    candidates = prefilter(postings, F.col("doc"), aligned, F.col("doc")).select("doc", "term", F.col("place").alias("at"))
    agreed = expected.join(candidates, ["doc", "at", "term"]).select("doc", "item", "shift", "place", "needed").distinct()
    # Places that follow one another differ from their rank by the same number.
    rank = F.expr("row_number() over (partition by doc, item, shift order by place)")
    return (
        agreed.withColumn("run", F.col("place") - rank)
        .groupBy("doc", "item", "shift", "run", "needed")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
        .where(F.col("high") - F.col("low") + 1 >= F.col("needed"))
        .select("doc", F.col("item.item_id").alias("item"), (F.col("shift") + F.col("low")).alias("first"), (F.col("shift") + F.col("high")).alias("last"))
        .distinct()
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", **items: str) -> DataFrame:
    """One row per document: its words, the words inside benchmark passages, and the items found.

    ``items`` holds the item ids in the order of their text form.  Documents need an id of
    their own: rows that repeat an id share its result.  Empty tables give empty results.
    """
    matches = stored(phrase_matches(docs, benchmark, window, 0, id_col, text_col, **items), "matches")
    hits = (
        matches.select("doc", F.explode(F.sequence("first", "last")).alias("at")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    )
    found = matches.groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    counted = docs.select(F.col(id_col), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(hits.join(found, "doc").withColumnRenamed("doc", id_col), id_col, "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item."""
    id_col = columns.get("id_col", "doc_id")
    found = stored(phrase_matches(docs, benchmark, **columns).select(F.col("doc").alias(id_col)).distinct(), "contaminated")
    return without_rows(docs, found, id_col)
