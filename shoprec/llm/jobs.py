"""The operators applied to the stored tables: each job reads whole tables and returns one row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    license_scan,
    main_text,
    near_duplicates,
    personal_data,
    quality_rules,
    source_mixing,
    toxicity,
    url_filter,
    vector_search,
)
from shoprec.tables import load

TOXIC_FROM = 0.3


def held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Documents that models never learn from: one fold of the checksum of their id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product of components scaled to integers."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector_search.scaled_integers(F.col("embedding")).alias("embedding"))
    found = vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with the rule that fits it and whether it is allowed."""
    return url_filter.judge_urls(load(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that one document in five is held out from."""
    docs = load(spark, data_dir, "documents")
    network = language_id.fit_on_sample(docs.where(~held_out(5, 0)))
    scored = language_id.with_language(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of those found by their form."""
    listed = personal_data.document_spans(load(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType))
    by_form = F.filter(spans, lambda s: s["kind"].isin(*personal_data.PATTERNS))
    text = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return listed.select("doc_id", *map(count, personal_data.PATTERNS), F.sha2(text(by_form), 256).alias("base_sha256"), text(spans).alias("spans"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    mixed = source_mixing.mix(load(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "rate")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, and a digest of the items found."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, load(spark, data_dir, "benchmark").select("item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.with_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document with their coverage and place."""
    return license_scan.with_licenses(load(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.GatedNetwork:
    """A model of the stored toxicity labels, without the fold of documents that is held out."""
    labels = load(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(4, 2))
    return toxicity.fit_on_sample(load(spark, data_dir, "documents").select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that one labelled document in four is held out from."""
    network = fit_toxicity(spark, data_dir)
    scored = toxicity.with_toxicity(load(spark, data_dir, "documents").select("doc_id", "text"), network, score_col="score")
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(load(spark, data_dir, "documents").select("doc_id", "text"))


def cut_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: sizes of its parts, and digests of the new text and of the way back."""
    cut = fill_in_middle.fill_in_middle(load(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text, 256)
    return cut.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("text")).alias("output_sha256"),
        digest(fill_in_middle.original_text(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept."""
    judged = quality_rules.judge_quality(load(spark, data_dir, "documents").select("doc_id", "text"), load(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality_rules.RULES, "base_failed", "kept", "anomaly")
