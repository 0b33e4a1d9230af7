"""From raw documents to a training mix: toxicity, near duplicates, benchmark passages, personal data, sources.

Each stage takes all documents that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm import decontamination, near_duplicates, personal_data, source_mixing, toxicity
from shoprec.llm.jobs import TOXIC_FROM, fit_toxicity
from shoprec.llm.storage import stored, with_row_key
from shoprec.tables import load


#: A key for each row within a stage, as ids can be missing or repeated.
ROW = "_row_of_stage"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    network = fit_toxicity(spark, sf_dir)
    score = "_toxicity_of_stage"
    return toxicity.with_toxicity(docs, network, score_col=score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near duplicates, the one with the smallest id."""
    return near_duplicates.without_near_duplicates(with_row_key(docs, ROW), id_col=ROW, prefer="doc_id").drop(ROW)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = load(spark, sf_dir, "benchmark").select("item_id", "text")
    return decontamination.without_benchmark_passages(with_row_key(docs, ROW), benchmark, id_col=ROW).drop(ROW)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced and their length brought up to date."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with the number of copies each is taken; those with none are left out."""
    return source_mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
