"""Stages of the corpus pipeline on rows without an id of their own."""

import corpus_pipeline
from tests.llm.rows import prose


def rows(spark, ids_and_texts):
    return spark.createDataFrame([(i, t, "a") for i, t in ids_and_texts], "doc_id long, text string, source string")


def test_near_duplicates_without_or_with_repeated_ids(spark):
    one, two, three = (prose(i, 40) for i in range(3))
    docs = rows(spark, [(None, one), (7, one), (7, one), (7, two), (None, three), (None, three)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert {tuple(r) for r in kept} == {(7, one), (7, two), (None, three)} and len(kept) == 3


def test_mix_returns_every_row_once(spark):
    texts = [(None, prose(1, 40)), (None, prose(2, 40)), (3, prose(3, 40)), (3, prose(3, 40)), (3, prose(4, 30)), (4, None)]
    mixed = corpus_pipeline.mix_sources(spark, rows(spark, texts), "")
    assert sorted(r["text"] for r in mixed.collect()) == sorted(t for _, t in texts if t)
    assert mixed.columns == ["doc_id", "text", "source", "n_words", "copies"]
