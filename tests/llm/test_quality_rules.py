"""Rule statistics against a plain version, and the forest on documents with a known quality.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoprec.llm.quality_rules import STATISTICS, UNLABELLED_FROM, grow_forest, judge_quality, learn_threshold, statistics_of
from tests.llm.rows import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_rules(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab \n\t\r\v\x1c\xa0 é#|", max_size=120) | st.text(max_size=30))
def test_statistics_equal_a_plain_version(text):
    assert statistics_of(text)[:5] == plain_rules(text)


def corpus(n):
    rng = random.Random(4)
    for i in range(n):
        text = prose(i, rng.randint(12, 200))
        if i % 10 == 3:
            yield i, re.sub(" ", lambda m: rng.choice(["### ", "%%% ", " | ", "$$$ "]), text), 0
        else:
            yield i, text, 1


def test_the_forest_finds_held_out_junk_and_spares_the_rest(spark):
    rows = list(corpus(2000))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, anomaly double")
    labels = spark.createDataFrame([(i, q, i) for i, _, q in rows if i % 2], "doc_id long, quality int, n_words long")
    judged = {r["doc_id"]: r for r in judge_quality(docs, labels).collect()}
    held_out = [(judged[i]["kept"], q) for i, _, q in rows if not i % 2 or i % 3 == 0]
    assert len(judged) == len(rows)
    assert np.mean([not kept for kept, q in held_out if q == 0]) >= 0.95
    assert np.mean([kept for kept, q in held_out if q == 1]) >= 0.98


def test_odd_rows_and_no_rows(spark):
    texts = [None, "", " \n", "few words only", prose(1, 100), prose(1, 100), " ".join([prose(2, 5)] * 9), "x" * 1_000_000, prose(3, 200_000)]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(4, None), (4, 1)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in judge_quality(docs, labels).collect()}
    assert [judged[i or None]["base_failed"] for i in range(len(texts))] == [True, True, True, True, False, False, True, True, False]
    assert not any(r["kept"] for r in judged.values() if r["base_failed"])
    assert judged[4]["anomaly"] == judged[5]["anomaly"] and judged[8]["n_words"] == 200_000
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_threshold_keeps_to_the_allowed_loss(spark):
    scored = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") / 1000).alias("anomaly"))
    labels = scored.select("doc_id", F.when(F.col("doc_id").between(900, 995), 0).otherwise(1).alias("quality"))
    limit = learn_threshold(scored, labels, good_lost=0.01)
    assert 0.899 <= limit <= 0.901
    assert learn_threshold(scored, labels, good_lost=0.0) == 1.0
    assert learn_threshold(scored, labels.where("quality = 1")) == UNLABELLED_FROM


def test_equal_rows_are_equally_usual():
    same = np.ones((50, len(STATISTICS)), np.int64)
    assert set(grow_forest(same, trees=4).score(same).round(6)) == {0.5}
