"""Trained models: accuracy on held-out texts, odd texts, and repeatability."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoprec.llm import language_id, toxicity
from shoprec.llm.samples import labelled_sample
from shoprec.llm.text_bytes import byte_chunks
from tests.llm.rows import documents, prose

ODD = [None, "", "   ", "123 456", "x" * 300_000, "word " * 60_000]


def made_up_toxic(seed):
    """Half of the texts hold insults, which are invented for the test."""
    words = prose(seed, 120).split()
    if seed % 2:
        for at in (10, 60, 100):
            words[at] = random.Random(seed + at).choice(["zwurblig", "zwurbler", "quonkhead"])
    return " ".join(words), seed % 2


def test_toxicity_separates_held_out_texts_and_takes_odd_ones(spark):
    texts, labels = zip(*map(made_up_toxic, range(400)))
    network = toxicity.fit(list(texts), list(labels), epochs=6)
    new, truth = zip(*map(made_up_toxic, range(1000, 1100)))
    predicted = network.scores(pa.array(new)) >= 0.3
    assert (predicted == np.array(truth, bool)).mean() > 0.95
    # One insult deep inside a very long text counts.
    assert network.scores(pa.array([prose(1, 60_000) + " quonkhead zwurblig " + prose(2, 60_000)]))[0] >= 0.3
    docs = documents(spark, [*ODD, new[1]]).withColumnRenamed("id", "toxicity")
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(docs, network).collect()}
    assert len(scored) == 7 and all(0 <= s <= 1 for s in scored.values())
    assert scored[0] == scored[1] and scored[6] >= 0.3


def test_toxicity_without_labels_or_rows(spark):
    nothing = documents(spark, []).selectExpr("doc_id", "text", "1 as toxic")
    network = toxicity.fit_on_sample(nothing, nothing)
    assert toxicity.with_toxicity(documents(spark, ["a b"]), network).first()["toxicity"] < 0.3


def test_gradient_matches_differences():
    texts, labels = zip(*map(made_up_toxic, range(6)))
    _, starts, data = next(byte_chunks(pa.array(texts)))
    words = toxicity.split_words(starts, data)
    first, owner = toxicity.windows_of(words.pieces, len(texts))
    y = np.array(labels, np.float32)[owner]
    network = toxicity.GatedNetwork.fresh(np.unique(words.hashes), 3)
    slopes = {}
    network._adam_step = lambda grads, rate: slopes.update(grads)
    network.learn(words, first, owner, y, 0.0)

    def loss():
        p = toxicity.sigmoid(network.window_logits(words, len(texts))[0].astype(float))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, at in [("state", (0, 1, 2)), ("in", (1, 3, 5)), ("attend", (4,)), ("out", (9,)), ("bias", (0, 0, 7))]:
        kept = network.weights[name][at]
        network.weights[name][at] = kept + 1e-2
        high = loss()
        network.weights[name][at] = kept - 1e-2
        low = loss()
        network.weights[name][at] = kept
        assert abs((high - low) / 2e-2 - slopes[name][at]) < 2e-3 + 0.05 * abs(slopes[name][at])


def test_language_of_held_out_and_odd_texts(spark):
    made = lambda seed: (prose(seed, 40) if seed % 2 else prose(seed, 40).replace("a", "ß").replace("o", "ø"), "xa" if seed % 2 else "xb")
    texts, labels = zip(*map(made, range(200)))
    network = language_id.fit(list(texts), list(labels))
    new, truth = zip(*map(made, range(1000, 1060)))
    numbers, share = network.predict(pa.array(new))
    assert [network.languages[n] for n in numbers] == list(truth) and (share <= 1 + 1e-9).all()
    rows = language_id.with_language(documents(spark, [*ODD, new[0]]), network).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows][:4] == ["und"] * 4 and rows[6]["lang_pred"] == truth[0]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language_id.with_language(documents(spark, []), language_id.fit([], [])).count() == 0


def test_pair_tables_answer_like_the_filters():
    network = language_id.fit([prose(1, 50), prose(2, 50).upper()], ["a", "b"], epochs=1)
    text = np.frombuffer(prose(3, 60).encode()[: language_id.LENGTH], np.uint8)[None]
    embedded = network.embedding[text]
    pooled = [
        sum(embedded[:, i : language_id.LENGTH - w + 1 + i] @ f[i] for i in range(w)).max(axis=1) for w, f in zip(language_id.WIDTHS, network.filters)
    ]
    plain = language_id.softmax(np.maximum(np.hstack(pooled) + network.bias, 0) @ network.out + network.out_bias)
    assert np.allclose(plain, network.probabilities(text, network.tables()), atol=1e-4)


def test_samples_are_bounded_repeatable_and_take_each_id_once(spark):
    docs = spark.range(5000).select("id", F.when(F.col("id") % 50 != 0, F.concat(F.lit("text "), F.col("id"))).alias("text"))
    docs = docs.unionByName(docs.where("id < 100")).unionByName(spark.createDataFrame([(None, "lost"), (7, "x" * 500)], "id long, text string"))
    labels = docs.select("id", F.when(F.col("id") % 10 == 1, 1).when(F.col("id") % 10 < 9, 0).alias("label")).distinct()
    rows, counts = labelled_sample(docs, labels, 200, 100)
    assert counts == {0: 4000, 1: 500}
    per_label = Counter(r["label"] for r in rows)
    assert 150 <= per_label[0] <= 200 and 150 <= per_label[1] <= 200
    assert len({r["id"] for r in rows}) == len(rows) and all(r["text"] == f"text {r['id']}" for r in rows)
    assert labelled_sample(docs.repartition(7), labels, 200, 100)[0] == rows
    assert labelled_sample(docs, labels.limit(0), 200, 100) == ([], {})
