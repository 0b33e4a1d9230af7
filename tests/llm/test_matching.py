"""Operators that match texts, against brute force on small tables."""

import random
import re
import string

from shoprec.llm import decontamination, license_scan, near_duplicates
from tests.llm.rows import documents, prose


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def brute_force_classes(texts):
    sets = [shingles(t or "") for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in range(len(texts))}


def test_near_duplicates_join_what_brute_force_joins(spark):
    texts = [None, "", "", "...", "one", "One!", "a b c"]
    for g in range(12):
        base = prose(g, 80 + 40 * g)
        texts += [base, base.upper(), edited(base, 70), edited(base, 61), prose(500 + g, 100)]
    shared = prose(99, 60)
    texts += [shared + " " + prose(700 + i, 60) for i in range(30)]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert sorted(classes) == list(range(len(texts)))
    assert all(classes[i] == i for i in range(4)) and classes[5] == 4
    expected = brute_force_classes(texts)
    assert classes == expected
    assert near_duplicates.without_near_duplicates(documents(spark, texts)).count() == len(set(expected.values()))


def test_near_duplicates_join_every_pair_of_a_large_group(spark):
    # Copies with made-up words put in, most of them just too different from each other.
    rng = random.Random(4)
    base = prose(4, 204).split()
    texts = []
    for i in range(300):
        changed = set(rng.sample(range(len(base)), rng.randint(2, 6)))
        texts.append(" ".join(f"new{i}x{j}" if j in changed else w for j, w in enumerate(base)))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert classes == brute_force_classes(texts)


def test_only_texts_that_may_be_similar_are_aligned(spark):
    # Copies with made-up words put in: every 70th word, or so many that the copies are too different.
    base = prose(11, 400)
    texts = [base, edited(base, 70), *(edited(base, every).replace("changed", f"new{every}") for every in (23, 29, 31))]
    rows = documents(spark, texts).select("doc_id", "text").toArrow().to_batches()
    outlines = [(r["id"], r["outline"]) for batch in near_duplicates._sketch_batches(iter(rows)) for r in batch.to_pylist()]
    table = spark.createDataFrame(outlines, "id long, outline array<long>")
    pairs = table.crossJoin(table.selectExpr("id hub", "outline hub_outline")).where("id < hub").where(near_duplicates._may_be_similar("outline", "hub_outline"))
    sets = [shingles(t) for t in texts]
    similar = {(a, b) for b in range(len(texts)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(r["id"], r["hub"]) for r in pairs.collect()} == similar == {(0, 1)}


def test_near_duplicates_of_a_few_words(spark):
    texts = []
    for g in range(100):
        words = prose(g, 9 + g % 3).split()
        texts += [" ".join(words), " ".join(words[1:] if g % 2 else words[:-1])]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    expected = brute_force_classes(texts)
    assert classes == expected and len(set(expected.values())) == 100


def test_near_duplicates_of_few_or_no_rows(spark):
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).count() == 0
    twice = documents(spark, ["same words here"]).union(documents(spark, ["same words here"]))
    assert [tuple(r) for r in near_duplicates.near_duplicate_classes(twice).collect()] == [(0, 0)] * 2


def test_benchmark_passages_like_brute_force(spark):
    items = [(1, prose(1, 25)), (2, "Solo"), (3, None), (4, "..."), (1, prose(1, 25)), (5, prose(5, 12).upper() + " É")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    part = " ".join(items[0][1].split()[5:17])
    texts = [None, "", prose(7, 50), prose(8, 20) + "\n" + part + ", " + prose(9, 9), part + " " + part, " ".join(part.split()[:9]), "x solo y SOLO", items[5][1].lower(), items[5][1]]
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    assert found == {
        0: (0, 0, []), 1: (0, 0, []), 2: (50, 0, []), 3: (41, 12, ["1"]), 4: (24, 24, ["1"]), 5: (9, 0, []), 6: (4, 2, ["2"]),
        7: (13, 12, ["5"]), 8: (13, 13, ["5"]),
    }
    assert decontamination.without_benchmark_passages(documents(spark, texts), benchmark).count() == 4
    assert decontamination.contamination(documents(spark, []), benchmark).count() == 0
    assert decontamination.contamination(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_matches_allow_words_nearby(spark):
    words = prose(3, 10).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    swapped = " ".join([*words[:4], words[5], words[4], *words[6:]])
    docs = documents(spark, [swapped])
    assert decontamination.phrase_matches(docs, benchmark).count() == 0
    assert decontamination.phrase_matches(docs, benchmark, slop=1).count() >= 1


def test_license_notices_with_their_place(spark):
    texts = [None, "", "no notice", "Ü ü.\nLicensed under CC BY-NC 4.0. " + prose(1, 30) + " All rights reserved.", license_scan.TEMPLATES["MIT"][2].replace("free of charge", "free")]
    found = {r["doc_id"]: r["licenses"] for r in license_scan.with_licenses(documents(spark, texts)).collect()}
    assert [found[i] for i in range(3)] == [[], [], []]
    assert [(n["license"], texts[3][n["start"] : n["end"]]) for n in found[3]] == [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), ("all-rights-reserved", "All rights reserved")]
    assert found[4][0]["license"] == "MIT" and 0.9 < found[4][0]["coverage"] < 1


def test_whole_license_notices_and_their_later_parts(spark):
    whole = [(name, " ".join(parts)) for name, notices in license_scan.NOTICES.items() for parts in notices]
    later = [(name, license_scan.NOTICES[name][0][-1]) for name in ("MIT", "BSD", "Apache-2.0")]
    texts = [prose(i, 20) + ". " + text for i, (_, text) in enumerate(whole + later)]
    found = {r["doc_id"]: r["licenses"] for r in license_scan.with_licenses(documents(spark, texts)).collect()}
    for i, (name, text) in enumerate(whole + later):
        assert [(n["license"], n["coverage"]) for n in found[i]] == [(name, 1.0)]
        assert texts[i][found[i][0]["start"] : found[i][0]["end"]] == text.rstrip(".>/")


def test_words_are_letters_digits_and_all_beyond_ascii(spark):
    text = "".join(map(chr, range(128))) + " x\u00e9\u4e00\U0001f600-9"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc long, text string")
    words = [r["term"] for r in decontamination.words_with_places(docs, "doc", "text").orderBy("place").collect()]
    assert words == ["0123456789", string.ascii_lowercase, string.ascii_lowercase, "x\u00e9\u4e00\U0001f600", "9"]
    # Java tests ranges one after another for every character, and looks listed ones up.
    assert "-" not in decontamination.WORD


def test_tasks_share_a_large_group_of_copies(spark, monkeypatch):
    plans = {}

    def kept(df, name, store=near_duplicates.stored):
        if name == "copies":
            df.collect()
            plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(near_duplicates, "stored", kept)
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "4k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in small}
    rows = [(i, "the same few words in every copy" if i < 3000 else f"text number {i}") for i in range(3300)] + [(3299, "text number 3298"), (4000, None), (4001, "")]
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
        found = near_duplicates.near_duplicate_classes(docs).distinct().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "skew=true" in plans["copies"]
    expected = {i: 0 if i < 3000 else i for i in [*range(3300), 4000, 4001]} | {3299: 3298}
    assert {r["doc_id"]: r["class_id"] for r in found} == expected
