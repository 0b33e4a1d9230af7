"""Jobs over the stored tables, odd rows included, against plain versions in Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from math import floor, isfinite

import pytest

from shoprec.llm import jobs

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet").collect()


def test_nearest_vectors(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()
    usable = [(r["vec_id"], [floor(1024 * float(x)) for x in r["embedding"]]) for r in rows if r["embedding"] is not None and all(x is not None and isfinite(x) for x in r["embedding"])]
    expected = []
    for query, q in usable:
        if query % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query and len(v) == len(q))
            expected += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    assert sorted(tuple(r)[:4] for r in jobs.nearest_vectors(spark, tables_dir).collect()) == sorted(expected)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), n, kind, m.end()) for n, (kind, (form, valid)) in enumerate(kinds.items()) for m in re.finditer(form, text) if valid(m[0]))


def test_personal_data(spark, tables_dir, documents):
    found = {r["doc_id"]: r for r in jobs.personal_data_spans(spark, tables_dir).collect()}
    assert len(found) == len({r["doc_id"] for r in documents})
    for doc in documents:
        spans, row = personal_spans(doc["text"] or ""), found[doc["doc_id"]]
        counts = Counter(kind for _, _, kind, _ in spans)
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [counts[k] for k in ("email", "ip", "card", "phone")]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert row["base_sha256"] == sha(",".join(base)) and set(base) <= set(row["spans"].split(",")) | {""}


def test_benchmark_hits(spark, tables_dir, documents):
    words = lambda text: [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect():
        of_item = words(item["text"])
        for i in range(max(1, len(of_item) - 9) if of_item else 0):
            windows[tuple(of_item[i : i + 10])].add(str(item["item_id"]))
    lengths = {len(w) for w in windows}
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.benchmark_hits(spark, tables_dir).collect()}
    for doc in documents:
        text, hit, items = words(doc["text"]), set(), set()
        for n in lengths:
            for i in range(len(text) - n + 1):
                if tuple(text[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    items |= windows[tuple(text[i : i + n])]
        assert found[doc["doc_id"]] == (len(text), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_mixed_sources(spark, tables_dir, documents):
    rows = jobs.mixed_sources(spark, tables_dir).collect()
    sizes = {r["doc_id"]: len(SPACED.findall(r["text"] or "")) for r in documents}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)
    by_source = defaultdict(int)
    for r in documents:
        by_source[r["source"]] += sizes[r["doc_id"]]
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights, left, targets = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set(order), {}
    while True:  # what a source can't take goes to the others
        share = (sum(by_source.values()) - sum(targets.values())) / sum(weights[s] for s in left)
        full = {s for s in left if share * weights[s] > 3 * by_source[s]}
        if not full:
            break
        targets |= {s: 3.0 * by_source[s] for s in full}
        left -= full
    targets |= {s: share * weights[s] for s in left}
    taken = defaultdict(int)
    for r in rows:
        assert r["source_size"] == by_source[r["source"]] and abs(r["target"] - targets[r["source"]]) < 1e-6 * r["target"] + 1e-6
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in targets.items())


def test_quality_and_model_results(spark, tables_dir, documents):
    quality = {r["doc_id"]: r for r in jobs.document_quality(spark, tables_dir).collect()}
    assert len(quality) == len({r["doc_id"] for r in documents}) and all(not r["kept"] for r in quality.values() if r["base_failed"])
    assert all(quality[d["doc_id"]]["n_words"] == len(SPACED.findall(d["text"] or "")) for d in documents)
    fold = lambda doc_id, n: zlib.crc32(str(doc_id).encode()) % n
    toxic = jobs.document_toxicity(spark, tables_dir).collect()
    assert all(r["held_out"] == (fold(r["doc_id"], 4) == 2) and r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in toxic)
    named = {r["doc_id"]: r for r in jobs.document_languages(spark, tables_dir).collect()}
    assert all(r["held_out"] == (fold(i, 5) == 0) for i, r in named.items())
    assert all((named[d["doc_id"]]["lang_pred"] == "und") == (not any(c.isalpha() for c in d["text"] or "")) for d in documents)
