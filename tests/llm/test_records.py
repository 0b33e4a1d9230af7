"""Vector search, urls, personal data, page texts and source mixing on small tables with odd rows."""

import random

from pyspark.sql import functions as F

from shoprec.llm import main_text, personal_data, source_mixing, url_filter, vector_search
from tests.llm.rows import documents, prose


def test_top_k_equals_brute_force_with_ties(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("embedding", vector_search.scaled_integers(F.col("embedding")))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=7)
    whole = {r["vec_id"]: r["embedding"] for r in vectors.where("size(embedding) = 6").collect()}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_urls_by_rule_and_by_links(spark):
    link = '<a href="https://bad.net/x">x</a>'
    rows = [
        (1, "https://A.Example.net/en/1?x=/de/", None), (2, "http://x.net/a#b", ""), (3, "http://example.com/de/", ""), (4, "http://notexample.com/de/", ""),
        (5, None, ""), (6, "no host", ""), (7, "https://far.org/", link), (8, "https://x.org", ""), (9, "http://x.net", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert judged[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert judged[2] == ("x.net", "/a", "net/", "block") and judged[3][2:] == ("example.com/de/", "block")
    assert judged[4][2:] == (None, "allow") and judged[5] == judged[6] == ("", "", None, "allow")
    assert judged[8] == ("x.org", "", None, "allow") and judged[9][:3] == ("x.net", "", None)


def test_distrust_flows_against_links(spark):
    pages = spark.createDataFrame(
        [(1, "http://bad.net/", ""), (2, "http://farm.org/a", '<a href="//bad.net/">b</a>'), (3, "http://good.org/", '<a href="/own">b</a>')], "page_id long, url string, html string"
    )
    distrust = {r["page_id"]: r["distrust"] or 0 for r in url_filter.judge_urls(pages).collect()}
    assert distrust[1] > distrust[2] > distrust[3] == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages).where("page_id = 2").collect()} == {"block"}


# Addresses and numbers are made up; the card number only passes the check-digit test.
MADE_UP = "é mail x.y@mail.example.com, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, call +1 (555) 010-0199."


def test_scores_equal_a_plain_page_rank(spark):
    rng = random.Random(5)
    hosts = [f"h{i}" for i in range(40)]
    out = {h: rng.sample([o for o in hosts if o != h], rng.randint(0, 5)) for h in hosts}
    out |= {f"h{i}": [f"h{i + 1}"] for i in range(30, 39)} | {"h39": ["h30"]}  # a ring, where scores take long to settle
    links = [("allow", h, o, 1 / len(to)) for h, to in out.items() for o in to]
    seeds = {h: 1.0 for h in ("h3", "h30")}
    scores = dict.fromkeys(hosts, 0.0)
    for _ in range(300):
        scores = {h: 0.15 * seeds.get(h, 0) + 0.85 * sum(scores[f] * s for _, f, o, s in links if o == h) for h in hosts}
    found = url_filter.propagate(
        spark.createDataFrame(links, "kind string, host string, to string, share double"), spark.createDataFrame([("allow", h, s) for h, s in seeds.items()], "kind string, host string, seed double")
    )
    assert all(abs(r["score"] - scores[r["host"]]) < 1e-3 for r in found.collect()) and found.count() == sum(s > 0 for s in scores.values())


def test_personal_data_spans_and_replacement(spark):
    texts = [None, "", "nothing here", MADE_UP, "a" * 200_000 + "@", "1" * 100_000, "u@h" + ".x" * 20_000, "a@b.c_d@e.f"]
    found = {(r["doc"], r["kind"]): (r["start"], r["end"]) for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    at = lambda part: (MADE_UP.index(part), MADE_UP.index(part) + len(part))
    assert found == {
        (3, "email"): at("x.y@mail.example.com"), (3, "ip"): at("10.0.0.255"), (3, "card"): at("4111 1111 1111 1111"), (3, "phone"): at("+1 (555) 010-0199"),
        (6, "email"): (0, 40_003), (7, "email"): (5, 11),
    }
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert clean[3] == "é mail [EMAIL], [IP] or 10.0.0.256; card [CARD], call [PHONE]."
    assert [clean[i] for i in (0, 1, 2, 5)] == [texts[i] for i in (0, 1, 2, 5)] and clean[7] == "[EMAIL][EMAIL]"
    assert personal_data.sanitise(documents(spark, [])).count() == 0


def test_words_that_give_an_entity_away(spark):
    texts = [f"{prose(i, 9)} zorblat m.x@mail.example.com {prose(100 + i, 9)}" for i in range(8)] + [prose(200 + i, 300) for i in range(20)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(documents(spark, texts)).collect()}
    assert all("zorblat" not in clean[i] and "[EMAIL]" in clean[i] for i in range(8))
    assert all(clean[i] == texts[i] for i in range(8, 28))


def test_a_name_seen_beside_one_email_in_four_documents(spark):
    common = prose(0, 40)
    texts = [f"{prose(i, 9)} Zorblat m.x@mail.example.com {prose(100 + i, 9)} {common} told ZORBLAT." for i in range(4)]
    texts += [f"{prose(50, 30)} zorblats {common}", f"{prose(51, 9)} lonely q.q@mail.example.com {prose(52, 9)}", "zorblat elsewhere"]
    texts += [prose(1000 + i, 100) for i in range(400)]
    docs = documents(spark, texts + texts[:4]).withColumnRenamed("id", "spans")
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == len(texts) + 4 and all("zorblat" not in clean[i].lower() and common in clean[i] for i in (0, 1, 2, 3, 407, 408, 409, 410))
    # One context is no evidence, and documents without the entity are left alone.
    assert "lonely [EMAIL]" in clean[5] and clean[4] == texts[4] and clean[6] == texts[6]


def test_main_text_of_pages(spark):
    prose_block = "This is the first sentence of the story, and it goes on for a while."
    html = (
        f'<title>T</title><nav><a href="/">Home</a></nav><div class="cookie notice">We use cookies on this page, as every page does today.</div><article><h1>A &amp; B</h1>'
        f'<p>{prose_block}<p>Short.<br>\n More</p><script>var x = "<p>no</p>";</script></article><div id="comments"><p>{prose_block}</p></div><footer>&copy; us</footer>'
    )
    assert main_text.main_text(html) == f"A & B\n\n{prose_block}\n\nShort. More"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<"), (4, html)], "page_id long, html string")
    assert [r["n"] for r in main_text.with_main_text(pages).selectExpr("page_id", "length(main_text) n").orderBy("page_id").collect()][:2] == [0, 0]


def test_minimum_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        leaning = [rng.choice([-2, -1, -0.5, 0, 0.5, 1, 2]) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for i in range(n):
            for j in range(i):
                if rng.random() < 0.5:
                    edges[i][j] = edges[j][i] = rng.choice([0.25, 0.5, 1.0])

        def cost(side):
            terminals = sum(abs(x) for x, s in zip(leaning, side) if (x > 0) != s)
            return terminals + sum(c for i in range(n) for j, c in edges[i].items() if j < i and side[i] != side[j])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))
        assert abs(cost(main_text.minimum_cut(leaning, edges)) - best) < 1e-6


def test_mix_meets_targets(spark):
    docs = documents(spark, [prose(i, 20 + i) for i in range(200)], "a").union(documents(spark, [prose(i, 50) for i in range(30)] + [None, ""], None))
    docs = docs.union(documents(spark, [prose(i, 30) for i in range(5)], "b")).withColumn("doc_id", F.monotonically_increasing_id())
    mixed = source_mixing.mix(docs).toPandas()
    assert len(mixed) == docs.count() and mixed.copies.between(0, 3).all()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.source.fillna("-")).sum()
    target = mixed.groupby(mixed.source.fillna("-")).target.first()
    assert abs(target.sum() - mixed["size"].sum()) < 1e-6 * target.sum()
    assert target["b"] == 3 * 150 and taken["b"] == 450 and ((taken - target).abs() < 51).all()
    assert source_mixing.mix(documents(spark, [])).count() == 0 and source_mixing.mix(documents(spark, [None])).first()["copies"] == 0


def test_mix_tilts_documents_by_their_size(spark):
    rng = random.Random(3)
    texts = [(i, prose(i, rng.choice([5, 40, 300])), "cab"[i % 3] if i % 7 else "c") for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string").withColumn("copies", F.lit(9)).withColumn("row", F.lit(1))
    mixed = source_mixing.mix(docs).toPandas()
    for _, rows in mixed.groupby("source"):
        rates = rows.groupby("size").rate.first().sort_index()
        below = rows.source_size.iloc[0] > rows.target.iloc[0]
        assert rates.is_monotonic_decreasing if below else rates.is_monotonic_increasing
        assert len(set(rates)) == 3 and abs((rows.rate * rows["size"]).sum() / rows.target.iloc[0] - 1) < 1e-5
        # What is taken stays under the target by less than the largest document.
        assert 0 <= rows.target.iloc[0] - (rows["size"] * rows.copies).sum() < 300
    taken = source_mixing.mixed_documents(docs)
    assert taken.columns == ["doc_id", "text", "source", "row", "n_words", "copies"]
    assert {(r["doc_id"], r["copies"]) for r in taken.collect()} == {(r.doc_id, r.copies) for r in mixed.itertuples() if r.copies}


def test_main_text_of_ordinary_pages():
    said = "This is a proper sentence of the story, and it goes on for a while."
    pages = {
        f'<body><div class="main no-sidebar"><p>{said}</p></div><div class="main-nav"><p>{said}</p></div></body>': said,
        f'<div class="article-header"><h1>Head</h1></div><div class=article><p>{said}</p></div>': f"Head\n\n{said}",
        f'<p>{said}</p><svg width="1"/><p>More: {said}</p><svg><text>x</text></svg>': f"{said}\n\nMore: {said}",
        "<html><body><h1>Notes</h1><p>Back soon</p></body></html>": "Notes\n\nBack soon",
        '<ul><li><a href="x">Home</a><li><a href="y">About us</a></ul><p>Back soon.</p>': "Back soon.",
    }
    assert {html: main_text.main_text(html) for html in pages} == pages
