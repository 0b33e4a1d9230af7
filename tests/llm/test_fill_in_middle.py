"""Cuts and round trips of fill-in-the-middle texts against a plain version in Python."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoprec.llm.fill_in_middle import cut_sizes, fill_in_middle, original_text
from tests.llm.rows import prose

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")


def plain_sizes(text, first, second):
    units = UNIT.findall(text or "")
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    return len(units), len("".join(units[:a])), len("".join(units[a:b]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="aZz{@[`é漢😀 \x00\n<", max_size=40) | st.text(max_size=20) | st.none(), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1)), max_size=12))
def test_cuts_equal_a_plain_version(rows):
    texts = pa.array([r[0] for r in rows], pa.string())
    found = cut_sizes(texts, np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64))
    assert list(zip(*(f.tolist() for f in found))) == [plain_sizes(*r) for r in rows]


def test_a_slice_of_a_column_is_cut_like_a_column_of_its_own():
    texts = ["abc", "d e", "", "fgh i"]
    draws = np.array([1, 2]), np.array([3, 5])
    assert np.array_equal(cut_sizes(pa.array(texts)[1:3], *draws), cut_sizes(pa.array(texts[1:3]), *draws))


def expected(doc_id, text):
    text = text or ""
    draws = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n, before, between = plain_sizes(text, *draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    prefix, middle, suffix = text[:before], text[before : before + between], text[before + between :]
    if draws[3] % 100 < 20:
        return doc_id, n, "spm", before, between, f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", before, between, f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_whole_texts_and_back(spark):
    odd = [None, "", "a", "<", "<P", "P> <S", "a <M> b", "\n\n", "é漢😀" * 9, prose(1, 60_000), "word" * 50_000]
    rows = [(i, odd[i % len(odd)] if i % 3 else prose(i, i), "mine") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    cut = fill_in_middle(docs)
    found = cut.select(*cut.columns, original_text(cut["text"], cut["form"])).collect()
    assert sorted(map(tuple, found)) == sorted(expected(i, t) for i, t, _ in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "three four five"), (5, "three four five")], "doc_id long, text string")
    found = fill_in_middle(docs).collect()
    assert len(found) == 3 and len({tuple(r) for r in found}) == 2
    assert fill_in_middle(docs.limit(0)).count() == 0
