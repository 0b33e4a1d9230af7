"""Quality rules for documents, with an isolation forest for what fixed limits don't catch.

Every document gets a row of rule statistics: its words, symbols, repeated lines and repeated
passages.  Two plain limits fail a document at once.  The others are judged by how easily
they can be told apart from the corpus: each tree of the forest splits a small sample of
documents at random values of random statistics, and a document that ends up alone after few
splits is unlike the rest.  From which score on a document goes is learned from rows with a
known quality.

Texts are read once.  Only the statistics, a few numbers a document, are kept for the forest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.llm.storage import stored

WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent of a document's words in repeated windows

#: The forest learns from at most TREES * SAMPLE documents, each tree from SAMPLE of them.
TREES, SAMPLE = 128, 256
DEPTH = 8
#: Without labels, documents from this score on are dropped: those that the forest isolates much sooner than average.
UNLABELLED_FROM = 0.7
#: A threshold may cost this share of the documents labelled as good.
GOOD_LOST = 0.005
SCORE_STEPS = 1000

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = [*RULES, "n_letters", "n_digits"]
_STATISTICS_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])

SYMBOL = re.compile(r"[#*$%&|<>]")


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of WINDOW words that occur twice or more, told apart by hashes of 64 bits."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.fromiter(map(hash, zip(*(words[i:] for i in range(WINDOW)))), np.int64, n)
    _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[kind] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def statistics_of(text: str) -> tuple[int, ...]:
    """The STATISTICS of one text; words end at ASCII white space only."""
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    white = sum(map(encoded.count, (b" ", b"\t", b"\n", b"\r", b"\v", b"\f")))
    codes = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256) if encoded else np.zeros(256, int)
    letters = codes[65:91].sum() + codes[97:123].sum() + codes[0xC0:].sum()  # other alphabets count by their first byte
    return (
        len(words), len(text) - white, len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated_words(words),
        int(letters), int(codes[48:58].sum()),
    )


@F.arrow_udf(_STATISTICS_TYPE)
def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([statistics_of(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], STATISTICS)


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and STATISTICS.  A null text counts as an empty one."""
    counted = docs.select(F.col(id_col).alias("id"), _statistics(F.col(text_col).cast("string")).alias("found"))
    return counted.select(F.col("id").alias(id_col), *(F.col(f"found.{name}").alias(name) for name in STATISTICS))


def base_failed() -> Column:
    """Whether the statistics fail a plain limit: too few words, or too many in repeated passages."""
    return (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)


def features(rows: np.ndarray) -> np.ndarray:
    """Length of words, symbols a word, and the share of characters in words that are neither letters nor digits.

    None depends on a document's length.  Repeated lines and words have a limit of their
    own; here they would only set apart documents that the limit lets pass.
    """
    words, word_chars, symbols, letters, digits = (
        rows[:, STATISTICS.index(name)].astype(float) for name in ("n_words", "word_chars", "n_symbols", "n_letters", "n_digits")
    )
    words, at_least_one = np.maximum(words, 1), np.maximum(word_chars, 1)
    return np.column_stack((word_chars / words, symbols / words, (word_chars - letters - digits) / at_least_one))


def average_depth(n: np.ndarray) -> np.ndarray:
    """Splits that isolate one of ``n`` rows on average, when the rows differ by chance only."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Complete binary trees: node i splits into 2i + 1 and 2i + 2; a leaf sends all rows left."""

    column: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    usual: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: above 0.5 a row is isolated sooner than usual.  Rows hold STATISTICS."""
        x = features(rows)
        total = np.zeros(len(x))
        for column, value, depth in zip(self.column, self.value, self.depth):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), column[node]] > value[node])
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / self.usual)


def grow_forest(rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 5) -> IsolationForest:
    """A forest over rows of STATISTICS.  With fewer than two rows every score is 1 / 2."""
    rng = np.random.default_rng(seed)
    x = features(rows)
    inner, nodes = 2**DEPTH - 1, 2 ** (DEPTH + 1) - 1
    column, value, depth = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, nodes))
    size = min(sample, len(x))
    for tree in range(trees):
        held = {0: x[rng.choice(len(x), size, replace=False)] if size else x}
        splits = np.zeros(nodes)
        for node in range(inner):
            here = held.pop(node, x[:0])
            low, high = (here.min(axis=0), here.max(axis=0)) if len(here) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            goes_right = np.zeros(len(here), bool)
            if len(varied):
                column[tree, node] = rng.choice(varied)
                value[tree, node] = rng.uniform(low[column[tree, node]], high[column[tree, node]])
                goes_right = here[:, column[tree, node]] > value[tree, node]
            held[2 * node + 1], held[2 * node + 2] = here[~goes_right], here[goes_right]
            splits[[2 * node + 1, 2 * node + 2]] = splits[node] + bool(len(varied))
        for leaf in range(inner, nodes):
            depth[tree, leaf] = splits[leaf] + average_depth(len(held[leaf]))
    return IsolationForest(column, value, depth, float(average_depth(size)) or 1.0)


def fit_forest(statistics: DataFrame, seed: int = 5) -> IsolationForest:
    """A forest over a repeatable sample of documents that pass the plain limits, TREES * SAMPLE at most."""
    rows = statistics.where(~base_failed())
    most = TREES * SAMPLE
    part = min(1.0, most / max(rows.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *STATISTICS), F.lit(1 << 32)) < int(part * (1 << 32))
    sample = rows.where(drawn).select(*STATISTICS).limit(most).toPandas().sort_values(STATISTICS)
    return grow_forest(sample.to_numpy(np.int64).reshape(-1, len(STATISTICS)), seed=seed)


def with_anomaly(statistics: DataFrame, forest: IsolationForest, score_col: str = "anomaly") -> DataFrame:
    """``statistics`` with the forest's score of every row."""

    @F.arrow_udf(T.DoubleType())
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(forest.score(np.column_stack([c.to_numpy(zero_copy_only=False) for c in rows.flatten()]).reshape(-1, len(STATISTICS))))

    return statistics.withColumn(score_col, score(F.struct(*STATISTICS)))


def learn_threshold(scored: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", good_lost: float = GOOD_LOST) -> float:
    """The score from which most poor documents (label 0) go, while at most ``good_lost`` of the good ones do.

    ``scored`` holds ids and scores.  UNLABELLED_FROM when no poor or no good document has a label.
    """
    step = F.floor(F.col("anomaly") * SCORE_STEPS).cast("int").alias("step")
    is_poor = F.col(label_col) == 0
    counts = (
        scored.join(labels.select(id_col, label_col), id_col).where(F.col(label_col).isNotNull())
        .groupBy(step).agg(F.count_if(is_poor).alias("poor"), F.count_if(~is_poor).alias("good")).orderBy(F.desc("step")).collect()
    )
    poor, good = np.cumsum([r["poor"] for r in counts]), np.cumsum([r["good"] for r in counts])
    if not counts or not poor[-1] or not good[-1]:
        return UNLABELLED_FROM
    allowed = good <= good_lost * good[-1]
    if not allowed[0]:
        return 1.0  # even the highest scores belong to good documents
    best = int(np.argmax(np.where(allowed, poor / poor[-1] - good / good[-1], -1.0)))
    return counts[best]["step"] / SCORE_STEPS


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per row of ``docs``: id, STATISTICS, base_failed, anomaly and kept.

    ``labels`` has a quality, 0 or 1, for some ids.  Null and empty texts have no words and
    fail.  Rows that share an id are judged each by its own text.
    """
    statistics = stored(rule_statistics(docs, id_col, text_col).withColumn("base_failed", base_failed()), "rule-statistics")
    scored = with_anomaly(statistics, fit_forest(statistics))
    limit = learn_threshold(scored.where(~F.col("base_failed")).select(id_col, "anomaly"), labels, id_col, label_col)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
