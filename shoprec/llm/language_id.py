"""Language identification with a byte convolutional network.

Filters of several widths slide over the bytes of fixed-length windows; each filter's
strongest answer in a window goes to a softmax over the languages.  The network is trained
in numpy on a bounded sample of labelled texts.  For scoring, embedding and filters are
multiplied out into tables over byte pairs, so a filter of width four costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.llm.samples import labelled_sample
from shoprec.llm.text_bytes import SPACE, byte_chunks

LENGTH, STEP = 256, 252
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 16, 8
UNKNOWN = "und"

# Bounds of the training sample: texts of each language, and the length of each.
SAMPLE_PER_LANGUAGE, SAMPLE_CHARS = 500, 20_000


def windows(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, piece of each, bytes of text in each): windows overlap by a filter's width."""
    ends = np.append(starts[1:], len(data))
    counts = np.maximum(1, -(-(ends - starts - (LENGTH - STEP)) // STEP))
    owner = np.repeat(np.arange(len(starts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = starts[owner] + nth * STEP
    size = np.minimum(LENGTH, ends[owner] - first)
    padded = np.concatenate((data, np.full(LENGTH, SPACE, np.uint8)))
    taken = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[first]
    return np.where(np.arange(LENGTH) < size[:, None], taken, np.uint8(SPACE)), owner, size


def strongest(answers: np.ndarray) -> np.ndarray:
    """Maximum over axis 1, by halves, which numpy does faster than one long reduction."""
    while answers.shape[1] > 1:
        half = (answers.shape[1] + 1) // 2
        answers = np.maximum(answers[:, :half], answers[:, -half:])
    return answers[:, 0]


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """For each width the answer of every byte pair (and a last single byte) at its place."""
        tables = []
        for width, f in zip(WIDTHS, self.filters):
            single = [self.embedding @ f[i] for i in range(width)]
            pairs = [(single[i][:, None] + single[i + 1][None, :]).reshape(-1, FILTERS) for i in range(0, width - 1, 2)]
            tables.append(pairs + ([single[-1]] if width % 2 else []))
        return tables

    def probabilities(self, texts: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        pairs = texts[:, :-1].astype(np.int32) * 256 + texts[:, 1:]
        pooled = []
        for width, parts in zip(WIDTHS, tables):
            n = LENGTH - width + 1
            answers = np.take(parts[0], pairs[:, :n], axis=0)
            for i, table in enumerate(parts[1:], 1):
                answers += np.take(table, (texts if len(table) == 256 else pairs)[:, 2 * i : 2 * i + n], axis=0)
            pooled.append(strongest(answers))
        return softmax(np.maximum(np.hstack(pooled) + self.bias, 0) @ self.out + self.out_bias)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language (its number) and share of every whole text: the mean over its windows, by their length."""
        total, tables = np.zeros((len(texts), len(self.languages))), self.tables()
        for rows, starts, data in byte_chunks(texts, overlap=8):
            taken, owner, size = windows(starts, data)
            for i in range(0, len(taken), 256):
                part = slice(i, i + 256)
                np.add.at(total, rows[owner[part]], self.probabilities(taken[part], tables) * size[part, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        return total.argmax(axis=1), total.max(axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 5, most_windows: int = 8000) -> ByteNetwork:
    """Train on windows of labelled texts; languages are numbered in alphabetical order."""
    languages = sorted(set(labels)) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    shape = lambda *s: (rng.standard_normal(s) * 0.3).astype(np.float32)
    net = ByteNetwork(languages, shape(256, EMBEDDING), [shape(w, EMBEDDING, FILTERS) for w in WIDTHS],
                      np.zeros(FILTERS * len(WIDTHS), np.float32), shape(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    numbers = np.array([languages.index(x) for x in labels])
    _, starts, data = next(byte_chunks(pa.array(texts, pa.string()), whole=True, chunk_bytes=1 << 40))
    taken, owner, _ = windows(starts, data)
    chosen = rng.permutation(len(taken))[:most_windows]
    taken, y = taken[chosen], numbers[owner[chosen]]
    moments: dict[int, list] = {}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(taken))
        for i in range(0, len(order), 64):
            step += 1
            part = order[i : i + 64]
            _train_step(net, taken[part], y[part], 0.01 * 0.6**epoch, moments, step)
    return net


def _train_step(net: ByteNetwork, texts: np.ndarray, y: np.ndarray, rate: float, moments: dict, step: int) -> None:
    n = len(texts)
    embedded = net.embedding[texts]
    pooled, where = [], []
    for width, f in zip(WIDTHS, net.filters):
        answers = sum(embedded[:, i : LENGTH - width + 1 + i] @ f[i] for i in range(width))
        where.append(answers.argmax(axis=1))
        pooled.append(np.take_along_axis(answers, where[-1][:, None], axis=1)[:, 0])
    hidden = np.maximum(np.hstack(pooled) + net.bias, 0)
    error = softmax(hidden @ net.out + net.out_bias)
    error[np.arange(n), y] -= 1
    error = (error / n).astype(np.float32)
    to_hidden = (error @ net.out.T) * (hidden > 0)
    to_embedding, to_filters = np.zeros_like(net.embedding), [np.zeros_like(f) for f in net.filters]
    rows = np.arange(n)[:, None]
    for k, (width, f) in enumerate(zip(WIDTHS, net.filters)):
        part = to_hidden[:, k * FILTERS : (k + 1) * FILTERS]
        for i in range(width):
            letters = texts[rows, where[k] + i]
            to_filters[k][i] = np.einsum("nfe,nf->ef", net.embedding[letters], part)
            np.add.at(to_embedding, letters, part[..., None] * f[i].T)
    slopes = [to_embedding, *to_filters, to_hidden.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
    for k, (weights, slope) in enumerate(zip([net.embedding, *net.filters, net.bias, net.out, net.out_bias], slopes)):
        mean, square = moments.get(k, (0, 0))
        mean, square = moments[k] = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights -= (rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def fit_on_sample(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> ByteNetwork:
    """Train on a repeatable sample of at most SAMPLE_PER_LANGUAGE texts of each language.

    Rows without id, text or label, and texts with over SAMPLE_CHARS characters, are not sampled.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    sample, _ = labelled_sample(rows.where("text != ''"), rows, SAMPLE_PER_LANGUAGE, SAMPLE_CHARS)
    return fit([r["text"] for r in sample], [r["label"] for r in sample])


def with_language(docs: DataFrame, network: ByteNetwork, text_col: str = "text", language_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language of every whole text and its share, from 0 to 1.

    Null texts and texts without a letter are UNKNOWN with score 0.  Columns that already
    have the new names are replaced.
    """
    docs = docs.drop(language_col, score_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(network.languages, pa.string())
        for batch in batches:
            language, share = network.predict(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(language)), pa.array(share)], [*batch.schema.names, language_col, score_col])

    new = [T.StructField(language_col, T.StringType()), T.StructField(score_col, T.DoubleType())]
    lettered = "_has_letter"
    known = docs.withColumn(lettered, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    scored = known.mapInArrow(predict, T.StructType([*known.schema.fields, *new]))
    return scored.select(
        *docs.columns,
        F.when(F.col(lettered), F.col(language_col)).otherwise(UNKNOWN).alias(language_col),
        F.when(F.col(lettered), F.col(score_col)).otherwise(0.0).alias(score_col),
    )
