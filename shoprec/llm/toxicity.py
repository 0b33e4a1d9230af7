"""Toxicity of texts: a bidirectional gated recurrent network with attention pooling.

Every word enters the network as a learned word vector joined with the mean of the vectors
of its character trigrams, so inflected forms of a known insult are recognised as well.
All overlapping windows of a text are scored and the highest one decides.  The network is
trained in numpy on a bounded sample of labelled texts, where only each text's most
suspicious windows carry its label; scoring runs in Arrow batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.llm.samples import labelled_sample
from shoprec.llm.text_bytes import byte_chunks

WINDOW, STRIDE = 16, 4
WORD_DIM, CHAR_DIM, HIDDEN = 8, 8, 8
TRIGRAMS, SLOT_BITS = 8192, 17
MIX = np.uint64(0x9E3779B97F4A7C15)

# Bounds of the training sample: texts of either label, and the length of each.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 1200, 10_000


def _letter_codes() -> np.ndarray:
    """0 for bytes between words; else a code that ignores the case of A-Z."""
    codes = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalnum():
            codes[b] = ord(chr(b).lower()) if b < 128 else b
    return codes


CODES = _letter_codes()


@dataclass
class Words:
    """The words of one chunk of text: their hashes, trigrams, the piece each is in and its first byte."""

    hashes: np.ndarray
    trigrams: np.ndarray
    offsets: np.ndarray
    pieces: np.ndarray
    begins: np.ndarray

    def of_pieces(self, low: int, high: int) -> "Words":
        """The words of pieces ``low`` up to ``high``, which are numbered from 0 again."""
        a, b = np.searchsorted(self.pieces, [low, high])
        ends = np.append(self.offsets, len(self.trigrams))
        return Words(self.hashes[a:b], self.trigrams[ends[a] : ends[b]], self.offsets[a:b] - ends[a], self.pieces[a:b] - low, self.begins[a:b])

    @staticmethod
    def joined(parts: list["Words"], n_pieces: list[int]) -> "Words":
        letters = np.cumsum([0, *(len(p.trigrams) for p in parts)])
        pieces = np.cumsum([0, *n_pieces])
        shifted = [(p.offsets + a, p.pieces + b) for p, a, b in zip(parts, letters, pieces)]
        whole = [np.concatenate(x) for x in zip(*((p.hashes, p.trigrams, *s, p.begins) for p, s in zip(parts, shifted)))]
        return Words(*whole)


def split_words(starts: np.ndarray, data: np.ndarray) -> Words:
    codes = np.take(CODES, data)
    inside = codes > 0
    begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    letters = np.flatnonzero(inside)
    if not len(begins):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none.astype(np.int32), none, none, none)
    wide = codes.astype(np.int32)
    before = np.concatenate(([0], wide[:-1]))
    earlier = np.where(before > 0, np.concatenate(([0, 0], wide[:-2])), 0)
    grams = (earlier * 7919 + before * 263 + wide) * 40503
    trigrams = ((grams ^ (grams >> 15)) & (TRIGRAMS - 1)).astype(np.int32)[letters]
    offsets = np.searchsorted(letters, begins)
    lengths = np.diff(np.append(offsets, len(letters)))
    place = np.arange(len(letters)) - np.repeat(offsets, lengths)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(64, MIX | np.uint64(1), np.uint64))
        hashes = np.add.reduceat(codes[letters].astype(np.uint64) * np.take(powers, place & 63), offsets)
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX
    return Words(hashes, trigrams, offsets, np.searchsorted(starts, begins, side="right") - 1, begins)


def windows_of(pieces: np.ndarray, n_pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and piece of every window; a piece without words has one empty window."""
    counts = np.bincount(pieces, minlength=n_pieces)
    firsts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    n_windows = np.maximum(1, -(-(counts - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(n_pieces), n_windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    return firsts[owner] + nth * STRIDE, owner


def sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class GatedNetwork:
    """Weights, and the vocabulary as an open table of word hashes."""

    weights: dict[str, np.ndarray]
    slot_hash: np.ndarray
    slot_word: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    adam: dict = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls, hashes: np.ndarray, seed: int) -> "GatedNetwork":
        """A network with random weights whose vocabulary is ``hashes``, most frequent first."""
        slot_hash, slot_word = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        _, first = np.unique(slots, return_index=True)  # of words that share a slot the most frequent stays
        slot_hash[slots[first]], slot_word[slots[first]] = hashes[first], first + 1
        rng = np.random.default_rng(seed)
        shapes = {
            "word": (len(hashes) + 1, WORD_DIM),
            "char": (TRIGRAMS, CHAR_DIM),
            "in": (2, WORD_DIM + CHAR_DIM, 3 * HIDDEN),
            "state": (2, HIDDEN, 3 * HIDDEN),
            "bias": (2, 1, 3 * HIDDEN),
            "attend": (2 * HIDDEN,),
            "out": (2 * HIDDEN,),
            "out_bias": (1,),
        }
        weights = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}
        weights["word"][0] = 0
        return cls(weights, slot_hash, slot_word)

    def word_inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        slots = (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        ids = np.where(np.take(self.slot_hash, slots) == words.hashes, np.take(self.slot_word, slots), 0)
        lengths = np.diff(np.append(words.offsets, len(words.trigrams)))
        chars = np.add.reduceat(np.take(self.weights["char"], words.trigrams, axis=0), words.offsets, axis=0)
        return ids, np.hstack((np.take(self.weights["word"], ids, axis=0), chars / lengths[:, None].astype(np.float32)))

    def run(self, gates: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows. gates: (2, time, window, 3 * HIDDEN), the second reversed in time."""
        w, steps, n = self.weights, gates.shape[1], gates.shape[2]
        state = np.zeros((2, n, HIDDEN), np.float32)
        states = np.zeros((2, steps, n, HIDDEN), np.float32)
        both = np.stack((there, there[::-1]))[..., None]
        for t in range(steps):
            from_state = state @ w["state"]
            reset_update = sigmoid(gates[:, t, :, : 2 * HIDDEN] + from_state[:, :, : 2 * HIDDEN])
            r, z = reset_update[..., :HIDDEN], reset_update[..., HIDDEN:]
            new = np.tanh(gates[:, t, :, 2 * HIDDEN :] + r * from_state[:, :, 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, r, z, new, from_state[:, :, 2 * HIDDEN :]))
            state = state + both[:, t] * (1 - z) * (new - state)
            states[:, t] = state
        hidden = np.concatenate((states[0], states[1][::-1]), axis=-1)
        attention = np.exp(np.clip(hidden @ w["attend"], -30, 30)) * there
        attention /= np.maximum(attention.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", attention, hidden)
        if keep is not None:
            keep.append((both, hidden, attention, pooled))
        return pooled @ w["out"] + w["out_bias"][0]

    def window_logits(self, words: Words, n_pieces: int, batch: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Logit and piece of every window."""
        first, owner = windows_of(words.pieces, n_pieces)
        if not len(words.hashes):
            return np.full(len(owner), self.weights["out_bias"][0]), owner
        _, inputs = self.word_inputs(words)
        gates = inputs @ self.weights["in"] + self.weights["bias"]
        logits = []
        for i in range(0, len(first), batch):
            where, there = self.places(words.pieces, first[i : i + batch], owner[i : i + batch])
            taken = np.stack((np.take(gates[0], where, axis=0), np.take(gates[1], where[::-1], axis=0)))
            logits.append(self.run(taken, there))
        return np.concatenate(logits), owner

    @staticmethod
    def places(pieces: np.ndarray, first: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word index at each time of each window, and 1 where the window has a word there."""
        where = first[None, :] + np.arange(WINDOW)[:, None]
        inside = where < len(pieces)
        where = np.where(inside, where, 0)
        return where, (inside & (pieces[where] == owner[None, :])).astype(np.float32)

    def learn(self, words: Words, first: np.ndarray, owner: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One Adam step on the cross-entropy of the given windows."""
        w, n = self.weights, len(first)
        where, there = self.places(words.pieces, first, owner)
        used, inverse = np.unique(where, return_inverse=True)
        inverse = inverse.reshape(where.shape)
        ends = np.append(words.offsets, len(words.trigrams))
        lengths = (ends[used + 1] - ends[used]).astype(np.int64)
        offsets = np.cumsum(lengths) - lengths
        letters = np.repeat(ends[used] - offsets, lengths) + np.arange(lengths.sum())
        part = Words(words.hashes[used], words.trigrams[letters], offsets, words.pieces[used], words.begins[used])
        ids, inputs = self.word_inputs(part)
        gates = inputs @ w["in"] + w["bias"]
        keep: list = []
        logits = self.run(np.stack((gates[0][inverse], gates[1][inverse[::-1]])), there, keep)

        grads = {}
        error = ((sigmoid(logits) - labels) / n).astype(np.float32)
        both, hidden, attention, pooled = keep.pop()
        grads["out"], grads["out_bias"] = error @ pooled, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["out"]
        to_attention = np.einsum("bh,tbh->tb", to_pooled, hidden)
        to_scores = attention * (to_attention - (attention * to_attention).sum(axis=0))
        to_hidden = attention[..., None] * to_pooled + to_scores[..., None] * w["attend"]
        grads["attend"] = np.einsum("tb,tbh->h", to_scores, hidden)
        to_states = np.stack((to_hidden[..., :HIDDEN], to_hidden[::-1, :, HIDDEN:]))
        to_gates = np.zeros((2, WINDOW, n, 3 * HIDDEN), np.float32)
        grads["state"] = np.zeros_like(w["state"])
        back = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(WINDOW - 1, -1, -1):
            state, r, z, new, candidate = keep[t]
            back = back + to_states[:, t]
            step = back * both[:, t]
            to_new = step * (1 - z) * (1 - new * new)
            to_z = step * (state - new) * z * (1 - z)
            to_r = to_new * candidate * r * (1 - r)
            to_gates[:, t] = np.concatenate((to_r, to_z, to_new), axis=-1)
            through = np.concatenate((to_r, to_z, to_new * r), axis=-1)
            grads["state"] += state.transpose(0, 2, 1) @ through
            back = back - step * (1 - z) + through @ w["state"].transpose(0, 2, 1)
        grads["bias"] = to_gates.sum(axis=(1, 2))[:, None, :]
        to_words = np.zeros((2, len(used), 3 * HIDDEN), np.float32)
        np.add.at(to_words[0], inverse, to_gates[0])
        np.add.at(to_words[1], inverse[::-1], to_gates[1])
        grads["in"] = inputs.T @ to_words
        to_inputs = (to_words @ w["in"].transpose(0, 2, 1)).sum(axis=0)
        grads["word"], grads["char"] = np.zeros_like(w["word"]), np.zeros_like(w["char"])
        np.add.at(grads["word"], ids, to_inputs[:, :WORD_DIM])
        grads["word"][0] = 0
        np.add.at(grads["char"], part.trigrams, np.repeat(to_inputs[:, WORD_DIM:] / lengths[:, None], lengths, axis=0))
        self._adam_step(grads, rate)

    def _adam_step(self, grads: dict[str, np.ndarray], rate: float) -> None:
        step = self.adam["step"] = self.adam.get("step", 0) + 1
        for k, g in grads.items():
            mean, square = self.adam.get(k, (0, 0))
            mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
            self.adam[k] = mean, square
            self.weights[k] -= (rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)).astype(np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text; its most toxic window decides."""
        best = np.full(len(texts), -np.inf)
        for rows, starts, data in byte_chunks(texts):
            logits, owner = self.window_logits(split_words(starts, data), len(rows))
            np.maximum.at(best, rows[owner], logits)
        return sigmoid(self.scale * best + self.shift)


def fit(texts: list[str | None], labels: list[int], clean_weight: float = 1.0, threshold: float = 0.3,
        epochs: int = 10, seed: int = 7) -> GatedNetwork:
    """Train on labelled texts; ``clean_weight``: how many clean texts each sampled one stands for.

    A score of ``threshold`` is put where the F1 of the sampled texts is best.  Without both
    labels there is nothing to learn and every score is far below the threshold.
    """
    y = np.array(labels, np.float32)
    if not texts or y.min() == y.max():
        network = GatedNetwork.fresh(np.zeros(0, np.uint64), seed)
        network.scale, network.shift = 0.0, -4.0
        return network
    chunks = [(split_words(starts, data), len(rows)) for rows, starts, data in byte_chunks(pa.array(texts, pa.string()), whole=True)]
    words = Words.joined(*map(list, zip(*chunks)))

    def window_logits() -> np.ndarray:
        parts = (words.of_pieces(i, i + 50) for i in range(0, len(y), 50))
        return np.concatenate([network.window_logits(p, min(50, len(y) - i * 50))[0] for i, p in enumerate(parts)])

    pairs = np.unique(np.stack((words.hashes, words.pieces.astype(np.uint64))), axis=1)[0]
    hashes, in_texts = np.unique(pairs, return_counts=True)
    order = np.argsort(-in_texts, kind="stable")
    network = GatedNetwork.fresh(hashes[order][in_texts[order] >= 5][:20_000], seed)
    first, owner = windows_of(words.pieces, len(y))
    rng = np.random.default_rng(seed)
    rank = rng.random(len(owner))
    for epoch in range(epochs):
        # Each text's highest windows: two of toxic texts, three of clean ones.
        by_text = np.lexsort((-rank, owner))
        nth = np.arange(len(owner)) - np.searchsorted(owner, owner[by_text])
        chosen = by_text[nth < np.where(y[owner[by_text]] > 0, 2 + 2 * (epoch == 0), 3)]
        rng.shuffle(chosen)
        for i in range(0, len(chosen), 256):
            part = chosen[i : i + 256]
            network.learn(words, first[part], owner[part], y[owner[part]], 0.02 * 0.85**epoch)
        rank = window_logits()
        if epoch < 3:  # keep exploring while the network is still poor
            rank = rank + rng.standard_normal(len(rank)) * (3 - epoch) * 0.3
    highest = np.full(len(y), -np.inf)
    np.maximum.at(highest, owner, window_logits())
    network.shift = np.log(threshold / (1 - threshold)) - best_cut(highest, y, clean_weight)
    network.adam = {}
    return network


def best_cut(logits: np.ndarray, labels: np.ndarray, clean_weight: float) -> float:
    """The cut with the highest F1, in the middle of the gap between its neighbours."""
    order = np.argsort(-logits, kind="stable")
    toxic = np.cumsum(labels[order])
    clean = np.cumsum(1 - labels[order]) * clean_weight
    at = int(np.argmax(2 * toxic / (toxic + clean + labels.sum())))
    ordered = logits[order]
    return float((ordered[at] + ordered[min(at + 1, len(ordered) - 1)]) / 2)


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> GatedNetwork:
    """Train on a repeatable sample of the texts in ``docs`` that ``labels`` names, at most SAMPLE_PER_LABEL of either label.

    Texts with over SAMPLE_CHARS characters are not sampled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    sample, counts = labelled_sample(texts, named, SAMPLE_PER_LABEL, SAMPLE_CHARS)
    if not sample:
        return fit([], [0])
    clean = counts.get(0, 0)
    return fit([r["text"] for r in sample], [r["label"] for r in sample], clean / max(1, min(clean, SAMPLE_PER_LABEL)))


def with_toxicity(docs: DataFrame, network: GatedNetwork, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the score of every whole text, from 0 to 1.

    A null text counts as empty; repeated rows get equal scores.  A column that is already
    called ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array(network.scores(batch.column(text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))
