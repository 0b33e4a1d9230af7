"""Near-duplicate documents by order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it occurred
before.  A sketch keeps the few labelled shingles with the smallest hashes *in text order*,
so two texts share a sketch only if they agree on those passages and on their order: the
chance follows the edit similarity, not just the common vocabulary.  Texts that share a
sketch are aligned, and linked if the aligned shingles make up 0.8 of all.

Short texts have too few shingles for that chance to hold.  Their smallest shingles are sketches
of their own, as many as it takes for any two similar short texts to have one in common.

Exact copies are put together first.  Of the texts that share a sketch, all are compared with
the one that has most in common with others, their hub.  What this leaves in different classes
is compared as well: each text has a turn at which it meets all texts outside its class that
share a sketch with it.  Early turns have few texts and late ones many, so most of a large group
of copies is together before its members' turns come, and only texts that stay apart cost a
comparison for each pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.llm.storage import prefilter, stored, without_rows
from shoprec.llm.text_bytes import byte_chunks
from shoprec.llm.toxicity import MIX, split_words

SHINGLE, SIMILARITY = 5, 0.8
# 32 sketches of 5 shingles: texts of similarity 0.8 share none with a chance of 3 in a million.
SKETCHES, MINIMA = 32, 5
# Texts of up to so many shingles also get single shingles as sketches.
SHORT = 50
PLACE_BITS = np.uint64(24)
# Texts are only aligned if so many of their smallest shingles agree; a pair of similarity 0.8
# has 26 of 32 in the mean, and fewer than 15 with a chance of 2 in a million.
LEAST_AGREEING = 15
# Bits that say of which shingles a text has an odd number, by hash.
PARITY_BITS = 1024
# Each turn has so many times the texts of the one before.
TURN_GROWTH = 8
# Texts of one sketch that a task compares with the texts whose turn it is.
SLOT_TEXTS = 256
# Shingles that a task keeps for further pairs of the same texts.
KEPT_SHINGLES = 2_000_000


def labelled_shingles(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of several texts, and where each text's begin.

    words: word hashes of all texts; offsets: where each text begins, all with a word at least.
    A text of under five words is one shingle.  Equal shingles of one text get other hashes.
    """
    ends = np.append(offsets[1:], len(words))
    counts = np.maximum(1, ends - offsets - SHINGLE + 1)
    begins = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(offsets)), counts)
    place = np.arange(len(text)) - begins[text]
    at = offsets[text] + place
    with np.errstate(over="ignore"):
        hashes = np.zeros(len(at), np.uint64)
        for i in range(SHINGLE):
            there = at + i < ends[text]
            word = np.where(there, np.take(words, np.minimum(at + i, len(words) - 1)), np.uint64(0))
            hashes = (hashes ^ word) * MIX
            hashes ^= hashes >> np.uint64(31)
        of_text = hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(of_text, kind="stable")
        ordered = of_text[order]
        fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        earlier = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        hashes[order] += earlier.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    return hashes, begins


def order_sketches(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two tables (text, SKETCHES): the hash of a text's MINIMA smallest shingles in text order, and a byte of the smallest alone."""
    n_texts = len(begins)
    text = np.repeat(np.arange(n_texts), np.diff(np.append(begins, len(hashes))))
    place = (np.arange(len(hashes)) - begins[text]).astype(np.uint64)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    keys, outline = np.empty((n_texts, SKETCHES), np.uint64), np.empty((n_texts, SKETCHES), np.uint8)
    with np.errstate(over="ignore"):
        for s in range(SKETCHES):
            ranked = (hashes ^ (MIX * np.uint64(2 * s + 1))) * np.uint64(0xFF51AFD7ED558CCD)
            ranked ^= ranked >> np.uint64(32)
            ranked *= np.uint64(0xC4CEB9FE1A85EC53)
            ranked = (ranked & ~low) | np.minimum(place, low)
            places = np.full((n_texts, MINIMA), none)
            for m in range(MINIMA):
                least = np.minimum.reduceat(ranked, begins)
                if m == 0:
                    outline[:, s] = (least >> PLACE_BITS) & np.uint64(255)
                found = least != none
                places[found, m] = least[found] & low
                ranked[begins[found] + places[found, m].astype(np.int64)] = none
            places.sort(axis=1)
            key = np.full(n_texts, np.uint64(s + 1))
            for m in range(MINIMA):
                there = places[:, m] != none
                at = begins + np.where(there, places[:, m], np.uint64(0)).astype(np.int64)
                key = (key ^ np.where(there, hashes[at], none)) * MIX
                key ^= key >> np.uint64(29)
            keys[:, s] = key
    return keys, outline


def parities(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A table (text, PARITY_BITS / 64): each shingle turns one bit of its text over.

    Two texts differ in at least as many shingles as bits, so this never rules out a similar pair.
    """
    ends = np.append(begins[1:], len(hashes))
    places = (hashes >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    found = []
    for i in range(0, len(begins), 1024):
        n = min(1024, len(begins) - i)
        text = np.repeat(np.arange(n), (ends - begins)[i : i + n])
        counts = np.bincount(text * PARITY_BITS + places[begins[i] : ends[i + n - 1]], minlength=n * PARITY_BITS)
        found.append(np.packbits((counts & 1).astype(bool)).view(np.int64).reshape(n, -1))
    return np.concatenate(found)


def short_text_keys(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the smallest shingles of every text of up to SHORT.

    Two texts of similarity 0.8 lack at most a fifth of their shingles in each other, so the
    smallest ones of either, one more than that fifth, have a shingle in common.
    """
    counts = np.diff(np.append(begins, len(hashes)))
    text = np.repeat(np.arange(len(begins)), counts)
    short = np.flatnonzero(counts[text] <= SHORT)
    ordered = short[np.lexsort((hashes[short], text[short]))]
    of_text = text[ordered]
    rank = np.arange(len(ordered)) - np.searchsorted(of_text, of_text)
    chosen = ordered[rank <= np.floor(counts[of_text] * (1 - SIMILARITY) + 1e-9)]
    return text[chosen], hashes[chosen]


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with words, where the words of each begin, and the words' hashes, chunk by chunk."""
    for rows, starts, data in byte_chunks(texts, whole=True):
        words = split_words(starts, data)
        with_words, offsets = np.unique(words.pieces, return_index=True)
        if len(with_words):
            yield rows[with_words], offsets, words.hashes


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for rows, offsets, words in word_hashes(batch.column(1)):
            hashes, begins = labelled_shingles(words, offsets)
            keys, outline = order_sketches(hashes, begins)
            with np.errstate(over="ignore"):
                place = np.arange(len(hashes)).astype(np.uint64) - np.repeat(begins, np.diff(np.append(begins, len(hashes)))).astype(np.uint64)
                exact = [np.add.reduceat((hashes ^ (place * c)) * (hashes | np.uint64(1)), begins) for c in (MIX, np.uint64(0xC2B2AE3D27D4EB4F))]
            of_text, single = short_text_keys(hashes, begins)
            ends = np.searchsorted(of_text, np.arange(len(rows) + 1))
            keys = np.insert(keys.ravel(), np.repeat(np.arange(1, len(rows) + 1) * SKETCHES, np.diff(ends)), single)
            ends += np.arange(len(rows) + 1) * SKETCHES
            sizes = np.diff(np.append(begins, len(hashes)))
            outline = np.hstack((outline.view(np.int64), parities(hashes, begins), sizes[:, None]))
            outline_ends = np.arange(len(rows) + 1) * outline.shape[1]
            lists = [
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64).ravel()))
                for at, values in ((ends, keys), (outline_ends, outline))
            ]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), *(pa.array(e.view(np.int64)) for e in exact), *lists], ["id", "copy_a", "copy_b", "keys", "outline"]
            )


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for rows, offsets, words in word_hashes(batch.column(1)):
            short = (words >> np.uint64(32)).astype(np.uint32)
            ends = np.append(offsets[1:], len(words))
            payload = pa.array([short[a:b].tobytes() for a, b in zip(offsets, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), payload], ["id", "words"])


def alignment_similarity(a: np.ndarray, b: np.ndarray, a_sorted: np.ndarray, b_sorted: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles over all labelled shingles of two texts, given in text order and sorted; 0 once ``least`` is out of reach.

    Labelled shingles occur once in a text, so the best alignment is the longest run of
    common shingles that rise in both.  Texts of the wanted similarity differ in so few
    shingles that partners lie in a narrow band around the diagonal; others are not looked at.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    # Most pairs have too little in common in any order, which is cheap to see.
    in_both = np.count_nonzero(a_sorted[np.minimum(a_sorted.searchsorted(b_sorted), len(a) - 1)] == b_sorted)
    if in_both < least * (len(a) + len(b) - in_both):
        return 0.0
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= band
    if near.sum() < least * (len(a) + len(b) - near.sum()):
        return 0.0
    path = in_b[near][np.argsort(in_a[near])]
    aligned = len(path) if np.all(np.diff(path) > 0) else longest_rise(path.tolist())
    return aligned / (len(a) + len(b) - aligned)


def longest_rise(values: list[int]) -> int:
    """Length of the longest strictly rising subsequence."""
    tails: list[int] = []
    for v in values:
        at = bisect_left(tails, v)
        tails[at : at + 1] = [v]
    return len(tails)


def _aligned_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A text is in many pairs, so its shingles are kept for a while.
    known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
    held = 0
    for batch in batches:
        similar = []
        for pair in zip(batch.column(2), batch.column(3)):
            if held > KEPT_SHINGLES:
                known, held = {}, 0
            shingles = []
            for words in (x.as_py() for x in pair):
                if words not in known:
                    hashes = labelled_shingles(np.frombuffer(words, np.uint32).astype(np.uint64), np.zeros(1, np.int64))[0]
                    known[words] = hashes, np.sort(hashes)
                    held += len(hashes)
                shingles.append(known[words])
            (a, a_sorted), (b, b_sorted) = shingles
            similar.append(alignment_similarity(a, b, a_sorted, b_sorted) >= SIMILARITY)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["id", "hub"]).filter(pa.array(similar, pa.bool_()))


def connected(links: DataFrame) -> DataFrame:
    """(id, component) of everything in ``links`` (id, hub): the smallest id that it is linked to."""
    edges = stored(links.select("id", F.col("hub").alias("other")).union(links.select("hub", "id")), "edges")
    labels = edges.groupBy("id").agg(F.least(F.first("id"), F.min("other")).alias("component"))
    while True:
        labels = labels.checkpoint()
        of_others = labels.select(F.col("id").alias("other"), F.col("component").alias("near"))
        nearby = edges.join(of_others, "other").groupBy("id").agg(F.min("near").alias("near"))
        step = labels.join(nearby, "id").select("id", F.least("near", "component").alias("component"), (F.col("near") < F.col("component")).alias("moved")).checkpoint()
        labels = step.select("id", "component")
        if step.where("moved").isEmpty():
            return labels
        # Follow each label to the label of the text it names, which halves long chains.
        roots = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        labels = labels.join(roots, "component").select("id", F.col("root").alias("component"))


def _may_be_similar(left: str, right: str) -> Column:
    """Whether two outlines allow for a similar pair: smallest shingles, eight bytes in each long, then parities and the text's size."""
    first, size = SKETCHES // 8, SKETCHES // 8 + PARITY_BITS // 64
    apart = F.lit(0)
    for i in range(first, size):
        apart = apart + F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i))))
    most_apart = (F.get(left, F.lit(size)) + F.get(right, F.lit(size))) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (_differing(left, right) <= SKETCHES - LEAST_AGREEING) & (apart <= most_apart)


def _differing(left: str, right: str) -> Column:
    """How many of their texts' smallest shingles differ between two outlines."""
    total = F.lit(0)
    for i in range(SKETCHES // 8):
        bits = F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))
        for width in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, width))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def _linked(plain: DataFrame, pairs: DataFrame, id_type: T.DataType) -> DataFrame:
    """Those of ``pairs`` (id, hub) whose texts are similar."""
    word_schema = T.StructType([T.StructField("id", id_type), T.StructField("words", T.BinaryType())])
    pair_schema = T.StructType([T.StructField("id", id_type), T.StructField("hub", id_type)])
    needed = pairs.select("id").union(pairs.select("hub"))
    words = stored(prefilter(plain, F.col("id"), needed, F.col("id")).mapInArrow(_word_batches, word_schema), "words")
    hub_words = words.select(F.col("id").alias("hub"), F.col("words").alias("hub_words"))
    texts = pairs.join(words, "id").join(hub_words, "hub").select("id", "hub", "words", "hub_words")
    return stored(texts.mapInArrow(_aligned_batches, pair_schema), "links")


def _components(plain: DataFrame, sketches: DataFrame, id_type: T.DataType) -> DataFrame | None:
    """(id, component) of every text that is similar to another; None without any.

    sketches: (id, keys, outline) of texts that all differ.
    """
    keys = sketches.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keys.join(shared, "key"), "members")
    # A text in large groups has a late turn, so a sketch has about TURN_GROWTH ** t texts up to turn t.
    among = (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) + 1) / F.lit(1 << 20) * F.max("n")
    turn = F.greatest(F.lit(1), F.ceil(F.log(among) / F.log(F.lit(float(TURN_GROWTH))))).cast("int")
    about = members.groupBy("id").agg(F.sum("n").alias("weight"), turn.alias("turn")).join(sketches.select("id", "outline"), "id")
    slots = F.ceil(F.col("n") / SLOT_TEXTS).cast("int")
    waiting = members.join(about, "id").select("key", "n", "id", "weight", "turn", "outline", F.col("id").alias("part"))
    waiting = stored(waiting, "waiting")
    last = waiting.agg(F.max("turn")).first()[0]
    links = parts = None
    agree = (F.col("part") != F.col("hub_part")) & _may_be_similar("outline", "hub_outline")
    as_hub = [F.col("id").alias("hub"), F.col("outline").alias("hub_outline"), F.col("part").alias("hub_part")]
    for now in range(0 if last is None else last + 1):
        if now == 0:
            hubs = waiting.groupBy("key").agg(F.max(F.struct("weight", "id", "outline", "part")).alias("hub")).select("key", "hub.*").select("key", *as_hub)
            hubs = stored(hubs, "hubs")
            pairs = waiting.join(hubs, "key").where(agree)
        else:
            # Two texts of different classes are not both in the main one: its texts only have to meet those outside.
            slot = F.pmod(F.xxhash64("id"), slots).cast("int")
            partners = waiting.select("key", slot.alias("slot"), "outside", "id", "turn", "outline", "part")
            met = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
            hubs = waiting.where(F.col("turn") == now).withColumn("slot", F.explode(F.sequence(F.lit(0), slots - 1)))
            hubs = hubs.select("key", "slot", F.explode(met).alias("outside"), *as_hub)
            once = (F.col("turn") > now) | (F.col("id") < F.col("hub"))
            pairs = partners.join(hubs, ["key", "slot", "outside"]).where(once & agree)
        pairs = stored(pairs.select("id", "hub").distinct(), "pairs")
        if not pairs.isEmpty():
            found = _linked(plain, pairs, id_type)
            if not found.isEmpty():
                links = found if links is None else links.union(found)
                parts = stored(connected(links), "parts")
                waiting = waiting.drop("part").join(parts, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
        # Texts that have met all others of a sketch are done, and so are sketches with texts of one class only.
        if now == 0:
            waiting = waiting.where("n > 2").join(hubs.select("key", "hub"), "key").where("id != hub").drop("hub")
        waiting = stored(waiting.where(F.col("turn") > now).drop("outside"), "waiting")
        main = waiting.groupBy("key").agg(F.max(F.struct("weight", "id", "part"))["part"].alias("main"), F.min("part").alias("low"), F.max("part").alias("high"))
        main = main.where("low != high").select("key", "main")
        waiting = stored(waiting.join(main, "key").withColumn("outside", F.col("part") != F.col("main")).drop("main"), "waiting")
        if waiting.isEmpty():
            break
    return parts


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its class.

    Words are compared without case or punctuation.  A null or a text without words is alone
    in its class; rows without an id are left out; rows that repeat an id share a class, that of
    the text with the earliest copy.
    """
    plain = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = plain.schema["id"].dataType
    longs = [T.StructField(c, T.LongType()) for c in ("copy_a", "copy_b")]
    lists = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("keys", "outline")]
    sketches = stored(plain.mapInArrow(_sketch_batches, T.StructType([T.StructField("id", id_type), *longs, *lists])), "sketches")

    # Groups of copies are stored, as Spark divides a large one among tasks only if the join reads both sides as they are.
    groups = sketches.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = sketches.select("id", "copy_a", "copy_b").join(stored(groups, "groups"), ["copy_a", "copy_b"], "left")
    first_of = stored(copies.groupBy("id").agg(F.min(F.coalesce("first", "id")).alias("first")), "copies")
    different = sketches.join(first_of.where("id != first").select("id"), "id", "left_anti")
    parts = _components(plain, different.select("id", "keys", "outline"), id_type)

    classes = first_of.select("id", "first", F.col("first").alias("class_id"))
    if parts is not None:
        parts = parts.select(F.col("id").alias("first"), "component")
        classes = first_of.join(parts, "first", "left").select("id", F.coalesce("component", "first").alias("class_id"))
    # Only documents that share a class with another need a look-up; most have their own id.
    shared = classes.where("id != class_id").select("id", "class_id")
    return plain.select("id").join(shared, "id", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefer: str | None = None) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id, or with the smallest ``prefer``, nulls last."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    surplus = classes.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("_id"), F.col("class_id").alias("_class")).distinct()
    surplus = stored(surplus, "surplus")
    if prefer is not None:
        members = surplus.unionByName(surplus.select(F.col("_class").alias("_id"), "_class").distinct())
        first = F.struct(F.col("_first").isNull().alias("none"), "_first", "_id")
        ranked = members.join(docs.select(F.col(id_col).alias("_id"), F.col(prefer).alias("_first")), "_id").select("_id", "_class", first.alias("_rank"))
        stays = ranked.groupBy("_class").agg(F.min("_rank")["_id"].alias("_id")).select("_id")
        surplus = stored(members.join(stays, "_id", "left_anti"), "surplus")
    return without_rows(docs, surplus.select(F.col("_id").alias(id_col)), id_col)
