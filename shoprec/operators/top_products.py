"""The products with the highest predicted rating for every user, exactly.

A predicted rating is the dot product of two factor vectors, so it can't exceed the product
of their lengths.  Products are searched in blocks, longest vectors first, and a user is
done as soon as even the longest vector left could not beat the products already found.
Ties go to the smaller product id, at the last place too.  Products that a user should not
get (those already bought, say) are left out before the choice, however many they are, so
they never cost a place in the list.

Users are spread over the cluster.  Products reach the tasks as slices of at most
SLICE_PRODUCTS, one after the other, so that no task or broadcast grows with the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.session import work_dir

#: About 35 MB with ten factors a product, in every Python process of an executor.
SLICE_PRODUCTS = 1 << 19
FIRST_PRODUCTS, BLOCK_PRODUCTS = 256, 4096
USERS_AT_ONCE = 256
NOTHING = np.iinfo(np.int64).min
ID_MAX = (1 << 31) - 1


def rank_keys(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whole numbers that order like (score, smaller id first), score as a 32-bit float."""
    bits = (scores.astype(np.float32) + np.float32(0)).view(np.int32)  # adding 0 makes -0 equal to 0
    ordered = bits ^ ((bits >> 31) & ID_MAX)
    return (ordered.astype(np.int64) << 32) + (ID_MAX - ids.astype(np.int64))


def read_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of :func:`rank_keys`."""
    ordered = (keys >> 32).astype(np.int32)
    bits = ordered ^ ((ordered >> 31) & ID_MAX)
    return bits.view(np.float32), (ID_MAX - (keys & 0xFFFFFFFF)).astype(np.int32)


@dataclass
class Slice:
    """Products of one model, longest vectors first; ``by_id`` lists their places in the order of their ids.

    Vectors are kept as the 32-bit floats that models store, and multiplied as 64-bit ones.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    by_id: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Slice:
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        return cls(ids[order], vectors[order].astype(np.float32), lengths[order], np.argsort(ids[order]))

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``ids`` are in this slice, and where they stand."""
        near = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        found = np.flatnonzero(self.ids[near] == ids)
        return found, near[found]

    def search(self, users: np.ndarray, best: np.ndarray, excluded: tuple[np.ndarray, np.ndarray]) -> int:
        """Improve ``best``, the keys of each user's list so far; return how many pairs were scored.

        ``excluded``: rows of ``users``, and a product id that each of them should not get.  Pairs are scored with
        32-bit floats first, and again with 64-bit ones if they can enter a list by that.
        """
        scored, n = 0, best.shape[1]
        reach = np.linalg.norm(users, axis=1)
        rough_users = users.astype(np.float32)
        found, places = self.places(excluded[1])
        rows = excluded[0][found]
        scored += self._search_by_id(np.flatnonzero(reach == 0), best, rows, places)
        end = 0
        while end < len(self.ids):
            # A few products fill the lists, so that most of the others can't enter them.
            start, end = end, min(end + (BLOCK_PRODUCTS if end else FIRST_PRODUCTS), len(self.ids))
            # A little more than the bound, as lengths and scores are rounded.
            bound = rank_keys(reach * self.lengths[start] * (1 + 1e-6) + 1e-30, np.zeros(1))
            worst = best.min(axis=1)
            able = (bound >= worst) & (reach > 0)
            left = np.flatnonzero(able)
            if not len(left):
                break
            vectors = self.vectors[start:end]
            rough = rough_users[left] @ vectors.T
            scored += rough.size
            here = np.flatnonzero((places >= start) & (places < end) & able[rows])
            taken = np.searchsorted(left, rows[here]) * (end - start) + places[here] - start
            rough.ravel()[taken] = -np.inf
            rounding = reach[left] * self.lengths[start] * (users.shape[1] + 8) * 2.0**-23 + 1e-30
            least = np.where(worst[left] == NOTHING, -np.inf, read_keys(worst[left])[0])
            if end - start > n and np.any(worst[left] == NOTHING):
                least = np.maximum(least, np.partition(rough, -n, axis=1)[:, -n] - rounding)
            high = ~(rough < (least - rounding).astype(np.float32)[:, None])
            high.ravel()[taken] = False
            pairs = np.flatnonzero(high)
            user, product = np.divmod(pairs, end - start)
            if len(pairs) * 8 > high.size:
                scores = (users[left] @ vectors.T.astype(float)).ravel()[pairs]
            else:
                scores = np.einsum("ij,ij->i", users[left[user]], vectors[product].astype(float))
            keys = rank_keys(scores, self.ids[start + product])
            order = np.lexsort((~keys, user))
            user, keys = user[order], keys[order]
            place = np.arange(len(user)) - np.searchsorted(user, user)
            first = place < n
            entering = np.full((len(left), n), NOTHING)
            entering[user[first], place[first]] = keys[first]
            best[left] = np.partition(np.hstack((best[left], entering)), n, axis=1)[:, n:]
        return scored

    def _search_by_id(self, users: np.ndarray, best: np.ndarray, rows: np.ndarray, places: np.ndarray) -> int:
        """The same for ``users`` that are 0, who score every product alike: those with the smallest ids win."""
        if not len(users):
            return 0
        n = best.shape[1]
        most_taken = np.bincount(rows, minlength=len(best))[users].max()
        ids = self.ids[self.by_id[: n + most_taken]]
        keys = np.tile(rank_keys(np.zeros(len(ids)), ids), (len(best), 1))
        near = np.minimum(np.searchsorted(ids, self.ids[places]), len(ids) - 1)
        here = ids[near] == self.ids[places]
        keys[rows[here], near[here]] = NOTHING
        best[users] = np.partition(np.hstack((best[users], keys[users])), len(ids), axis=1)[:, len(ids) :]
        return len(users) * len(ids)


def _by_model(models: pa.Array) -> dict[str, np.ndarray]:
    """The rows of each model."""
    encoded = models.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    ends = np.searchsorted(codes[order], np.arange(len(encoded.dictionary) + 1))
    return {model: order[ends[i] : ends[i + 1]] for i, model in enumerate(encoded.dictionary.to_pylist())}


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of the same length as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _search_batches(slices: dict[str, Slice]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            best = _matrix(batch.column("best")).copy()
            scored = batch.column("scored").to_numpy(zero_copy_only=False).copy()
            for model, rows in _by_model(batch.column("model")).items():
                if model not in slices:
                    continue
                for i in range(0, len(rows), USERS_AT_ONCE):
                    part = rows[i : i + USERS_AT_ONCE]
                    here = batch.take(pa.array(part))
                    users = _matrix(here.column("features")).astype(float)
                    lists = here.column("excluded")
                    excluded = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy().astype(np.int64)
                    found = best[part]
                    scored[part] += slices[model].search(users, found, excluded) // len(part)
                    best[part] = found
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(best) + 1) * best.shape[1], pa.int32()), pa.array(best.ravel()))
            columns = [*(batch.column(c) for c in ("model", "id", "features", "excluded")), lists, pa.array(scored)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return search


def _slices(rows: pa.Table) -> dict[str, Slice]:
    rows = rows.combine_chunks()
    slices = {}
    for batch in rows.to_batches():
        ids = batch.column("id").to_numpy().astype(np.int64)
        for model, here in _by_model(batch.column("model")).items():
            slices[model] = Slice.of(ids[here], _matrix(batch.column("features").take(pa.array(here))).astype(float))
    return slices


def top_by_factors(users: DataFrame, products: DataFrame, n: int = 10, excluded: DataFrame | None = None, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """(model, user_id, rank, product_id, score, scored) for users and products given as ``model, id, features``.

    Users meet the products of their own model only.  ``excluded`` holds pairs (user_id,
    product_id) to leave out, in every model.  ``scored`` says how many products were scored
    for a user on average in its task; the others could not have won.  A user with fewer
    than ``n`` products left has a shorter list.
    """
    spark = users.sparkSession
    open_lists = users.select("model", "id", "features")
    none = F.array().cast("array<int>")
    if excluded is None:
        open_lists = open_lists.withColumn("excluded", none)
    else:
        # One list a user, no longer than the catalogue.
        taken = excluded.groupBy(F.col("user_id").cast("int").alias("id")).agg(F.collect_set(F.col("product_id").cast("int")).alias("excluded"))
        open_lists = open_lists.join(taken, "id", "left").select("model", "id", "features", F.coalesce("excluded", none).alias("excluded"))
    found = open_lists.withColumn("best", F.array_repeat(F.lit(int(NOTHING)), n)).withColumn("scored", F.lit(0).cast("long"))

    n_slices = max(1, -(-products.count() // slice_products))
    slice_of = F.pmod(F.xxhash64("model", "id"), F.lit(n_slices))
    for number in range(n_slices):
        shared = spark.sparkContext.broadcast(_slices(products.where(slice_of == number).select("model", "id", "features").toArrow()))
        found = found.mapInArrow(lambda batches, shared=shared: _search_batches(shared.value)(batches), found.schema)
        if n_slices > 1:  # one slice at a time in a task's memory
            path = work_dir(spark, "top-products")
            found.write.parquet(path)
            found = spark.read.schema(found.schema).parquet(path)
            shared.unpersist()
    listed = found.select("model", "id", "scored", F.posexplode(F.sort_array(F.filter("best", lambda k: k != int(NOTHING)), asc=False)).alias("place", "key"))
    return listed.select("model", F.col("id").alias("user_id"), (F.col("place") + 1).alias("rank"), _decoded("key").alias("_p"), "scored").select(
        "model", "user_id", "rank", "_p.product_id", "_p.score", "scored"
    )


@F.arrow_udf(T.StructType([T.StructField("product_id", T.IntegerType()), T.StructField("score", T.FloatType())]))
def _decoded(keys: pa.Array) -> pa.Array:
    scores, ids = read_keys(keys.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(ids), pa.array(scores)], ["product_id", "score"])


def model_factors(factors: DataFrame, model: str = "") -> DataFrame:
    return factors.select(F.lit(model).alias("model"), F.col("id").cast("int").alias("id"), "features")


def top_products(model: ALSModel, n: int = 10, excluded: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, product_id, score): the ``n`` best products of every user that ``model`` knows."""
    found = top_by_factors(model_factors(model.userFactors), model_factors(model.itemFactors), n, excluded)
    return found.select("user_id", "rank", "product_id", "score")
