"""ALS fits of many factors on large ratings.

The alternating least squares of :mod:`shoprec.operators.model`, from the same first factors and
with the same equations, so the errors agree.  Two things make it cheaper.  A user with fewer
ratings than the model has factors is solved through equations of the size of their ratings,
which have the same solution.  And ratings are dealt into blocks once for all fits on them; a half
step then moves each factor once to every block that needs it, and leaves only its result behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators.model import AlsSettings, fit_als, load_model, release, training_frame
from shoprec.session import work_dir

#: A block has about so many ratings at least, if the cluster has no more cores than blocks, and at most.
FEWEST_RATINGS, MOST_RATINGS = 50_000, 1_000_000
#: Numbers that a task gathers at once to set up equations.
GATHERED = 1 << 21

SIDES = ("user", "item")
# Ratings of one block by their own side's ids, and which ids each block of the other side needs.
RATINGS = "block int, ids binary, counts binary, partners binary, ratings binary, targets binary, places binary"
FACTORS = "block int, ids binary, vectors binary"
MODEL_FACTORS = "id int, features array<float>"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _solved(vectors: np.ndarray, ratings: np.ndarray, there: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Factors of several users with up to as many ratings as ``there`` is wide; vectors and ratings are 0 where it is false."""
    width, rank = vectors.shape[1:]
    across = vectors.transpose(0, 2, 1)
    if width < rank:
        squares = vectors @ across
        squares[:, np.arange(width), np.arange(width)] += np.where(there, penalty[:, None], 1.0)
        return (across @ np.linalg.solve(squares, ratings[:, :, None]))[:, :, 0]
    return _solved_by_factor(across @ vectors, (across @ ratings[:, :, None]), penalty)


def _solved_by_factor(squares: np.ndarray, sums: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    rank = squares.shape[1]
    squares[:, np.arange(rank), np.arange(rank)] += penalty[:, None]
    return np.linalg.solve(squares, sums)[:, :, 0]


def least_squares(counts: np.ndarray, places: np.ndarray, ratings: np.ndarray, vectors: np.ndarray, reg_param: float) -> np.ndarray:
    """The factors that fit each user's ratings best; the penalty grows with the number of ratings.

    counts: ratings of each user, who follow one another in ``places`` (rows of ``vectors``) and ``ratings``.
    """
    rank = vectors.shape[1]
    found = np.empty((len(counts), rank), np.float32)
    begins = np.cumsum(counts) - counts
    order = np.argsort(counts, kind="stable")
    at = 0
    while at < len(order):
        # Users with nearly as many ratings are solved together.
        width = int(counts[order[at]] * 1.15) + 1
        if width * rank > GATHERED:
            user = order[at]
            squares, sums = np.zeros((1, rank, rank)), np.zeros((1, rank, 1))
            for i in range(begins[user], begins[user] + counts[user], GATHERED // rank):
                part = slice(i, min(i + GATHERED // rank, begins[user] + counts[user]))
                rows = vectors[places[part]].astype(float)
                squares[0] += rows.T @ rows
                sums[0, :, 0] += ratings[part] @ rows
            found[user] = _solved_by_factor(squares, sums, reg_param * counts[[user]])[0]
            at += 1
            continue
        end = min(np.searchsorted(counts[order], width, "right"), at + GATHERED // (width * rank))
        users = order[at:end]
        there = np.arange(width) < counts[users, None]
        rows = np.minimum(begins[users, None] + np.arange(width), len(places) - 1)
        gathered = vectors[places[rows]].astype(float)
        gathered[~there] = 0
        found[users] = _solved(gathered, np.where(there, ratings[rows], 0.0), there, reg_param * counts[users])
        at = end
    return found


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the block whose ratings (block, id, partner, partner_block, rating) are in ``batches``."""
    rows = _table(batches)
    if rows is None:
        return
    block, own, partner, partner_block, rating = (c.to_numpy() for c in rows.columns)
    order = np.lexsort((partner, own))
    ids, user, counts = np.unique(own[order], return_inverse=True, return_counts=True)
    needed = np.unique(partner_block[order].astype(np.int64) * len(ids) + user)
    values = [ids, counts.astype(np.int32), partner[order], rating[order], (needed // len(ids)).astype(np.int32), (needed % len(ids)).astype(np.int32)]
    yield pa.RecordBatch.from_arrays([pa.array(block[:1]), *(pa.array([v.tobytes()], pa.binary()) for v in values)], [f.split()[0] for f in RATINGS.split(", ")])


def _sent(rank: int) -> Callable:
    """For every block of the other side the factors that it needs."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, targets, places = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in (("ids", np.int32), ("vectors", np.float32), ("targets", np.int32), ("places", np.int32)))
                vectors = vectors.reshape(-1, rank)
                for target in np.unique(targets):
                    chosen = places[slice(*np.searchsorted(targets, [target, target + 1]))]
                    columns = [pa.array([target], pa.int32()), *(pa.array([v[chosen].tobytes()], pa.binary()) for v in (ids, vectors))]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "vectors"])

    return send


def _stepped(rank: int, reg_param: float | None) -> Callable:
    """Factors of a block from its ratings and the factors sent to it; without ``reg_param`` these are its own already."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors = None, [], []
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("counts")[row].is_valid:
                    block = batch.slice(row, 1)
                else:
                    ids.append(np.frombuffer(batch.column("ids")[row].as_py(), np.int32))
                    vectors.append(np.frombuffer(batch.column("vectors")[row].as_py(), np.float32).reshape(-1, rank))
        if block is None:
            return
        ids, vectors = np.concatenate(ids), np.concatenate(vectors)
        order = np.argsort(ids)
        own, counts, partners, ratings = (np.frombuffer(block.column(c)[0].as_py(), t) for c, t in (("ids", np.int32), ("counts", np.int32), ("partners", np.int32), ("ratings", np.float32)))
        if reg_param is None:
            found = vectors[order[np.searchsorted(ids, own, sorter=order)]]
        else:
            places = order[np.searchsorted(ids, partners, sorter=order)]
            found = least_squares(counts.astype(np.int64), places, ratings, vectors, reg_param)
        columns = [block.column("block"), block.column("ids"), pa.array([found.tobytes()], pa.binary()), block.column("targets"), block.column("places")]
        yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "vectors", "targets", "places"])

    return step


def _as_rows(rank: int) -> Callable:
    """(id, features) of packed factors."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[row].as_py(), np.int32)
                vectors = np.frombuffer(batch.column("vectors")[row].as_py(), np.float32)
                for i in range(0, len(ids), 10_000):
                    part = vectors[i * rank : (i + 10_000) * rank]
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(part) + 1, rank), pa.int32()), pa.array(part))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[i : i + 10_000]), lists], ["id", "features"])

    return unpack


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors (block, id, features) packed by block."""
    for batch in batches:
        block, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        vectors = batch.column(2).flatten().to_numpy().astype(np.float32).reshape(len(ids), -1)
        for b in np.unique(block):
            here = block == b
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *(pa.array([v[here].tobytes()], pa.binary()) for v in (ids, vectors))], ["block", "ids", "vectors"])


@dataclass(frozen=True)
class DealtRatings:
    """Ratings in blocks by user and in blocks by item, stored once for any number of fits."""

    spark: SparkSession
    train: DataFrame
    folder: str
    blocks: int
    #: Where the models of :meth:`fit` are that have not been released.
    models: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, train: DataFrame, settings: AlsSettings = AlsSettings()) -> DealtRatings:
        """``train`` must have usable rows, and is read again for each fit's first factors."""
        # Shuffle files are freed when a step has ended, which only holds for this module's own steps.
        spark = train.sparkSession.newSession()
        spark.conf.set(FREE_SHUFFLES, "true")
        count = train.count()
        blocks = max(1, min(spark.sparkContext.defaultParallelism, count // FEWEST_RATINGS), -(-count // MOST_RATINGS))
        dealt = cls(spark, train, work_dir(train.sparkSession, "dealt-ratings"), blocks)
        rows = training_frame(train, settings)
        ids = (settings.user_col, settings.item_col)
        for side, own, partner in zip(SIDES, ids, reversed(ids)):
            columns = [dealt.block(F.col(own)).alias("block"), F.col(own).alias("id"), F.col(partner).alias("partner"), dealt.block(F.col(partner)).alias("partner_block"), settings.rating_col]
            by_block = rows.select(*columns).repartitionById(blocks, "block")
            by_block.mapInArrow(_dealt, RATINGS).write.parquet(f"{dealt.folder}/{side}")
        return dealt

    def block(self, number: F.Column) -> F.Column:
        return F.pmod(F.hash(number), F.lit(self.blocks)).cast("int")

    def _step(self, side: str, sent: DataFrame, path: str, rank: int, reg_param: float | None) -> DataFrame:
        """Store the factors of ``side`` that follow from those ``sent``, in the place of earlier ones."""
        kept = self.spark.read.schema(RATINGS).parquet(f"{self.folder}/{side}")
        together = kept.unionByName(sent, allowMissingColumns=True).repartitionById(self.blocks, "block")
        schema = FACTORS + ", targets binary, places binary"
        together.mapInArrow(_stepped(rank, reg_param), schema).write.mode("overwrite").parquet(f"{path}/{side}")
        return self.spark.read.schema(schema).parquet(f"{path}/{side}")

    def fit(self, settings: AlsSettings) -> ALSModel:
        """The model that :func:`fit_als` gives with these settings, up to rounding."""
        first = fit_als(self.train, replace(settings, max_iter=0))
        path = work_dir(self.spark, "fit")
        first.save(f"{path}/model")
        release(first)
        # Read back, so that the steps run in this object's session.
        start = self.spark.read.parquet(f"{path}/model/userFactors")
        start = start.select(self.block(F.col("id")).alias("block"), "id", "features").mapInArrow(_packed, FACTORS)
        found = {"user": self._step("user", start, path, settings.rank, None)}
        for _ in range(settings.max_iter):
            for side, other in (("item", "user"), ("user", "item")):
                sent = found[other].mapInArrow(_sent(settings.rank), FACTORS)
                found[side] = self._step(side, sent, path, settings.rank, settings.reg_param)
        for side, factors in found.items():
            factors.mapInArrow(_as_rows(settings.rank), MODEL_FACTORS).write.mode("overwrite").parquet(f"{path}/model/{side}Factors")
            self._empty(f"{path}/{side}", FACTORS)
        model = load_model(f"{path}/model")
        self.models[model.uid] = f"{path}/model"
        return model

    def _empty(self, path: str, schema: str) -> None:
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    def release(self, model: ALSModel) -> None:
        """Free the disk that a model of :meth:`fit` takes; it can't be used after that."""
        path = self.models.pop(model.uid)
        for side in SIDES:
            self._empty(f"{path}/{side}Factors", MODEL_FACTORS)
