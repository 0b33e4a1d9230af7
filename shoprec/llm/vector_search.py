"""Exact top-k search by inner product with vector-approximation files.

Candidates are packed into blocks that hold, next to the exact vectors, one byte for each
component: the cell it lies in on the block's own grid.  The cells bound every score from
above.  A query scans the cells of a block, then reads exact vectors from the highest bound
down until no bound left can reach its k-th best score.  Queries are packed into blocks of
bounded size, and each block of queries meets each block of candidates once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.llm.storage import stored

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
CELLS = 255
SPREAD = 48

_PACKED = T.StructType(
    [T.StructField("dim", T.IntegerType()), *(T.StructField(c, T.BinaryType()) for c in ("ids", "exact", "cells", "low", "step"))]
)


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dim, ids, vectors) for every length among the rows."""
    lengths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
    for dim in np.unique(lengths):
        rows = pa.array(np.flatnonzero(lengths == dim))
        values = batch.column(1).take(rows).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        yield int(dim), batch.column(0).take(rows).to_numpy(zero_copy_only=False).astype(np.int64), values.reshape(-1, int(dim))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            for dim, ids, exact in _vectors(batch.slice(at, BLOCK_ROWS)):
                low = exact.min(axis=0).astype(np.float64)
                step = np.maximum((exact.max(axis=0) - low) / CELLS, 1e-9)
                cells = np.minimum((exact - low) / step, CELLS - 1).astype(np.uint8)
                row = [dim, ids.tobytes(), exact.tobytes(), cells.tobytes(), low.tobytes(), step.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [pa.int32()] + [pa.binary()] * 5)], _PACKED.names)


def inner(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point, which is faster, where all sums fit it."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(1, len(query))
    if largest < 2**53:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return vectors @ query


class Nearest:
    """The k best (score, id) of one query so far; of equal scores the smaller id is better."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def worst(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]


def search_block(query_id: int, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, exact: np.ndarray, best: Nearest) -> None:
    """Read exact vectors by falling bound until the k-th best score is certain."""
    open_rows = np.flatnonzero((bounds >= best.worst) & (ids != query_id))
    order = open_rows[np.argsort(-bounds[open_rows], kind="stable")]
    at, size = 0, 4 * best.k
    while at < len(order) and bounds[order[at]] >= best.worst:
        rows = order[at : at + size]
        best.add(inner(exact[rows], query), ids[rows])
        at, size = at + size, size * 2


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's k highest inner products with other rows.

    Vectors hold integers.  Null vectors, and those with a null inside, take no part; vectors
    of another length are no candidates.  Equal scores rank by smaller id.  A query isn't
    compared with rows of its own id.  Repeated rows take a rank each.
    """
    whole = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, lambda x: x.isNull())
    plain = lambda df: df.where(whole).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    asked = stored(plain(queries).dropDuplicates(["id"]), "queries")
    n_blocks = max(1, -(-asked.count() // QUERY_ROWS))
    query_blocks = (
        asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("part"), F.size("vector").alias("dim"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .select("part", "dim", "queries", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
    )
    blocks = (
        plain(vectors).mapInArrow(_pack, _PACKED)
        .withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(SPREAD)).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    )
    found = T.StructType([T.StructField(c, T.LongType()) for c in ("query_id", "id", "score")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Nearest] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ids, exact = (np.frombuffer(row[c].as_buffer(), np.int64) for c in ("ids", "exact"))
                low, step = (np.frombuffer(row[c].as_buffer(), np.float64) for c in ("low", "step"))
                exact = exact.reshape(len(ids), -1)
                asking = row["queries"].values
                query_ids = asking.field("id").to_numpy()
                wanted = asking.field("vector").flatten().to_numpy().reshape(len(query_ids), -1)
                middles = low + (np.frombuffer(row["cells"].as_buffer(), np.uint8).reshape(exact.shape) + 0.5) * step
                # A component is half a cell from its cell's middle at most; one unit more covers rounding.
                for first in range(0, len(wanted), 128):
                    part = wanted[first : first + 128].astype(np.float64)
                    bounds = part @ middles.T + (np.abs(part) @ step * 0.5 * (1 + 1e-6) + 1)[:, None]
                    bounds += np.abs(bounds) * 1e-9
                    for query_id, query, bound in zip(query_ids[first:], wanted[first:], bounds):
                        search_block(query_id, query, bound, ids, exact, best.setdefault(int(query_id), Nearest(k)))
        for query_id, nearest in best.items():
            yield pa.RecordBatch.from_arrays([np.full(len(nearest.ids), query_id), nearest.ids, nearest.scores], found.names)

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    columns = ["ids", "exact", "cells", "low", "step", "queries"]
    return (
        blocks.join(query_blocks, ["part", "dim", "salt"])
        .select(columns)
        .mapInArrow(search, found)
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def scaled_integers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if one is null, infinite or not a number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
