"""Mixing sources to target weights by entropy balancing.

Every source has a token target.  Of all ways to reweight the documents so that the targets
hold, entropy balancing takes the one nearest to the corpus as it is (least relative entropy
over documents).  Its dual is convex with one multiplier for each constraint, and a document's
rate is tilted exponentially by its tokens: exp(multiplier * size), up to the most copies
allowed.  Each Newton step takes the sums over all documents that gradient and curvature need.

Rates are then rounded to whole copies.  A repeatable hash decides who gets the copy more, one
shift a source brings the sum to its target, and a few documents of fitting size close what
is still missing.  So a document's copies follow from its own id, source and size and a few
numbers for each source: whole documents never move.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.llm.storage import stored

TOKEN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Newton's method ends when every source is this close to its target; halving the bracket where a step leaves it bounds the steps.
CLOSE_ENOUGH, NEWTON_STEPS = 1e-6, 100
#: The shift of each source is found among so many values, so many times in a row.
SHIFTS, SHIFT_ROUNDS = 8, 5


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): all tokens shared by weight, none over ``most`` times its size.

    Sources take the weights in turn, by code point with null last.  What a source can't
    take goes to the others by weight: the water level at which all tokens are placed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighted = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    placed = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = (everything - placed) / open_weight
    leveled = weighted.withColumn("level", F.when(F.col("most") >= level * F.col("weight"), level))
    level = F.first("level", ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.withColumn("level", level).select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


@dataclass
class SourcePlan:
    """What decides the copies of a source's documents."""

    source: str | None
    source_size: int
    target: float
    tilt: float = 0.0
    shift: float = 0.0


PLAN_SCHEMA = "array<struct<source: string, source_size: long, target: double, tilt: double, shift: double, width: double>>"


def _table(sizes: DataFrame, plans: list[SourcePlan], width: float = 0.0) -> DataFrame:
    """One row a source; ``width`` is that of the steps in which shifts are searched."""
    rows = json.dumps([asdict(p) | {"width": width} for p in plans])
    return F.broadcast(sizes.sparkSession.range(1).select(F.inline(F.from_json(F.lit(rows), PLAN_SCHEMA))))


def _planned(rows: DataFrame, plans: list[SourcePlan], width: float = 0.0) -> DataFrame:
    plan = _table(rows, plans, width)
    return rows.join(plan, rows["source"].eqNullSafe(plan["source"])).select(*(rows[c] for c in rows.columns), *(plan[c] for c in plan.columns if c != "source"))


def rate(most: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))


def balance(sizes: DataFrame, plans: list[SourcePlan], most: int) -> None:
    """Set the tilt of every source so that its tilted tokens meet the target, by Newton's method.

    Dual of a source: sum of exp(tilt * size) - tilt * target, with the tilted tokens less the
    target as its slope.
    """
    # Documents of equal source and size have equal rates.
    by_size = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "by-size")
    brackets = {p.source: [-float("inf"), float("inf")] for p in plans}
    waiting = []
    for p in plans:
        if p.target >= p.source_size * most * (1 - CLOSE_ENOUGH):
            p.tilt = 1e6  # every document has the highest rate
        elif p.target > 0:
            waiting.append(p)
    for _ in range(NEWTON_STEPS):
        if not waiting:
            break
        tokens = F.col("n") * F.col("size") * rate(most)
        curve = F.when(rate(most) < most, tokens * F.col("size")).otherwise(0.0)
        sums = {r["source"]: r for r in _planned(by_size, waiting).groupBy("source").agg(F.sum(tokens).alias("tokens"), F.sum(curve).alias("curve")).collect()}
        for p in waiting:
            low, high = bracket = brackets[p.source]
            over = sums[p.source]["tokens"] - p.target
            bracket[over > 0] = p.tilt
            low, high = bracket
            step = p.tilt - over / sums[p.source]["curve"] if sums[p.source]["curve"] > 0 else float("nan")
            if not low < step < high:
                step = (low + high) / 2 if high - low < float("inf") else 2 * p.tilt
            if abs(over) > CLOSE_ENOUGH * p.target:
                p.tilt = step
            else:
                bracket[:] = [p.tilt, p.tilt]
        waiting = [p for p in waiting if brackets[p.source][0] != brackets[p.source][1]]


def copies(most: int, shift: Column | None = None) -> Column:
    """Whole copies of a document; ``draw`` decides on the part of its rate that is no whole number."""
    rounded = F.floor(rate(most) + F.col("draw") + (F.col("shift") if shift is None else shift))
    return F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(rounded, F.lit(most)))).otherwise(0).cast("long")


def settle(sizes: DataFrame, plans: list[SourcePlan], most: int) -> None:
    """Set the shift of every source to the highest at which its copies stay within the target."""
    width = 2.0
    sums = [F.sum(F.col("size") * copies(most, F.col("shift") + F.col("width") * k)).alias(f"s{k}") for k in range(1, SHIFTS)]
    for p in plans:
        p.shift = -1.0
    for _ in range(SHIFT_ROUNDS):
        width /= SHIFTS
        found = {r["source"]: r for r in _planned(sizes, plans, width).groupBy("source").agg(*sums).collect()}
        for p in plans:
            p.shift += width * sum(found[p.source][f"s{k}"] <= p.target for k in range(1, SHIFTS))


def closing(sizes: DataFrame, plans: list[SourcePlan], most: int) -> list[tuple[str, str]]:
    """Ids and sources of a few documents that get a copy more: one of each order of magnitude, largest first, while they fit."""
    planned = _planned(sizes, plans).withColumn("copies", copies(most))
    taken = {r["source"]: r["taken"] for r in planned.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    gaps = [SourcePlan(p.source, p.source_size, p.target - taken[p.source]) for p in plans]
    room = _table(sizes, gaps).select(F.col("source").alias("_of"), F.col("target").alias("gap"))
    fitting = planned.join(room, planned["source"].eqNullSafe(room["_of"])).where((F.col("copies") < most) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
    # A repeated id would get a copy for each of its rows.
    once = fitting.where("id is not null").groupBy("source", "id").agg(F.max("size").alias("size"), F.count("*").alias("n")).where("n = 1")
    one_each = once.groupBy("source", F.floor(F.log2("size") * 2).alias("magnitude")).agg(F.max(F.struct("size", "id")).alias("doc")).collect()
    chosen, left = [], {g.source: g.target for g in gaps}
    for r in sorted(one_each, key=lambda r: -r["doc"]["size"]):
        if r["doc"]["size"] <= left[r["source"]]:
            left[r["source"]] -= r["doc"]["size"]
            chosen.append((str(r["doc"]["id"]), r["source"] or ""))
    return chosen


@dataclass
class MixPlan:
    """All that decides how often each document is taken: a few numbers for every source."""

    sources: list[SourcePlan]
    one_more: list[tuple[str, str]]
    most: int

    def apply(self, rows: DataFrame) -> DataFrame:
        """``rows`` (id, source, size, draw and others) with source_size, target, rate and copies."""
        chosen = F.concat_ws("|", F.col("id").cast("string"), "source").isin([f"{i}|{s}" if s else i for i, s in self.one_more]) if self.one_more else F.lit(False)
        total = copies(self.most) + F.when(F.coalesce(chosen, F.lit(False)) & (F.col("size") > 0), 1).otherwise(0)
        planned = _planned(rows, self.sources).withColumn("rate", rate(self.most))
        return planned.withColumn("copies", F.least(total, F.lit(self.most)).cast("long"))


def _measured(seed: int, id_col: str, text_col: str, source_col: str) -> list[Column]:
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(TOKEN)), F.lit(0)).cast("long")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return [F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"), draw.alias("draw")]


def plan_mix(sizes: DataFrame, weights: tuple[float, ...], most: int) -> MixPlan:
    """The plan for all documents in ``sizes`` (id, source, size, draw)."""
    sources = [SourcePlan(*r) for r in source_targets(sizes, weights, most).collect()]
    if not sources:
        return MixPlan([], [], most)
    balance(sizes, sources, most)
    settle(sizes, sources, most)
    return MixPlan(sources, closing(sizes, sources, most), most)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 11,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target, rate and whole ``copies``.

    Null and blank texts have size 0 and no copies.  Rows that repeat an id and a text get
    equal copies.
    """
    sizes = stored(docs.select(*_measured(seed, id_col, text_col, source_col)), "sizes")
    mixed = plan_mix(sizes, weights, most).apply(sizes)
    return mixed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "rate", "copies")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 11,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, with their words (``n_words``) and ``copies``.

    Copies follow from the row itself, so no text is moved.  Columns that already have the
    new names are replaced.
    """
    measured = _measured(seed, id_col, text_col, source_col)
    plan = plan_mix(stored(docs.select(*measured), "sizes"), weights, most)
    kept = [c for c in docs.columns if c not in ("n_words", "copies")]
    mixed = plan.apply(docs.select(F.struct(*kept).alias("row"), *measured)).where("copies > 0")
    return mixed.select(*(F.col("row")[c].alias(c) for c in kept), F.col("size").alias("n_words"), "copies")
